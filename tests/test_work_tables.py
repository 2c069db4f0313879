"""Tables that jobs write on their way."""

from __future__ import annotations

import pytest

from carepulse.session import WorkTables


def test_finished_work_leaves_only_its_result(spark):
    work, other = WorkTables(spark, "work"), WorkTables(spark, "work")
    first = work.save(spark.range(5), "first")
    kept = other.save(spark.range(3), "first")
    second = work.save(first.where("id > 1"), "second")
    work.drop("first")
    assert second.count() == 3
    result = work.finish(second.selectExpr("id * 2 as id"))
    assert sorted(r.id for r in result.collect()) == [4, 6, 8] and kept.count() == 3
    with pytest.raises(Exception):
        spark.read.parquet(second.inputFiles()[0])
    with pytest.raises(KeyError):
        work.drop("never saved")
