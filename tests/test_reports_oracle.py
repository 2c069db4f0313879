"""Every report that has a SQL statement returns exactly what that statement returns."""

from __future__ import annotations

import pytest

from carepulse.plans import jobs, reports
from carepulse.sql_definitions import sql_definitions
from tests.conftest import assert_same_rows, duck

# Reports that run as jobs (they write published tables and return one of them).
JOB_REPORTS = {
    "integrity_audit": jobs.integrity_audit,
    "event_quarantine": jobs.event_quarantine_job,
    "engagement_scoring_job": jobs.engagement_scoring_job,
    "extract_read_back": jobs.extract_read_back,
    "kpi_extract_publish": jobs.kpi_extract_publish,
    "dashboard_filter_cube": jobs.dashboard_filter_cube,
    "category_conform": jobs.category_conform,
    "dormancy_returns": jobs.dormancy_returns,
    "visit_satisfaction": jobs.visit_satisfaction,
    "telehealth_effect": jobs.telehealth_effect,
    "published_figures_history": jobs.published_figures_history,
    "measure_catalog": jobs.measure_catalog,
}


def runner(name):
    return getattr(reports, name, None) or JOB_REPORTS[name]


NAMES = sorted(n for n in sql_definitions() if hasattr(reports, n) or n in JOB_REPORTS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    con = duck(root)
    rel = con.execute(sql_definitions()[name])
    columns = [d[0] for d in rel.description]
    expected = rel.fetchall()
    df = runner(name)(spark, root)
    assert_same_rows(df, expected, columns)
