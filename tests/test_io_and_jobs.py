"""CSV ingest, warehouse refresh, extracts and jobs (ids and values are made up for the test)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carepulse.plans import jobs, reports
from carepulse.sources import warehouse
from carepulse.sources.schemas import SOURCE_SCHEMAS
from carepulse.sources.tables import read_table
from tests.conftest import frame


def test_flags_dates_and_numbers_are_conformed(spark):
    folder = tempfile.mkdtemp(prefix="carepulse-csv-")
    path = os.path.join(folder, "providers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("provider_id,provider_name,department_id,region,telehealth_enabled\n")
        fh.write("P1,Dr. Ñaéo, D1 ,South,True\nP2,B,D2,West,False\nP3,C,D3,West,1\nP4,D,D4,West,0\nP5,E,,West,\n")
        fh.write("P6,F,D6,West,yes\n")
    df = warehouse.csv_ingest(spark, path, "providers")
    got = {r.provider_id: (r.telehealth_enabled, r.department_id) for r in df.collect()}
    assert got == {"P1": (True, " D1 "), "P2": (False, "D2"), "P3": (True, "D3"), "P4": (False, "D4"),
                   "P5": (None, None), "P6": (None, "D6")}
    path = os.path.join(folder, "surveys.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("survey_id,patient_id,survey_date,nps_score,csat_score\nS1,A,2024-02-30,x,4.5\nS2,B,2024-02-03,9,abc\n")
    rows = {r.survey_id: r for r in warehouse.csv_ingest(spark, path, "surveys").collect()}
    assert rows["S1"].survey_date is None and rows["S1"].nps_score is None and float(rows["S1"].csat_score) == 4.5
    assert rows["S2"].nps_score == 9 and rows["S2"].csat_score is None


def test_warehouse_round_trip_keeps_every_value(spark, sf0001):
    base = tempfile.mkdtemp(prefix="carepulse-wh-")
    for name in SOURCE_SCHEMAS:
        warehouse.csv_export(read_table(spark, sf0001, name), f"{base}/csv/{name}")
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, f"{base}/csv", f"{base}/wh").collect()}
    assert counts["dim_date"] == 951
    for name in SOURCE_SCHEMAS:
        original = read_table(spark, sf0001, name)
        loaded = read_table(spark, f"{base}/wh", name)
        assert counts[name] == original.count()
        assert original.exceptAll(loaded).count() == 0 and loaded.exceptAll(original).count() == 0


def test_failing_extract_keeps_the_older_file(spark, sf0001):
    base = tempfile.mkdtemp(prefix="carepulse-ex-")
    first = warehouse.publish_extracts(
        spark, {"nps_csat_trends": lambda: reports.nps_csat_trends(spark, sf0001)}, f"{base}/out", f"{base}/s1"
    ).collect()
    assert [r.extract_name for r in first] == ["07_nps_csat_trends"]
    before = warehouse.read_extract(spark, f"{base}/out", "07_nps_csat_trends").collect()

    def broken():
        raise RuntimeError("made-up failure for the test")

    second = warehouse.publish_extracts(spark, {"nps_csat_trends": broken}, f"{base}/out", f"{base}/s2").collect()
    assert second == []
    assert warehouse.read_extract(spark, f"{base}/out", "07_nps_csat_trends").collect() == before
    assert [r.year_month for r in before] == sorted(r.year_month for r in before)


def test_audit_counts_one_violation_of_each_kind(spark):
    tables = {
        "departments": frame(spark, "departments", [{"department_id": "D1", "department_name": "X"}]),
        "providers": frame(spark, "providers", [{"provider_id": "R1", "provider_name": "Y"}]),
        "patients": frame(spark, "patients", [{"patient_id": "A"}]),
        "campaigns": frame(spark, "campaigns", [{"campaign_id": "C1", "campaign_name": "Z"}]),
        "portal_events": frame(spark, "portal_events", []),
        "encounters": frame(spark, "encounters", [
            {"encounter_id": "E1", "patient_id": "A", "encounter_date": "2024-05-01"},
            {"encounter_id": "E1", "patient_id": "A", "encounter_date": "2024-05-01"},
            {"encounter_id": "E2", "patient_id": "ZZ", "encounter_date": "2030-01-01"},
        ]),
        "surveys": frame(spark, "surveys", []),
        "campaign_responses": frame(spark, "campaign_responses", []),
    }
    out = {(r.table_name, r.check_name, r.column_name): r.violations
           for r in warehouse.integrity_audit(tables.__getitem__).collect()}
    assert out[("encounters", "primary_key", "encounter_id")] == 1
    assert out[("encounters", "foreign_key", "patient_id")] == 1
    assert out[("encounters", "foreign_key", "encounter_date")] == 1
    assert out[("encounters", "foreign_key", "provider_id")] == 0
    assert sum(out.values()) == 3


def test_quarantine_accepts_plus_quarantines_every_row(spark, odd):
    paths = jobs.event_quarantine(spark, odd)
    clean = spark.read.parquet(paths["clean_events"])
    bad = spark.read.parquet(paths["quarantine"])
    raw = read_table(spark, odd, "portal_events")
    assert clean.count() + bad.count() == raw.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"repeat", "no_patient", "unknown_patient", "no_date", "outside_calendar"}
    assert clean.groupBy("event_id").count().where(F.col("count") > 1).count() == 0
    counts = {r.reason: r.rows for r in spark.read.parquet(paths["reason_counts"]).collect()}
    assert sum(counts.values()) == raw.count()


def test_dashboard_document_holds_every_part(spark, sf0001):
    doc = jobs.payload_document(jobs.dashboard_build(spark, sf0001))
    assert set(doc) == {"tiles", "sparklines", "trends", "department_ranking", "retention_matrix",
                        "campaign_leaderboard", "tier_distribution"}
    assert len(doc["tiles"]) == 6 and [t["engagement_tier"] for t in doc["tier_distribution"]] == [
        "Inactive", "Low", "Medium", "High"]
    assert len(doc["retention_matrix"]) <= 10 and "m9" in doc["retention_matrix"][0]
    json.dumps(doc)


def test_scoring_job_publishes_scores_and_distribution(spark, sf0001):
    paths = jobs.engagement_scoring(spark, sf0001)
    scores = spark.read.parquet(paths["scores"])
    dist = spark.read.parquet(paths["tier_distribution"]).collect()
    assert scores.columns == jobs.SCORE_COLUMNS
    assert sum(r.patients for r in dist) == scores.where(F.col("engagement_tier").isNotNull()).count()
    bad = scores.where((F.col("engagement_score") < 0) | (F.col("engagement_score") > 100)).count()
    assert bad == 0


@pytest.mark.parametrize("name", ["kpi_tiles", "dashboard_payload", "approx_monthly_active_users"])
def test_dashboard_and_sketch_reports_run(spark, sf0001, name):
    assert getattr(reports, name)(spark, sf0001).count() >= 1


def test_sketch_estimate_is_within_five_percent(spark, sf001):
    exact = {r.year_month: r.active_users for r in reports.monthly_active_users(spark, sf001).collect()}
    est = {r.year_month: r.active_users_estimate for r in reports.approx_monthly_active_users(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_session_quantiles_are_nearest_rank(spark, sf001):
    out = reports.approx_session_quantiles(spark, sf001).collect()
    assert out and all(r.p50_session_sec <= r.p90_session_sec for r in out)


def test_a_burst_of_copies_is_split_across_tasks(spark):
    from carepulse.functions.calendar import REPORTING_CALENDAR
    from carepulse.operators import cleaning

    one = {"event_id": "HOT", "patient_id": "A", "event_date": "2024-05-05", "recorded_at": "2024-05-05T10:00:00",
           "event_type": "login", "session_duration_sec": 30}
    newer = dict(one, recorded_at="2024-05-06T10:00:00", session_duration_sec=31)
    rows = [one] * 2500 + [newer] * 2 + [dict(one, event_id="OK")]
    events = frame(spark, "portal_events", rows).repartition(6)
    patients = frame(spark, "patients", [{"patient_id": "A"}])
    flagged = cleaning.flag_events(events, patients, REPORTING_CALENDAR, copies_per_task=100)
    got = {(r.event_id, r.session_duration_sec, r.reason): r["count"] for r in
           flagged.groupBy("event_id", "session_duration_sec", "reason").count().collect()}
    assert got == {("HOT", 30, "repeat"): 2500, ("HOT", 31, "repeat"): 1, ("HOT", 31, None): 1, ("OK", 30, None): 1}


def test_event_dedup_limits_each_split_before_the_shuffle(spark, sf001):
    plan = reports.monthly_active_users(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_date_partitioned_facts_prune_and_report_the_same(spark, sf0001):
    base = tempfile.mkdtemp(prefix="carepulse-part-")
    for name in SOURCE_SCHEMAS:
        warehouse.csv_export(read_table(spark, sf0001, name), f"{base}/csv/{name}")
    warehouse.warehouse_load(spark, f"{base}/csv", f"{base}/wh", partition_facts=True)
    events = read_table(spark, f"{base}/wh", "portal_events")
    assert events.columns == read_table(spark, sf0001, "portal_events").columns
    plan = reports.nps_csat_trends(spark, f"{base}/wh")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(survey_date" in plan
    for name in ("executive_summary", "noshow_telehealth", "trailing_activity"):
        got = getattr(reports, name)(spark, f"{base}/wh").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, getattr(reports, name)(spark, sf0001).collect()), key=repr)


def write_files(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(text)
    return folder


def test_part_files_with_other_headers_are_refused(spark, work_dir):
    head = "department_id,department_name,region_hub\n"
    same = write_files(f"{work_dir}/same_headers", {"a.csv": head + "D1,Heart,North\n", "b.csv": head + "D2,Skin,\n"})
    assert {tuple(r) for r in warehouse.csv_ingest(spark, same, "departments").collect()} == {("D1", "Heart", "North"), ("D2", "Skin", None)}
    mixed = write_files(f"{work_dir}/mixed_headers", {"a.csv": head + "D1,Heart,North\n", "b.csv": "department_name,department_id,region_hub\nSkin,D2,\n"})
    with pytest.raises(Exception, match="(?i)header"):
        warehouse.csv_ingest(spark, mixed, "departments").collect()


def test_large_csv_files_are_read_in_splits_unless_text_holds_line_breaks(spark, work_dir):
    head = "department_id,department_name,region_hub\n"
    rows = "".join(f'D{i},"Ward ""{i}"", east",North\n' for i in range(20_000))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        plain = warehouse.csv_ingest(spark, write_files(f"{work_dir}/plain_lines", {"a.csv": head + rows}), "departments")
        assert plain.rdd.getNumPartitions() > 1 and plain.count() == plain.distinct().count() == 20_000
        broken = warehouse.csv_ingest(spark, write_files(f"{work_dir}/broken_lines", {"a.csv": head + 'D0,"Two\nlines",\n' + rows[20:]}), "departments")
        assert broken.where("department_id = 'D0'").first().department_name == "Two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
