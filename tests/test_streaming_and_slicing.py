"""Streaming refreshes against batch results, audiences, scoping and plan shapes (ids made up for the test)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from carepulse.operators import kpis, slicing
from carepulse.plans import reports
from carepulse.sources.tables import read_table
from carepulse.streaming.refresh import MonthlyActivesRefresh, SummaryRefresh, SUMMARY_FACTS, to_envelope
from tests.conftest import frame


def _events(spark):
    rows = [
        ("E1", "A", "2024-01-05", "2024-01-05T10:00:00", 60),
        ("E1", "A", "2024-02-05", "2024-02-01T10:00:00", 90),
        ("E2", "B", "2024-01-06", "2024-01-06T10:00:00", 30),
        ("E2", "B", "2024-01-06", "2024-01-06T10:00:00", 30),
        ("E3", "C", "2024-01-07", "2024-03-20T10:00:00", 30),
        ("E4", "C", "2024-03-07", "2024-03-08T10:00:00", None),
        ("E5", None, "2024-03-09", "2024-03-09T11:00:00", 10),
    ]
    return frame(spark, "portal_events", [
        {"event_id": e, "patient_id": p, "event_date": d, "recorded_at": r, "session_duration_sec": s,
         "event_type": "login"} for e, p, d, r, s in rows
    ])


def test_monthly_actives_stream_drops_late_rows_and_counts_latest(spark):
    base = tempfile.mkdtemp(prefix="carepulse-stream-")
    events = _events(spark).withColumn("_b", F.when(F.col("recorded_at") < "2024-02-01", 1).otherwise(2))
    for b in (1, 2):
        events.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(f"{base}/landing")
        refresh = MonthlyActivesRefresh(spark, f"{base}/store")
        refresh.start(refresh.source(f"{base}/landing"), f"{base}/checkpoint").awaitTermination()
    got = [tuple(r) for r in refresh.result().collect()]
    assert got == [("2024-01", 1, 1), ("2024-02", 1, 1), ("2024-03", 1, 2)]


def test_summary_refresh_equals_the_batch_summary_after_restarts(spark):
    base = tempfile.mkdtemp(prefix="carepulse-refresh-")
    events = _events(spark)
    tables = {
        "portal_events": events,
        "encounters": frame(spark, "encounters", [
            {"encounter_id": "X1", "patient_id": "A", "encounter_date": "2024-01-09",
             "encounter_type": "Telehealth", "status": "Completed"},
            {"encounter_id": "X1", "patient_id": "A", "encounter_date": "2024-01-09",
             "encounter_type": "Telehealth", "status": "Completed"},
            {"encounter_id": "X2", "patient_id": "B", "encounter_date": "2024-03-09",
             "encounter_type": "In-Person Visit", "status": "No-Show"},
        ]),
        "surveys": frame(spark, "surveys", [
            {"survey_id": "S1", "patient_id": "A", "survey_date": "2024-01-10", "nps_score": 10, "csat_score": 4.5}
        ]),
        "campaign_responses": frame(spark, "campaign_responses", [
            {"response_id": "R1", "campaign_id": "C1", "patient_id": "A", "response_date": "2024-02-10",
             "engaged_flag": True}
        ]),
    }
    refresh = SummaryRefresh(spark, f"{base}/store")
    landing = {f: f"{base}/landing/{f}" for f in SUMMARY_FACTS}
    for half in (0, 1):
        for fact, df in tables.items():
            key = SUMMARY_FACTS[fact][1]
            part = df.where((F.xxhash64(F.col(key), F.col(SUMMARY_FACTS[fact][2])) % 2 == 0) == (half == 0))
            part.coalesce(1).write.mode("append").parquet(landing[fact])
        refresh.start(refresh.source(landing, files_per_batch=1), f"{base}/checkpoint").awaitTermination()
    want = kpis.executive_summary(*tables.values()).collect()
    assert refresh.summary().collect() == want


def test_campaign_audience_matches_a_direct_check(spark, sf001):
    patients = read_table(spark, sf001, "patients")
    campaigns = read_table(spark, sf001, "campaigns")
    got = {(r.campaign_id, r.patient_id) for r in slicing.campaign_audience(campaigns, patients).collect()}
    want = set()
    for c in campaigns.collect():
        for p in patients.collect():
            seg = c.target_segment
            ok = {
                "Chronic Condition": p.chronic_condition_flag is True,
                "65+": p.age is not None and p.age >= 65,
                "Medicaid/Uninsured": p.insurance_type in ("Medicaid", "Uninsured"),
            }.get(seg, True)
            if ok and (c.target_department_id is None or p.primary_department_id == c.target_department_id):
                want.add((c.campaign_id, p.patient_id))
    assert got == want


def test_audience_sample_draws_exact_shares_reproducibly(spark, sf001):
    audience = reports.campaign_audience(spark, sf001)
    sample = slicing.audience_sample(audience)
    sizes = {r.campaign_id: r["count"] for r in audience.groupBy("campaign_id").count().collect()}
    drawn = {r.campaign_id: r["count"] for r in sample.groupBy("campaign_id").count().collect()}
    assert drawn == {c: int(n * 0.5 + 0.5) for c, n in sizes.items()}
    assert sample.join(audience, ["campaign_id", "patient_id"], "left_anti").count() == 0
    again = slicing.audience_sample(audience.repartition(3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))
    other = slicing.audience_sample(audience, seed=7)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, sample.collect()))


def test_department_scope_keeps_copies_once_per_grant(spark):
    enc = frame(spark, "encounters", [
        {"encounter_id": "E1", "department_id": "D1"}, {"encounter_id": "E1", "department_id": "D1"},
        {"encounter_id": "E2", "department_id": "D2"}, {"encounter_id": "E3", "department_id": None},
    ])
    grants = frame(spark, "department_grants", [
        {"user_name": "u", "department_id": "D1"}, {"user_name": "u", "department_id": "D1"},
        {"user_name": "u", "department_id": None}, {"user_name": "v", "department_id": "D2"},
    ])
    assert sorted(r.encounter_id for r in slicing.department_scope(enc, grants, "u").collect()) == ["E1", "E1"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udfs_and_no_nested_loops(spark, sf001):
    for name in ["executive_summary", "department_engagement", "campaign_effectiveness", "patient_features",
                 "engagement_tier", "participation_rate", "cohort_retention", "campaign_audience", "sliced_measures"]:
        plan = _plan(getattr(reports, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.nps_csat_trends(spark, sf001))
    assert "ReadSchema: struct<survey_date:date,nps_score:int,csat_score:decimal(2,1)>" in plan
    assert "PushedFilters: [IsNotNull(survey_date), GreaterThanOrEqual(survey_date,2024-01-01)" in plan


def test_year_to_date_patients_match_a_direct_count(spark, sf001):
    out = {r.year_month: r.ytd_active_patients for r in reports.time_intelligence(spark, sf001).collect()}
    ev = read_table(spark, sf001, "portal_events")
    from carepulse.operators.cleaning import latest_events

    latest = latest_events(ev, ["patient_id", "event_date"]).where(
        F.col("event_date").between(dt.date(2024, 1, 1), dt.date(2026, 8, 8)) & F.col("patient_id").isNotNull()
    ).collect()
    for ym in ("2024-03", "2025-07", "2026-08"):
        y, m = int(ym[:4]), int(ym[5:])
        want = {r.patient_id for r in latest if r.event_date.year == y and r.event_date.month <= m}
        assert out[ym] == len(want)


def test_a_replayed_batch_does_not_count_twice(spark):
    base = tempfile.mkdtemp(prefix="carepulse-replay-")
    refresh = MonthlyActivesRefresh(spark, f"{base}/store")
    batch = refresh.on_time(_events(spark))
    refresh.process_batch(batch, 0)
    first = refresh.result().collect()
    refresh.process_batch(batch, 0)
    assert refresh.result().collect() == first


def test_finding_moved_events_sends_each_stored_id_once(spark):
    refresh = MonthlyActivesRefresh(spark, f"{tempfile.mkdtemp(prefix='carepulse-moved-')}/store")
    events = _events(spark)
    refresh.events.add(events.where("recorded_at < '2024-02-01'"), 0)
    refresh.events.add(events.where("recorded_at >= '2024-02-01'"), 1)
    moved = refresh.events.moved_ids(refresh.events.rows(), 1)
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert [r.moved_id for r in moved.collect()] == ["E1"]


def test_a_batch_of_all_facts_is_stored_in_one_pass(spark):
    store = f"{tempfile.mkdtemp(prefix='carepulse-pass-')}/store"
    refresh = SummaryRefresh(spark, store)
    batch = to_envelope("portal_events", _events(spark)).unionByName(
        to_envelope("surveys", frame(spark, "surveys", [{"survey_id": "S1", "patient_id": "A", "survey_date": "2024-01-10", "nps_score": 10}]))
    )
    refresh.process_batch(batch, 0)
    stored = spark.read.parquet(f"{store}/rows/batch_id=0").groupBy("fact").count().collect()
    assert {r["fact"]: r["count"] for r in stored} == {"portal_events": 7, "surveys": 1}
