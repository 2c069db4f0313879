"""Prepared events, month-wise stream storage and the published model results (ids made up for the test)."""

from __future__ import annotations

import tempfile

from carepulse.functions.calendar import REPORTING_CALENDAR
from carepulse.operators import cleaning
from carepulse.plans import jobs, reports
from carepulse.sources.schemas import PORTAL_EVENTS
from carepulse.sources.tables import PreparedWarehouse
from carepulse.streaming.refresh import MonthlyActivesRefresh, StoredEvents
from tests.conftest import frame, normalise


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_on_prepared_events_shuffle_no_events_and_filter_the_scan(spark, odd):
    prepared = PreparedWarehouse(spark, odd, tempfile.mkdtemp(prefix="carepulse-prepared-"))
    plan = _plan(reports.monthly_active_users(spark, prepared))
    assert "hashpartitioning(event_id" not in plan
    assert "GreaterThanOrEqual(event_date,2024-01-01)" in plan
    for name in ("monthly_active_users", "executive_summary", "trailing_activity", "campaign_effectiveness"):
        report = getattr(reports, name)
        assert normalise(report(spark, prepared).collect()) == normalise(report(spark, odd).collect())


def _event(event: str | None, patient: str, day: str, recorded: str) -> dict:
    return {"event_id": event, "patient_id": patient, "event_date": day, "recorded_at": f"{recorded}T10:00:00"}


def test_an_event_that_changes_month_corrects_both_and_stays_corrected(spark):
    refresh = MonthlyActivesRefresh(spark, tempfile.mkdtemp(prefix="carepulse-months-"))
    batches = [
        [_event("E1", "A", "2024-01-05", "2024-01-05"), _event("E2", "B", "2024-01-06", "2024-01-06")],
        [_event("E1", "A", "2024-02-05", "2024-02-06")],
        # January is touched again by another event: E1 must not come back to it.
        [_event("E3", "C", "2024-01-09", "2024-02-07"), _event(None, "D", "2024-03-01", "2024-03-01")],
    ]
    want = [
        [("2024-01", 2, 2)],
        [("2024-01", 1, 1), ("2024-02", 1, 1)],
        [("2024-01", 2, 2), ("2024-02", 1, 1), ("2024-03", 1, 1)],
    ]
    for i, (rows, expected) in enumerate(zip(batches, want)):
        refresh.process_batch(frame(spark, "portal_events", rows), i)
        assert [tuple(r) for r in refresh.result().collect()] == expected


def test_a_refresh_reads_only_the_months_it_recomputes(spark):
    stored = StoredEvents(spark, tempfile.mkdtemp(prefix="carepulse-rows-"), PORTAL_EVENTS, "event_date", REPORTING_CALENDAR)
    stored.add(frame(spark, "portal_events", [
        _event("E1", "A", "2024-01-05", "2024-01-05"), _event("E2", "B", "2024-02-06", "2024-02-06"),
        _event("E3", "B", "2031-02-06", "2024-02-06"),
    ]), 0)
    january = stored.of_months(["2024-01"])
    assert [r.event_id for r in january.collect()] == ["E1"]
    assert "PartitionFilters: [isnotnull(stored_month" in _plan(january)


def test_many_differing_versions_of_one_event_spread_over_tasks(spark):
    rows = [dict(_event("HOT", "A", "2024-05-05", "2024-05-05"), session_duration_sec=i) for i in range(3000)]
    events = frame(spark, "portal_events", [*rows, _event("HOT", "A", "2024-05-06", "2024-05-07")]).repartition(4)
    flagged = cleaning.flag_events(events, frame(spark, "patients", [{"patient_id": "A"}]), REPORTING_CALENDAR)
    accepted = cleaning.accepted(flagged).collect()
    assert [str(r.event_date) for r in accepted] == ["2024-05-06"]
    repeats = flagged.where("reason = 'repeat'")
    assert sorted(r.session_duration_sec for r in repeats.collect()) == list(range(3000))
    # Each split sends one row of an event to be ranked, and whole contents are dealt out.
    assert "WindowGroupLimit" in _plan(repeats)


def test_models_reach_their_accuracy_and_rank_every_eligible_patient(spark, sf001):
    paths = jobs.disengagement_model(spark, sf001)
    metrics = {r.model: r for r in spark.read.parquet(paths["metrics"]).collect()}
    assert set(metrics) == {"logistic_regression", "random_forest"}
    assert all(r.auc >= 0.80 for r in metrics.values())
    ranked = spark.read.parquet(paths["risk_list"]).collect()
    left_out = metrics["random_forest"].train_rows_left_out + metrics["random_forest"].test_rows_left_out
    labels = {r.patient_id: r.disengaged for r in reports.churn_label(spark, sf001).collect()}
    assert len(ranked) + left_out == len(labels)
    assert all(labels[r.patient_id] == r.disengaged for r in ranked)
    risks = [r.p_disengaged for r in ranked]
    higher = {p: sum(q > p for q in risks) for p in set(risks)}
    assert all(r.risk_rank == higher[r.p_disengaged] + 1 for r in ranked)
