"""Score history, forecasts, filter cube, conforming and outreach on small hand-built tables (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from carepulse.operators import conform, forecast, history, models, outreach
from carepulse.operators.cleaning import latest_events
from carepulse.plans import jobs
from carepulse.sources.tables import Warehouse
from tests.conftest import frame

DAY = dt.timedelta(days=1)


def event(i, patient, date, recorded="2026-08-09 00:00:00", **more):
    return {"event_id": f"EV{i}", "patient_id": patient, "event_date": date, "recorded_at": recorded, "event_type": "login", **more}


def test_of_tied_rows_the_one_with_fewest_nulls_counts(spark):
    rows = [event(1, "A", None, event_type=None), event(1, "B", "2026-01-02"), event(1, "C", "2026-01-01", recorded="2026-01-01 00:00:00", device_type="x")]
    kept = latest_events(frame(spark, "portal_events", rows)).collect()
    assert [r.patient_id for r in kept] == ["B"]


def test_month_ends_close_with_the_calendar():
    ends = history.month_ends()
    assert len(ends) == 32 and ends[0] == dt.date(2024, 1, 31) and ends[1] == dt.date(2024, 2, 29) and ends[-1] == dt.date(2026, 8, 8)


def test_later_events_never_change_earlier_scores(spark):
    patients = frame(spark, "patients", [
        {"patient_id": p, "portal_enrolled": e, "portal_signup_date": s}
        for p, e, s in [("A", True, "2024-01-10"), ("B", True, None), ("C", True, "2024-03-01"), ("D", False, "2024-01-01")]
    ])
    draw = random.Random(4)
    rows = [event(i, draw.choice("ABCD"), str(dt.date(2023, 12, 1) + draw.randrange(150) * DAY)) for i in range(80)] + [event(99, "A", None, event_type="message_sent")]
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]

    def scores(events):
        found = history.features_by_date(patients, frame(spark, "portal_events", events), dates)
        return {(r.as_of, r.patient_id): tuple(r)[2:] for r in history.score_history(found).collect()}

    whole, early = scores(rows), scores([r for r in rows if not r["event_date"] or r["event_date"] <= "2024-02-29"])
    assert {k: v for k, v in whole.items() if k[0] < dates[2]} == {k: v for k, v in early.items() if k[0] < dates[2]}
    assert {k for k in whole if k[1] == "C"} == {(dates[2], "C")} and not any(k[1] == "D" for k in whole)
    assert whole[dates[2], "C"][2:] == (None, None) and whole[dates[1], "A"][2] == whole[dates[0], "A"][1]


def test_all_dates_of_a_patient_are_counted_in_one_partition(spark):
    patients = frame(spark, "patients", [{"patient_id": "A", "portal_enrolled": True, "portal_signup_date": "2024-01-10"}])
    events = frame(spark, "portal_events", [event(1, "A", "2024-02-01")])
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    plan = history.features_by_date(patients, events, dates)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(patient_id" in plan and not re.search(r"Exchange hashpartitioning\([^)]*as_of", plan)


def test_events_and_scores_are_dealt_out_before_they_are_sorted(spark):
    patients = frame(spark, "patients", [{"patient_id": "A", "portal_enrolled": True, "portal_signup_date": "2024-01-10"}])
    events = frame(spark, "portal_events", [event(1, "A", "2024-02-01")])
    features = history.features_by_date(patients, events, [dt.date(2024, 1, 31), dt.date(2024, 2, 29)])
    stored = spark.createDataFrame(features.collect(), features.schema)

    def exchange_below(df, node):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return re.search(r"Exchange .*", plan[plan.rindex(node) :])[0]

    assert re.match(r"Exchange hashpartitioning\(event_id.* REPARTITION_BY_NUM", exchange_below(features, "WindowGroupLimit"))
    assert re.match(r"Exchange hashpartitioning\(patient_id#\d+, event_date.* REPARTITION_BY_NUM", exchange_below(features, "HashAggregate"))
    assert re.match(r"Exchange hashpartitioning\(patient_id.* REPARTITION_BY_NUM", exchange_below(history.score_history(stored), "Window [lag"))


def test_forecast_uses_nothing_after_its_date(spark, sf001):
    w, as_of = Warehouse(spark, sf001), dt.date(2026, 6, 9)
    got = forecast.inactivity_forecast(w.patients, w.portal_events, as_of)
    rows = {r.patient_id: r for r in got.collect()}
    assert sorted(r.risk_rank for r in rows.values()) == list(range(1, len(rows) + 1))
    assert all(0 <= r.p_goes_dark <= 1 and r.days_since_last_active < 60 for r in rows.values())
    assert models.roc_auc(got, "went_dark", "p_goes_dark").first().auc >= 0.8
    before = forecast.inactivity_forecast(w.patients, latest_events(w.portal_events).where(F.col("event_date") <= F.lit(as_of)), as_of)
    again = {r.patient_id: r for r in before.collect()}
    assert again.keys() == rows.keys() and {r.went_dark for r in again.values()} == {1}
    assert all(again[p].p_goes_dark == pytest.approx(r.p_goes_dark, abs=1e-9) for p, r in rows.items())


def test_forecast_without_known_outcomes(spark):
    patients = frame(spark, "patients", [{"patient_id": p, "portal_enrolled": True, "portal_signup_date": "2025-01-01"} for p in "AB"])
    events = frame(spark, "portal_events", [event(1, "A", "2026-08-01"), event(2, "B", "2026-08-02")])
    rows = forecast.inactivity_forecast(patients, events, dt.date(2026, 8, 8)).collect()
    assert {(r.patient_id, r.p_goes_dark, r.risk_rank, r.went_dark) for r in rows} == {("A", 0.5, 1, None), ("B", 0.5, 2, None)}


def test_risk_list_ranks_every_eligible_patient(spark, sf001, work_dir):
    ranked = jobs.disengagement_risk_list(spark, sf001, f"{work_dir}/risk")
    rows = ranked.orderBy("risk_rank").collect()
    assert [r.risk_rank for r in rows] == list(range(1, len(rows) + 1))
    key = [(r.p_disengaged is None, -(r.p_disengaged or 0), r.patient_id) for r in rows]
    assert key == sorted(key)
    missing = {r.patient_id for r in spark.read.parquet(f"{work_dir}/risk/missing_inputs").collect()}
    assert missing == {r.patient_id for r in rows if r.p_disengaged is None} and 0 < len(missing) < len(rows) / 5
    used = [r for r in spark.read.parquet(f"{work_dir}/risk/models").collect() if r.used]
    assert len(used) == 1 and used[0].auc >= 0.8


def test_conforming_twice_changes_nothing(spark, odd, work_dir):
    first, second = f"{work_dir}/conformed", f"{work_dir}/conformed_again"
    jobs.category_conform(spark, odd, first)
    report = jobs.category_conform(spark, first, second)
    assert report.where("not stored_value <=> conformed_value").count() == 0
    for name in conform.CATEGORY_COLUMNS:
        before, after, again = (Warehouse(spark, root).table(name) for root in (odd, first, second))
        assert before.count() == after.count() and after.exceptAll(again).count() == again.exceptAll(after).count() == 0
        others = [c for c in before.columns if c not in conform.CATEGORY_COLUMNS[name]]
        assert before.select(others).exceptAll(after.select(others)).count() == 0


def test_spelling_with_the_most_rows_wins(spark):
    rows = [{"region": r} for r in ["South"] * 2 + [" South\n"] + ["SOUTH"] * 2 + ["west", "West", " \t", None, ""]]
    table = frame(spark, "providers", rows)
    found = conform.category_spellings(table, ["region"])
    assert {r.stored_value: (r.conformed_value, r.row_count) for r in found.collect()} == {
        "South": ("South", 2), " South\n": ("South", 1), "SOUTH": ("South", 2), "west": ("West", 1), "West": ("West", 1), " \t": (None, 1), "": (None, 1),
    }
    after = [r.region for r in conform.conform_table(table, ["region"], found).collect()]
    assert sorted(after, key=str) == [None] * 3 + ["South"] * 5 + ["West"] * 2


def test_growth_that_all_patients_share_cancels_out(spark):
    patients = frame(spark, "patients", [{"patient_id": p, "age": a} for p, a in [("A", 70), ("B", 80), ("C", 90), ("D", 20), ("E", None)]])
    campaigns = frame(spark, "campaigns", [
        {"campaign_id": "X", "start_date": "2025-03-01", "end_date": "2025-03-10", "target_segment": "65+", "channel": "Email+SMS+Email"},
        {"campaign_id": "Y", "start_date": "2025-03-01", "end_date": None, "channel": "SMS"},
        {"campaign_id": "Z", "start_date": "2025-03-01", "end_date": "2025-03-10", "target_department_id": "D77", "channel": ""},
    ])
    responses = frame(spark, "campaign_responses", [
        {"response_id": f"R{i}", "campaign_id": c, "patient_id": p, "response_date": "2025-03-05", "engaged_flag": i == 0}
        for i, (c, p) in enumerate([("X", "A"), ("X", "A"), ("X", "D"), ("Y", "A"), ("Q", "B")])
    ])
    days = ["2025-02-28", "2025-01-30", "2025-01-29", "2025-03-11", "2025-03-11", "2025-04-09", "2025-04-10", "2025-03-05"]
    events = frame(spark, "portal_events", [event(i, "A", d) for i, d in enumerate(days)] + [event(50, "B", "2025-03-12"), event(51, "D", "2025-03-12")])
    got = outreach.campaign_control_lift(campaigns, responses, patients, events).collect()
    assert [tuple(r) for r in got] == [("X", 1, 2, 1.0, 0.5, 0.5)]
    channels = {r.channel: tuple(r)[1:5] for r in outreach.channel_effectiveness(responses, campaigns, events).collect()}
    assert channels == {"Email": (1, 2, 3, 1), "SMS": (2, 2, 4, 1)}
