"""Hand-built edge cases of the monthly KPI reports (all ids are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepulse.functions.rounding import pct, round_ratio
from carepulse.operators import kpis
from tests.conftest import frame

D = dt.date


def ev(i, patient, day, recorded=None, type_="login", dur=60):
    return {
        "event_id": f"EV{i}", "patient_id": patient, "event_date": day, "event_type": type_,
        "session_duration_sec": dur, "recorded_at": recorded or f"{day}T12:00:00",
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cumulative_enrolment_is_null_in_months_without_signups(spark):
    patients = frame(spark, "patients", [
        {"patient_id": "A", "portal_enrolled": True, "portal_signup_date": "2024-01-03"},
        {"patient_id": "B", "portal_enrolled": True, "portal_signup_date": "2024-01-20"},
    ])
    events = frame(spark, "portal_events", [
        ev(1, "A", "2024-01-05"), ev(2, "A", "2024-02-05"), ev(3, "A", "2023-05-01"),
    ])
    out = rows(kpis.monthly_active_users(events, patients))
    assert out == [("2024-01", 1, 2, 50.0), ("2024-02", 1, None, None)]


def test_latest_row_of_a_resent_event_wins(spark):
    patients = frame(spark, "patients", [{"patient_id": "A"}, {"patient_id": "B"}])
    events = frame(spark, "portal_events", [
        ev(1, "A", "2024-01-05", "2024-01-05T10:00:00"),
        ev(1, "B", "2024-02-05", "2024-02-06T10:00:00"),
        ev(2, "A", "2024-01-07"), ev(2, "A", "2024-01-07"),
    ])
    out = rows(kpis.monthly_active_users(events, patients))
    assert [(m, a) for m, a, _, _ in out] == [("2024-01", 1), ("2024-02", 1)]
    summary = {r["year_month"]: r["portal_events"] for r in kpis.executive_summary(
        events, frame(spark, "encounters", []), frame(spark, "surveys", []),
        frame(spark, "campaign_responses", [])).collect()}
    assert summary["2024-01"] == 1 and summary["2024-02"] == 1


def test_panel_counts_arrivals_before_the_calendar(spark):
    patients = frame(spark, "patients", [{"patient_id": "A", "patient_since": "2020-01-01"}])
    out = kpis.participation_rate(frame(spark, "portal_events", []), patients).collect()
    assert len(out) == 32
    assert {(r.panel_size, r.participating_patients, r.participation_rate_pct, r.chronic_participants) for r in out} == {
        (1, 0, 0.0, 0)
    }


def test_department_ranks_share_ties_and_skip(spark):
    departments = frame(spark, "departments", [
        {"department_id": f"D{i}", "department_name": n} for i, n in enumerate(["X", "Y", "Z"])
    ])
    patients = frame(spark, "patients", [
        {"patient_id": f"P{i}", "primary_department_id": f"D{i}"} for i in range(3)
    ])
    events = []
    for p, n in [(0, 5), (1, 5), (2, 3)]:
        events += [ev(f"{p}-{k}", f"P{p}", "2024-03-0" + str(k + 1)) for k in range(n)]
    out = kpis.department_engagement(frame(spark, "portal_events", events), patients, departments)
    assert sorted((r.department_name, r.engagement_rank_in_month) for r in out.collect()) == [
        ("X", 1), ("Y", 1), ("Z", 3)
    ]


def test_cohort_offsets_are_month_differences(spark):
    patients = frame(spark, "patients", [
        {"patient_id": "A", "portal_enrolled": True, "portal_signup_date": "2024-01-31"}
    ])
    events = frame(spark, "portal_events", [
        ev(1, "A", "2024-01-02"), ev(2, "A", "2024-03-01"), ev(3, "A", "2025-02-01"),
    ])
    out = kpis.cohort_retention(events, patients).collect()
    assert [(r.cohort_month, r.months_since_signup, r.retention_pct) for r in out] == [
        ("2024-01", 0, 100.0), ("2024-01", 2, 100.0)
    ]


def test_rounding_is_half_away_from_zero_in_integers(spark):
    df = spark.createDataFrame([(39, 48), (4, 64), (-1, 8), (1, 0), (-1, 200)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [81.3, 6.3, -12.5, None, -0.5]
    lift = spark.createDataFrame([(113 - 90, 100)], "a long, b long").select(round_ratio(F.col("a"), F.col("b"), 2))
    assert lift.first()[0] == 0.23


def test_visit_rates_are_null_without_visits(spark):
    departments = frame(spark, "departments", [{"department_id": "D1", "department_name": "Lab"}])
    encounters = frame(spark, "encounters", [
        {"encounter_id": "E1", "department_id": "D1", "encounter_date": "2024-02-02",
         "encounter_type": "Lab Work", "status": "Completed"},
        {"encounter_id": "E1", "department_id": "D1", "encounter_date": "2024-02-02",
         "encounter_type": "Lab Work", "status": "Completed"},
    ])
    out = kpis.noshow_telehealth(encounters, departments).collect()
    assert [(r.total_encounters, r.telehealth_adoption_pct, r.no_show_rate_pct) for r in out] == [(1, None, None)]


def test_campaign_windows_and_pooled_touches(spark):
    campaigns = frame(spark, "campaigns", [
        {"campaign_id": "C1", "campaign_name": "One", "start_date": "2024-05-01", "channel": "SMS"},
        {"campaign_id": "C2", "campaign_name": "Two", "start_date": "2024-05-01", "channel": "SMS"},
    ])
    touch_day = D(2024, 6, 1)
    events = [ev(f"a{k}", "A", str(touch_day + dt.timedelta(days=k))) for k in (-31, -30, -1, 0, 30, 31)]
    events += [ev("b1", "B", "2024-06-02")]
    responses = frame(spark, "campaign_responses", [
        {"response_id": "R1", "campaign_id": "C1", "patient_id": "A", "response_date": "2024-06-01",
         "engaged_flag": False},
        {"response_id": "R2", "campaign_id": "C2", "patient_id": "B", "response_date": "2024-06-01",
         "engaged_flag": True},
        {"response_id": "R3", "campaign_id": "C2", "patient_id": "B", "response_date": "2024-06-01",
         "engaged_flag": True},
        {"response_id": "R4", "campaign_id": "C9", "patient_id": "B", "response_date": "2024-06-01"},
    ])
    out = {r.campaign_id: r for r in kpis.campaign_effectiveness(
        responses, campaigns, frame(spark, "portal_events", events)).collect()}
    assert set(out) == {"C1", "C2"}
    one = out["C1"]
    assert (one.avg_events_30d_before, one.avg_events_30d_after, one.avg_engagement_lift) == (2.0, 2.0, 0.0)
    two = out["C2"]
    assert (two.patients_reached, two.patients_engaged, two.campaign_engagement_rate_pct) == (1, 2, 200.0)
    assert two.avg_events_30d_after == 2.0


def test_nps_counts_null_scores_as_responses_and_skips_empty_months(spark):
    scores = [10, 9, 8, 6, None]
    surveys = frame(spark, "surveys", [
        {"survey_id": f"S{i}", "patient_id": "A", "survey_date": "2024-01-10", "nps_score": s, "csat_score": 4.0}
        for i, s in enumerate(scores)
    ] + [{"survey_id": "S9", "patient_id": "A", "survey_date": "2024-03-10", "nps_score": 10, "csat_score": 4.5}])
    out = kpis.nps_csat_trends(surveys).collect()
    assert [(r.year_month, r.responses, r.nps_score) for r in out] == [("2024-01", 5, 20.0), ("2024-03", 1, 100.0)]
    assert out[1].nps_mom_change == 80.0 and out[1].csat_mom_change == 0.5


def test_summary_is_gap_free_with_zero_counts_and_null_rates(spark):
    out = kpis.executive_summary(
        frame(spark, "portal_events", [ev(1, "A", "2024-01-05")]), frame(spark, "encounters", []),
        frame(spark, "surveys", []), frame(spark, "campaign_responses", []),
    ).collect()
    assert len(out) == 32
    feb = out[1]
    assert (feb.active_users, feb.portal_events, feb.avg_session_sec, feb.no_show_rate_pct, feb.nps_score) == (
        0, 0, None, None, None
    )
