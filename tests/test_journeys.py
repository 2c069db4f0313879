"""Silent spells, traced surveys, telehealth starts and earlier publications on small hand-built tables (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from carepulse.operators import journeys, publication
from tests.conftest import frame

D = dt.date


def event(i, patient, date, recorded="2024-01-02 00:00:00", **more):
    return {"event_id": f"EV{i}", "patient_id": patient, "event_date": date, "recorded_at": recorded, "event_type": "login", **more}


def test_silent_spells_with_touches_up_to_the_return(spark):
    patients = frame(spark, "patients", [{"patient_id": p, "portal_enrolled": e, "portal_signup_date": s} for p, e, s in
                                         [("A", True, "2024-01-01"), ("B", True, "2024-05-01"), ("C", True, None), ("D", False, "2024-01-01")]])
    events = frame(spark, "portal_events", [event(1, "A", "2024-01-01"), event(2, "A", "2024-03-01"), event(3, "A", "2024-04-29"), event(4, "D", "2024-01-01")])
    touched = [("R1", "X", "2024-01-01"), ("R2", "X", "2024-03-01"), ("R3", "Y", "2024-03-01"), ("R4", "Z", "2024-02-01"), ("R5", "X", None)]
    responses = frame(spark, "campaign_responses", [{"response_id": r, "campaign_id": c, "patient_id": "A", "response_date": d} for r, c, d in touched])
    campaigns = frame(spark, "campaigns", [{"campaign_id": c} for c in "XY"])
    spells = journeys.silent_spells(patients, events, D(2024, 6, 30))
    touches = journeys.touches_in_silence(spells, responses, campaigns, D(2024, 6, 30))
    assert sorted(map(tuple, journeys.dormancy_returns(spells, touches).collect())) == [
        ("A", D(2024, 1, 1), D(2024, 3, 1), 60, 2, "Y", D(2024, 3, 1)),
        ("A", D(2024, 4, 29), None, 62, 0, None, None),
        ("B", D(2024, 5, 1), None, 60, 0, None, None),
    ]
    assert sorted(map(tuple, journeys.returns_by_campaign(touches).collect())) == [("X", 1, 1), ("Y", 1, 1)]


def test_surveys_follow_the_latest_completed_visit(spark):
    visits = [("E1", "A", "2024-02-01", "Completed"), ("E2", "A", "2024-02-10", "Completed"), ("E3", "A", "2024-02-10", "Completed"), ("E4", "A", "2024-02-12", "No-Show")]
    encounters = frame(spark, "encounters", [{"encounter_id": e, "patient_id": p, "encounter_date": d, "status": s} for e, p, d, s in [*visits, visits[2]]])
    asked = [("S1", "2024-02-12", 10), ("S2", "2024-02-09", None), ("S3", "2024-03-12", 3), ("S4", "2024-01-31", 9)]
    surveys = frame(spark, "surveys", [{"survey_id": s, "patient_id": "A", "survey_date": d, "nps_score": n} for s, d, n in asked])
    traced = journeys.surveys_with_visits(surveys, encounters)
    assert {r.survey_id: r.encounter_id for r in traced.collect()} == {"S1": "E3", "S2": "E1", "S3": None, "S4": None}
    total = journeys.visit_satisfaction(traced).where("level = 'all'").first()
    assert tuple(total) == ("all", "all", 2, 50.0, None)


def test_telehealth_start_against_in_person_patients(spark):
    patients = frame(spark, "patients", [{"patient_id": p, "portal_enrolled": True, "portal_signup_date": s} for p, s in [("A", "2024-01-01"), ("B", "2024-01-01"), ("C", "2024-03-01")]])
    visits = [("A", "Telehealth", "2024-03-10"), ("A", "In-Person Visit", "2024-03-01"), ("B", "In-Person Visit", "2024-03-05"), ("C", "Telehealth", "2024-03-10")]
    encounters = frame(spark, "encounters", [{"encounter_id": f"E{i}", "patient_id": p, "encounter_type": t, "encounter_date": d, "status": "Completed"} for i, (p, t, d) in enumerate(visits)])
    days = [("A", "2024-03-10"), ("A", "2024-03-11"), ("A", "2024-04-09"), ("A", "2024-04-10"), ("A", "2024-02-09"), ("B", "2024-03-04")]
    events = frame(spark, "portal_events", [event(i, p, d) for i, (p, d) in enumerate(days)])
    assert [tuple(r) for r in journeys.telehealth_effect(patients, encounters, events).collect()] == [("2024-03", 1, 1, 1.0, -1.0, 2.0)]


def test_corrections_change_only_later_publications(spark):
    rows = [
        event(1, "A", "2024-01-05", "2024-01-31 23:59:59", session_duration_sec=10),
        event(1, "B", "2024-02-05", "2024-02-10 00:00:00", session_duration_sec=30),  # moves the event to another patient and month
        event(2, "A", "2024-01-06", "2024-02-01 00:00:00", session_duration_sec=20),
        event(3, None, "2024-01-07", "2024-01-08 00:00:00"),
    ]
    dates = [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]

    def figures(events):
        found = publication.published_figures_history(frame(spark, "portal_events", events), dates)
        return {(r.published_on, r.year_month): tuple(r)[2:] for r in found.collect()}

    assert figures(rows) == {
        (dates[0], "2024-01"): (1, 2, 10.0, None, None),
        (dates[1], "2024-01"): (1, 2, 20.0, 0, 0), (dates[1], "2024-02"): (1, 1, 30.0, None, None),
        (dates[2], "2024-01"): (1, 2, 20.0, 0, 0), (dates[2], "2024-02"): (1, 1, 30.0, 0, 0), (dates[2], "2024-03"): (0, 0, None, None, None),
    }
    assert figures([]) == {key: (0, 0, None, *((0, 0) if key[0].month > int(key[1][-2:]) else (None, None))) for key in figures(rows)}
