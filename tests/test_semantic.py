"""The semantic model agrees with the fixed-grain measures and with the sliced report."""

from __future__ import annotations

import pytest

from carepulse.operators import semantic
from carepulse.plans import reports
from carepulse.sources.tables import Warehouse
from tests.conftest import normalise


def test_month_grain_matches_the_fixed_measures(spark, sf001):
    w = Warehouse(spark, sf001)
    ev = semantic.evaluate_measures("portal_events", w.portal_events,
                                    ["active_patients", "portal_events", "avg_session_sec"])
    assert normalise(ev.collect()) == normalise(reports.engagement_measures(spark, sf001).collect())
    ops = semantic.evaluate_measures(
        "encounters", w.encounters,
        ["total_encounters", "telehealth_visits", "in_person_visits", "telehealth_adoption", "no_shows", "no_show_rate"],
    )
    assert normalise(ops.collect()) == normalise(reports.operations_measures(spark, sf001).collect())


def test_filters_through_dimensions_match_the_sliced_report(spark, sf001):
    w = Warehouse(spark, sf001)
    got = semantic.evaluate_measures(
        "portal_events", w.portal_events, ["active_patients", "portal_events"], by=["year_month"],
        filters={"region": "South", "insurance_type": "Medicare", "department_id": "D01"}, patients=w.patients,
    )
    sliced = {r.year_month: (r.active_patients, r.portal_events) for r in reports.sliced_measures(spark, sf001).collect()}
    assert {r.year_month: (r.active_patients, r.portal_events) for r in got.collect()} == {
        k: v for k, v in sliced.items() if v[1] > 0
    }


def test_distinct_patients_are_recounted_per_grain(spark, sf001):
    w = Warehouse(spark, sf001)
    by_year = {r.year: r.active_patients for r in semantic.evaluate_measures(
        "portal_events", w.portal_events, ["active_patients"], by=["year"]).collect()}
    hierarchy = {r.period: r.active_patients for r in reports.date_hierarchy(spark, sf001).collect() if r.level == "year"}
    assert by_year == hierarchy


def test_department_names_come_through_the_patient(spark, sf001):
    w = Warehouse(spark, sf001)
    got = semantic.evaluate_measures(
        "portal_events", w.portal_events, ["portal_events", "active_patients"], by=["department_name", "year_month"],
        patients=w.patients, departments=w.departments,
    )
    want = reports.department_engagement(spark, sf001).select("department_name", "year_month", "total_events",
                                                               "active_patients")
    assert normalise(got.collect()) == normalise(want.collect())


def test_unknown_grain_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        semantic.evaluate_measures("surveys", Warehouse(spark, sf001).surveys, ["nps"], by=["colour"])
