"""CSV text as exporters write it, and months or scores that hold nothing (all rows are made up for the test)."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from carepulse.operators import kpis, measures, slicing
from carepulse.sources import warehouse
from tests.conftest import frame


def test_quoted_text_and_reordered_headers_load_as_written(spark):
    path = Path(tempfile.mkdtemp()) / "providers.csv"
    path.write_text(
        'region,provider_id,extra,provider_name,telehealth_enabled,department_id\n'
        'South,P1,x,"Dr. ""Ann"" B, Jr",True,D1\n'
        'West,P2,y,"Two\nlines",False,D2\n'
    )
    got = {r.provider_id: r.asDict() for r in warehouse.csv_ingest(spark, str(path), "providers").collect()}
    assert got["P1"] == {"provider_id": "P1", "provider_name": 'Dr. "Ann" B, Jr', "department_id": "D1", "region": "South",
                         "telehealth_enabled": True}
    assert got["P2"]["provider_name"] == "Two\nlines" and got["P2"]["department_id"] == "D2" and len(got) == 2


def test_a_missing_column_is_an_error(spark):
    path = Path(tempfile.mkdtemp()) / "departments.csv"
    path.write_text("department_id,department_name\nD1,A\n")
    with pytest.raises(ValueError, match="region_hub"):
        warehouse.csv_ingest(spark, str(path), "departments")


def test_exported_text_reads_back(spark):
    folder = tempfile.mkdtemp()
    names = ['a "quoted" name', "comma, here", "line\nbreak", "back\\slash", ' " ', None]
    rows = [{"provider_id": f"P{i}", "provider_name": n} for i, n in enumerate(names)]
    warehouse.csv_export(frame(spark, "providers", rows), f"{folder}/p")
    back = {r.provider_id: r.provider_name for r in warehouse.csv_ingest(spark, f"{folder}/p", "providers").collect()}
    assert back == {r["provider_id"]: r["provider_name"] for r in rows}


def _events(spark, rows):
    return frame(spark, "portal_events", [
        {"event_id": f"E{i}", "patient_id": p, "event_date": d, "event_type": "login", "recorded_at": f"{d}T10:00:00"}
        for i, (p, d) in enumerate(rows)
    ])


def test_a_month_without_known_patients_counts_zero(spark):
    events = _events(spark, [("A", "2024-01-05"), (None, "2024-02-05")])
    got = kpis.monthly_active_users(events, frame(spark, "patients", [])).collect()
    assert [(r.year_month, r.active_users) for r in got] == [("2024-01", 1), ("2024-02", 0)]


def test_days_without_known_patients_lower_the_daily_mean(spark):
    events = _events(spark, [("A", "2024-01-05"), ("A", "2024-01-06"), ("B", "2024-01-06"), (None, "2024-01-07")])
    row = measures.rolling_mau(events).first()
    assert row.avg_daily_active == 1.0 and row.avg_monthly_active == 2.0


def test_provider_trend_skips_months_without_a_rate(spark):
    visit = lambda i, day, kind, status: {"encounter_id": f"N{i}", "provider_id": "P1", "encounter_date": day, "encounter_type": kind, "status": status}
    rows = [
        visit(1, "2024-01-03", "In-Person Visit", "No-Show"), visit(2, "2024-02-03", "Lab Work", "Completed"),
        visit(3, "2024-03-03", "In-Person Visit", "Completed"), visit(3, "2024-03-03", "In-Person Visit", "Completed"),
        visit(4, "2024-05-03", "In-Person Visit", "No-Show"),
    ]
    got = slicing.provider_noshow_trend(frame(spark, "encounters", rows), frame(spark, "providers", [{"provider_id": "P1"}]))
    assert {r.year_month: (r.no_show_rate, r.rolling_no_show_rate) for r in got.collect()} == {
        "2024-01": (1.0, 1.0), "2024-02": (None, 1.0), "2024-03": (0.0, 0.5), "2024-05": (1.0, 0.5),
    }
