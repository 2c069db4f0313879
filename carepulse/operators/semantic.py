"""A small semantic model: named BI measures evaluated at any grain, filtered through dimensions.

A measure is defined once, as partial aggregates over a fact plus a final
expression, and can then be evaluated by any mix of date parts (year,
quarter, year_month), patient attributes and department attributes, with
equality filters on the same attributes. Facts are first reduced to
(patient, department, date-part) grain, so dimension attributes are joined
to pre-aggregated rows, never to raw events, and distinct patient counts
stay exact at every grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, year_month
from carepulse.functions.rounding import safe_ratio
from carepulse.operators.cleaning import distinct_encounters, latest_events

DATE_PARTS = ("year", "quarter", "year_month")
PATIENT_ATTRIBUTES = ("region", "insurance_type", "gender", "chronic_condition_flag", "portal_enrolled",
                      "preferred_device", "primary_department_id")
DEPARTMENT_ATTRIBUTES = ("department_id", "department_name", "region_hub")

# Per fact: its date column, the partial aggregates, and the measures as
# expressions over those partials (ratios are unrounded, NULL on a zero denominator).
FACTS = {
    "portal_events": {
        "date": "event_date",
        "partials": lambda: [
            F.count("*").alias("_rows"),
            F.sum("session_duration_sec").alias("_dur_sum"),
            F.count("session_duration_sec").alias("_dur_n"),
        ],
        "measures": {
            "active_patients": lambda: F.count_distinct("patient_id"),
            "portal_events": lambda: F.sum("_rows"),
            "avg_session_sec": lambda: F.try_divide(F.sum("_dur_sum").cast("double"), F.sum("_dur_n").cast("double")),
        },
    },
    "encounters": {
        "date": "encounter_date",
        "partials": lambda: [
            F.count("*").alias("_rows"),
            F.count_if(F.col("encounter_type") == "Telehealth").alias("_tele"),
            F.count_if(F.col("encounter_type") == "In-Person Visit").alias("_inp"),
            F.count_if(F.col("status") == "No-Show").alias("_ns"),
        ],
        "measures": {
            "total_encounters": lambda: F.sum("_rows"),
            "telehealth_visits": lambda: F.sum("_tele"),
            "in_person_visits": lambda: F.sum("_inp"),
            "telehealth_adoption": lambda: safe_ratio(F.sum("_tele"), F.sum("_tele") + F.sum("_inp")),
            "no_shows": lambda: F.sum("_ns"),
            "no_show_rate": lambda: safe_ratio(F.sum("_ns"), F.sum("_inp")),
        },
    },
    "surveys": {
        "date": "survey_date",
        "partials": lambda: [
            F.count("*").alias("_rows"),
            F.count_if(F.col("nps_score") >= 9).alias("_prom"),
            F.count_if(F.col("nps_score") <= 6).alias("_det"),
            F.sum((F.col("csat_score") * 10).cast("long")).alias("_csat10"),
            F.count("csat_score").alias("_csat_n"),
        ],
        "measures": {
            "survey_responses": lambda: F.sum("_rows"),
            "promoters": lambda: F.sum("_prom"),
            "detractors": lambda: F.sum("_det"),
            "nps": lambda: F.lit(100.0) * safe_ratio(F.sum("_prom") - F.sum("_det"), F.sum("_rows")),
            "avg_csat": lambda: F.try_divide(F.sum("_csat10").cast("double"), F.sum("_csat_n") * 10.0),
        },
    },
    "campaign_responses": {
        "date": "response_date",
        "partials": lambda: [F.count("*").alias("_rows"), F.count_if(F.col("engaged_flag")).alias("_eng")],
        "measures": {
            "campaign_touches": lambda: F.sum("_rows"),
            "campaign_engaged": lambda: F.sum("_eng"),
            "engagement_rate": lambda: safe_ratio(F.sum("_eng"), F.sum("_rows")),
        },
    },
}


def _date_part(name: str, day: Column) -> Column:
    if name == "year":
        return F.year(day).cast("string")
    if name == "quarter":
        return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    return year_month(day)


def evaluate_measures(
    fact: str,
    rows: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = ("year_month",),
    filters: dict[str, object] | None = None,
    patients: DataFrame | None = None,
    departments: DataFrame | None = None,
    cal: Calendar | None = REPORTING_CALENDAR,
) -> DataFrame:
    """Evaluate named measures of ``fact`` grouped by ``by`` under equality ``filters``.

    ``by`` and ``filters`` may name date parts, patient attributes and
    department attributes. The department is the encounter's own for
    encounters and the patient's primary department for the other facts.
    ``cal`` restricts the fact to the calendar (``None`` keeps every date).
    """
    spec = FACTS[fact]
    filters = dict(filters or {})
    wanted = list(dict.fromkeys([*by, *filters]))
    unknown = [c for c in wanted if c not in DATE_PARTS + PATIENT_ATTRIBUTES + DEPARTMENT_ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown grain or filter columns: {unknown}")
    day = F.col(spec["date"])
    if fact == "portal_events":
        base = latest_events(rows, ["patient_id", spec["date"], "session_duration_sec"])
    elif fact == "encounters":
        base = distinct_encounters(rows)
    else:
        base = rows
    if cal is not None:
        base = base.where(cal.contains(day))
    dates = [c for c in wanted if c in DATE_PARTS]
    base = base.select("*", *[_date_part(c, day).alias(c) for c in dates])
    needs_patient = any(c in PATIENT_ATTRIBUTES for c in wanted) or (
        fact != "encounters" and any(c in DEPARTMENT_ATTRIBUTES for c in wanted)
    )
    keys = ["patient_id", *(["department_id"] if fact == "encounters" else []), *dates]
    partial = base.groupBy(*keys).agg(*spec["partials"]())
    if needs_patient:
        attrs = [c for c in PATIENT_ATTRIBUTES if c in wanted or c == "primary_department_id"]
        partial = partial.join(patients.select("patient_id", *attrs), "patient_id")
        if fact != "encounters":
            partial = partial.withColumn("department_id", F.col("primary_department_id"))
    if any(c in DEPARTMENT_ATTRIBUTES and c != "department_id" for c in wanted):
        partial = partial.join(departments.select(*DEPARTMENT_ATTRIBUTES), "department_id")
    for column, value in filters.items():
        partial = partial.where(F.col(column) == F.lit(value))
    out = partial.groupBy(*by).agg(*[spec["measures"][m]().alias(m) for m in measures])
    return out.orderBy(*by) if by else out
