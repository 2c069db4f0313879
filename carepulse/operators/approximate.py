"""Approximate and histogram-based aggregates for very large event volumes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, year_month
from carepulse.operators.cleaning import latest_events


def approx_monthly_active_users(events: DataFrame, cal: Calendar = REPORTING_CALENDAR,
                                rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active patients per month (HyperLogLog++, relative error ``rsd``).

    One scan with map-side sketches and no shuffle of raw rows: repeated rows
    cannot change a distinct estimate, so no deduplication pass is needed.
    """
    ev = events.where(cal.contains(F.col("event_date")))
    return (
        ev.groupBy(month_of(F.col("event_date")).alias("month"))
        .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("active_users_estimate"))
        .select(year_month(F.col("month")).alias("year_month"), "active_users_estimate")
        .orderBy("year_month")
    )


def session_quantiles(
    events: DataFrame,
    patients: DataFrame,
    departments: DataFrame,
    cal: Calendar = REPORTING_CALENDAR,
    quantiles: tuple[float, float] = (0.5, 0.9),
) -> DataFrame:
    """Median and 90th-percentile session length per department name and month.

    Durations are reduced to a histogram per (patient, month, duration) before
    they meet the patient dimension, then to one per (department, month,
    duration); each quantile is the smallest duration whose cumulative count
    reaches ``ceil(q * n)`` (nearest rank), which is exact. Every histogram
    window is bounded by the number of distinct durations, not by events.
    """
    ev = latest_events(events, ["patient_id", "event_date", "session_duration_sec"])
    hist = (
        ev.where(cal.contains(F.col("event_date")) & F.col("patient_id").isNotNull()
                 & F.col("session_duration_sec").isNotNull())
        .groupBy("patient_id", month_of(F.col("event_date")).alias("month"), "session_duration_sec")
        .agg(F.count("*").alias("n"))
    )
    dept = (
        hist.join(patients.select("patient_id", F.col("primary_department_id").alias("department_id")), "patient_id")
        .groupBy("department_id", "month", "session_duration_sec").agg(F.sum("n").alias("n"))
        .join(departments.select("department_id", "department_name"), "department_id")
        .groupBy("department_name", "month", "session_duration_sec").agg(F.sum("n").alias("n"))
    )
    group = Window.partitionBy("department_name", "month")
    running = group.orderBy("session_duration_sec").rowsBetween(Window.unboundedPreceding, 0)
    staged = dept.select("*", F.sum("n").over(running).alias("_cum"), F.sum("n").over(group).alias("_total"))
    picks = []
    for i, q in enumerate(quantiles):
        # ceil(q * n) in integers, so 0.9 * n never lands just above a whole number.
        frac = Fraction(q).limit_denominator(10**6)
        target = F.call_function(
            "div", F.col("_total") * F.lit(frac.numerator) + F.lit(frac.denominator - 1), F.lit(frac.denominator)
        )
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col("session_duration_sec"))).cast("double").alias(f"_q{i}"))
    out = staged.groupBy("department_name", "month").agg(F.first("_total").alias("n"), *picks)
    return out.select(
        "department_name",
        year_month(F.col("month")).alias("year_month"),
        F.col("n").cast("long"),
        F.col("_q0").alias("p50_session_sec"),
        F.col("_q1").alias("p90_session_sec"),
    ).orderBy("year_month", "department_name")
