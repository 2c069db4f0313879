"""Reusable BI measures and the calculated fields of the workbook.

Measures are unrounded fractions (a BI tool formats them), evaluated at a
chosen grain; ``DIVIDE`` semantics (NULL on a zero denominator) come from
``try_divide``. Where a measure has no rows it is 0, not blank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, month_ordinal, year_month
from carepulse.functions.rounding import safe_ratio
from carepulse.operators.cleaning import distinct_encounters, latest_events
from carepulse.operators.features import attach_stats
from carepulse.operators.kpis import (
    IN_PERSON,
    NO_SHOW,
    TELEHEALTH,
    active_patient_months,
    monthly_actives,
    calendar_events,
)


def engagement_measures(events: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Active patients, portal events and mean session length per month with events."""
    ev = calendar_events(events, cal, ["patient_id", "session_duration_sec"])
    return (
        ev.groupBy("month")
        .agg(
            F.count_distinct("patient_id").alias("active_patients"),
            F.count("*").alias("portal_events"),
            F.avg("session_duration_sec").alias("avg_session_sec"),
        )
        .select(
            year_month(F.col("month")).alias("year_month"),
            F.col("active_patients").cast("long"),
            F.col("portal_events").cast("long"),
            F.col("avg_session_sec").cast("double"),
        )
        .orderBy("year_month")
    )


def enrollment_measures(patients: DataFrame, events: DataFrame, by: str = "region") -> DataFrame:
    """Patients, enrolled patients and participation against all patients, per ``by`` value.

    Activity is any event on any date; the denominator is never date-filtered.
    """
    active_ids = (
        latest_events(events, ["patient_id"]).where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
        .withColumn("_active", F.lit(True))
    )
    tagged = patients.select("patient_id", by, "portal_enrolled").join(active_ids, "patient_id", "left")
    out = tagged.groupBy(by).agg(
        F.count("*").alias("total_patients"),
        F.count_if(F.col("portal_enrolled")).alias("enrolled_patients"),
        F.count_if(F.col("_active")).alias("active_patients"),
    )
    return out.select(
        by,
        F.col("total_patients").cast("long"),
        F.col("enrolled_patients").cast("long"),
        F.col("active_patients").cast("long"),
        safe_ratio(F.col("active_patients"), F.col("total_patients")).alias("participation"),
    )


def _monthly_mau(events: DataFrame, cal: Calendar) -> DataFrame:
    spark = events.sparkSession
    mau = active_patient_months(events, cal).groupBy("month").agg(F.count("*").alias("mau"))
    return cal.months(spark).select("month").join(mau, "month", "left").select(
        "month", F.coalesce(F.col("mau"), F.lit(0)).cast("long").alias("mau")
    )


def mau_growth_calendar(events: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """MAU of every calendar month against the previous calendar month."""
    series = _monthly_mau(events, cal)
    # A month-grain series over the calendar: bounded.
    prev = Window.orderBy("month")
    return series.select(
        year_month(F.col("month")).alias("year_month"),
        "mau",
        F.lag("mau").over(prev).cast("long").alias("prior_mau"),
    ).withColumn("growth", safe_ratio(F.col("mau") - F.col("prior_mau"), F.col("prior_mau"))).orderBy("year_month")


def rolling_mau(events: DataFrame, cal: Calendar = REPORTING_CALENDAR, months: int = 3) -> DataFrame:
    """Rolling averages over a month and the ``months - 1`` before it.

    ``avg_daily_active`` is the mean, over days with events, of each day's
    distinct patients (the BI measure as written iterates days);
    ``avg_monthly_active`` is the mean of monthly distinct patients over
    months with events. A day or month whose events have no patient counts
    with 0.
    """
    ev = calendar_events(events, cal, ["patient_id"])
    daily = ev.select("event_date", "patient_id").distinct().groupBy("event_date").agg(F.count("patient_id").alias("dau"))
    per_month_days = daily.groupBy(month_of(F.col("event_date")).alias("month")).agg(
        F.sum("dau").alias("dau_sum"), F.count("*").alias("days")
    )
    monthly = monthly_actives(events, cal).withColumnRenamed("active_users", "mau")
    m = per_month_days.join(monthly, "month").withColumn("_ord", month_ordinal(F.col("month")))
    # One row per month with events: bounded by the calendar.
    window = Window.orderBy("_ord").rangeBetween(-(months - 1), 0)
    return m.select(
        year_month(F.col("month")).alias("year_month"),
        (F.sum("dau_sum").over(window) / F.sum("days").over(window)).cast("double").alias("avg_daily_active"),
        F.avg("mau").over(window).cast("double").alias("avg_monthly_active"),
    ).orderBy("year_month")


def score_measures(tiers: DataFrame, by: str = "region") -> DataFrame:
    """Average score, high-engagement patients and their share per ``by`` value."""
    out = tiers.groupBy(by).agg(
        F.count("engagement_score").alias("scored_patients"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.count_if(F.col("engagement_tier") == "High").alias("high_engagement_patients"),
    )
    return out.select(
        by,
        F.col("scored_patients").cast("long"),
        F.col("avg_engagement_score").cast("double"),
        F.col("high_engagement_patients").cast("long"),
        safe_ratio(F.col("high_engagement_patients"), F.col("scored_patients")).alias("pct_high"),
    )


def operations_measures(encounters: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Encounter volume, telehealth adoption and no-show rate per month (fractions)."""
    enc = distinct_encounters(encounters, ["encounter_date", "encounter_type", "status"])
    g = (
        enc.where(cal.contains(F.col("encounter_date")))
        .groupBy(month_of(F.col("encounter_date")).alias("month"))
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_if(F.col("encounter_type") == TELEHEALTH).alias("telehealth_visits"),
            F.count_if(F.col("encounter_type") == IN_PERSON).alias("in_person_visits"),
            F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        )
    )
    return g.select(
        year_month(F.col("month")).alias("year_month"),
        F.col("total_encounters").cast("long"),
        F.col("telehealth_visits").cast("long"),
        F.col("in_person_visits").cast("long"),
        safe_ratio(F.col("telehealth_visits"), F.col("telehealth_visits") + F.col("in_person_visits")).alias(
            "telehealth_adoption"
        ),
        F.col("no_shows").cast("long"),
        safe_ratio(F.col("no_shows"), F.col("in_person_visits")).alias("no_show_rate"),
    ).orderBy("year_month")


def satisfaction_measures(surveys: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Survey responses, promoters, detractors, unrounded NPS and mean CSAT per month."""
    g = (
        surveys.where(cal.contains(F.col("survey_date")))
        .groupBy(month_of(F.col("survey_date")).alias("month"))
        .agg(
            F.count("*").alias("survey_responses"),
            F.count_if(F.col("nps_score") >= 9).alias("promoters"),
            F.count_if(F.col("nps_score") <= 6).alias("detractors"),
            F.sum((F.col("csat_score") * 10).cast("long")).alias("_tenths"),
            F.count("csat_score").alias("_n"),
        )
    )
    return g.select(
        year_month(F.col("month")).alias("year_month"),
        F.col("survey_responses").cast("long"),
        F.col("promoters").cast("long"),
        F.col("detractors").cast("long"),
        (F.lit(100.0) * safe_ratio(F.col("promoters") - F.col("detractors"), F.col("survey_responses"))).alias("nps"),
        F.try_divide(F.col("_tenths").cast("double"), F.col("_n") * 10.0).alias("avg_csat"),
    ).orderBy("year_month")


def campaign_measures(responses: DataFrame) -> DataFrame:
    """Touches, engaged touches and per-touch engagement rate per campaign id (unknown ids too)."""
    g = responses.groupBy("campaign_id").agg(
        F.count("*").alias("campaign_touches"), F.count_if(F.col("engaged_flag")).alias("campaign_engaged")
    )
    return g.select(
        "campaign_id",
        F.col("campaign_touches").cast("long"),
        F.col("campaign_engaged").cast("long"),
        safe_ratio(F.col("campaign_engaged"), F.col("campaign_touches")).alias("engagement_rate"),
    )


def mau_growth_rows(mau: DataFrame) -> DataFrame:
    """Growth of active users on the previous reported row (skipping silent months)."""
    prev = Window.orderBy("year_month")
    prior = F.lag("active_users").over(prev)
    return mau.select("year_month", "active_users", prior.cast("long").alias("prior_active_users")).withColumn(
        "growth",
        safe_ratio(F.col("active_users") - F.col("prior_active_users"), F.abs(F.col("prior_active_users"))),
    ).orderBy("year_month")


def nps_category(trends: DataFrame) -> DataFrame:
    """'Strong' at NPS >= 30, 'Improving' at >= 0, else (NULL too) 'Needs Attention'."""
    nps = F.col("nps_score")
    label = F.when(nps >= 30, F.lit("Strong")).when(nps >= 0, F.lit("Improving")).otherwise(F.lit("Needs Attention"))
    return trends.select("year_month", "nps_score", label.alias("nps_category"))


def fixed_panel_participation(
    events: DataFrame,
    patients: DataFrame,
    department_id: str = "D01",
    as_of: str | dt.date = dt.date(2026, 8, 8),
    cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Monthly participation of one department's patients against a fixed whole-panel denominator.

    The panel (patients who arrived by the ``as_of`` month, any department)
    is aggregated before the department filter applies to the numerator.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    panel = patients.where(
        F.col("patient_since").isNotNull() & (month_of(F.col("patient_since")) <= F.lit(as_of.replace(day=1)))
    ).agg(F.count_distinct("patient_id").alias("panel_size"))
    members = patients.where(F.col("primary_department_id") == F.lit(department_id)).select("patient_id")
    active = (
        active_patient_months(events, cal).join(members, "patient_id", "left_semi")
        .groupBy("month").agg(F.count("*").alias("active_patients"))
    )
    return attach_stats(active, panel).select(
        year_month(F.col("month")).alias("year_month"),
        F.col("active_patients").cast("long"),
        F.col("panel_size").cast("long"),
        safe_ratio(F.col("active_patients"), F.col("panel_size")).alias("participation"),
    ).orderBy("year_month")


def noshow_reaggregated(ops: DataFrame) -> DataFrame:
    """No-show rate per department from summed monthly counts (fraction)."""
    g = ops.groupBy("department_name").agg(
        F.sum("in_person_visits").alias("in_person_visits"), F.sum("no_shows").alias("no_shows")
    )
    return g.select(
        "department_name",
        F.col("in_person_visits").cast("long"),
        F.col("no_shows").cast("long"),
        safe_ratio(F.col("no_shows"), F.col("in_person_visits")).alias("no_show_rate"),
    )


def telehealth_band(ops: DataFrame) -> DataFrame:
    """'High Adoption' at >= 40%, 'Moderate Adoption' at >= 25%, else 'Low Adoption'."""
    a = F.col("telehealth_adoption_pct")
    band = (
        F.when(a >= 40, F.lit("High Adoption")).when(a >= 25, F.lit("Moderate Adoption")).otherwise(F.lit("Low Adoption"))
    )
    return ops.select("year_month", "department_name", "telehealth_adoption_pct", band.alias("adoption_band"))


def lift_direction(effectiveness: DataFrame) -> DataFrame:
    """'Positive Lift' when lift > 0, otherwise (0 and NULL too) 'No Lift / Negative'."""
    lift = F.col("avg_engagement_lift")
    label = F.when(lift > 0, F.lit("Positive Lift")).otherwise(F.lit("No Lift / Negative"))
    return effectiveness.select("campaign_id", "avg_engagement_lift", label.alias("lift_direction"))
