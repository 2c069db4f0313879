"""Engagement scores as they stood at the end of each month, and the moves between tiers.

All reporting dates are scored from one pass over the events. A patient's day
counts for the few dates whose window holds it; totals that only grow are
carried forward from date to date. So the work is that of a few single
scorings, however many dates there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar
from carepulse.functions.partitions import spread
from carepulse.operators.features import composite_score, enrolled, patient_days, score_statistics, tier_of


def month_ends(cal: Calendar = REPORTING_CALENDAR) -> list[dt.date]:
    """The last day of each month of the calendar; the last month ends with the calendar."""
    ends, day = [], cal.start.replace(day=1)
    while day <= cal.end:
        day = (day + dt.timedelta(days=32)).replace(day=1)
        ends.append(min(day - dt.timedelta(days=1), cal.end))
    return ends


def features_by_date(patients: DataFrame, events: DataFrame, dates: Sequence[dt.date], long_days: int = 180, short_days: int = 90) -> DataFrame:
    """The score's inputs of every enrolled patient at each of ``dates``: one row per ``as_of`` and patient.

    Only events dated up to ``as_of`` and undated ones count. Patients appear
    from their sign-up on; those without a sign-up date always do.
    """
    dates = sorted(set(dates))
    all_dates = F.array(*[F.lit(d) for d in dates])
    day, age = F.col("event_date"), F.datediff("as_of", "event_date")
    # A day's lasting counts enter at the first date not before it; undated ones at the very first.
    enters = F.get(F.filter(all_dates, lambda d: d >= F.coalesce(day, F.lit(dates[0]))), 0)
    reaches = F.filter(all_dates, lambda d: (d == F.col("enters")) | (d > F.col("enters")) & (F.datediff(d, day) <= long_days))
    entering = F.col("enters") == F.col("as_of")
    # All dates of a patient are counted, joined and carried forward in the patient's own partition.
    counted = (
        spread(patient_days(events, even=True), "patient_id")
        .withColumn("enters", enters)
        .select("patient_id", day, "typed_events", "messages", "lab_views", "enters", F.explode(reaches).alias("as_of"))
        .groupBy("patient_id", "as_of")
        .agg(
            F.sum(F.when(age <= short_days, F.col("typed_events"))).alias("events_90d"),
            F.count_if(age <= long_days).alias("distinct_active_days_180d"),
            F.max(day).alias("last_day"),
            F.sum(F.when(entering, F.col("messages"))).alias("messages"),
            F.sum(F.when(entering, F.col("lab_views"))).alias("lab_views"),
        )
    )
    figures = F.struct("events_90d", "distinct_active_days_180d", "last_day", "messages", "lab_views")
    by_date = counted.groupBy("patient_id").agg(F.map_from_entries(F.collect_list(F.struct("as_of", figures))).alias("by_date"))
    people = (
        enrolled(patients).select("patient_id", "portal_signup_date")
        .join(by_date, "patient_id", "left")
        .select("patient_id", "portal_signup_date", "by_date", F.explode(all_dates).alias("as_of"))
        .select("patient_id", "portal_signup_date", "as_of", F.col("by_date")[F.col("as_of")].alias("found"))
        .select("patient_id", "portal_signup_date", "as_of", "found.*")
    )
    so_far = Window.partitionBy("patient_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    return people.select(
        "as_of", "patient_id", "portal_signup_date",
        F.coalesce("events_90d", zero).alias("events_90d"),
        F.coalesce("distinct_active_days_180d", zero).alias("distinct_active_days_180d"),
        F.datediff("as_of", F.coalesce(F.max("last_day").over(so_far), F.col("portal_signup_date"))).alias("days_since_last_active"),
        F.coalesce(F.sum("messages").over(so_far), zero).alias("messages_180d"),
        F.coalesce(F.sum("lab_views").over(so_far), zero).alias("lab_views"),
    ).where("portal_signup_date is null or portal_signup_date <= as_of").drop("portal_signup_date")


def score_history(features: DataFrame) -> DataFrame:
    """Score and tier at each date, relative to that date's patients alone, beside the tier at the date before.

    ``features`` is a stored :func:`features_by_date`: it is read twice.
    """
    stats = features.groupBy("as_of").agg(*score_statistics())
    # One row for each date.
    scored = features.join(F.broadcast(stats), "as_of").select("as_of", "patient_id", composite_score().alias("engagement_score"))
    scored = spread(scored, "patient_id")
    label, order = tier_of(F.col("engagement_score"))
    tiers = scored.select("*", label.alias("engagement_tier"), order.alias("tier_order"))
    before = Window.partitionBy("patient_id").orderBy("as_of")
    return tiers.select(
        "as_of", "patient_id", "engagement_score", "engagement_tier",
        F.lag("engagement_tier").over(before).alias("previous_tier"),
        (F.col("tier_order") - F.lag("tier_order").over(before)).cast("int").alias("tier_change"),
    )


def tier_migration(history: DataFrame, first: dt.date) -> DataFrame:
    """Patients by tier at one date and tier at the date before, for all dates after ``first``, with their share of the latter."""
    moves = history.where(F.col("as_of") > F.lit(first)).groupBy(
        "as_of", F.col("previous_tier").alias("from_tier"), F.col("engagement_tier").alias("to_tier")
    ).agg(F.count("*").alias("patients"))
    # At most a few dozen rows for each date.
    return moves.withColumn("share", F.col("patients") / F.sum("patients").over(Window.partitionBy("as_of", "from_tier")))
