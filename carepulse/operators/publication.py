"""Monthly portal figures as they stood at earlier publication dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, year_month
from carepulse.operators.cleaning import EVENT_TIE_BREAK

_EPOCH = dt.date(1970, 1, 1)


def event_versions(events: DataFrame, published: Sequence[dt.date]) -> DataFrame:
    """The rows that stood for an event at some publication: ``since`` and ``until`` are places in ``published``.

    A row stands from the first publication that knew it until one knew a later
    row of the event (NULL: to the last). Copies are dropped before the rows of
    an event meet, so that no event has more rows here than there are dates.
    """
    recorded = F.floor(F.unix_seconds("recorded_at") / 86400)  # the day in UTC, in any session time zone
    since = F.size(F.filter(F.array(*[F.lit((day - _EPOCH).days) for day in published]), lambda day: day < recorded))
    nulls = sum((F.col(c).isNull().cast("int") for c in EVENT_TIE_BREAK), F.lit(0))
    order = [F.col("recorded_at").desc(), nulls, *[F.col(c).asc_nulls_last() for c in EVENT_TIE_BREAK]]
    known = events.select("event_id", "recorded_at", *EVENT_TIE_BREAK, since.alias("since")).where(F.col("since") < len(published))
    latest = known.withColumn("_n", F.row_number().over(Window.partitionBy("event_id", "since").orderBy(*order))).where("_n = 1")
    return latest.withColumn("until", F.lead("since").over(Window.partitionBy("event_id").orderBy("since"))).drop("_n")


def published_figures_history(events: DataFrame, published: Sequence[dt.date], cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Active users, events and mean session length of each month at each publication date, with the change since the one before.

    Each version of an event adds to the figures once and is taken off once, and
    totals are summed up over the dates. So the work does not grow with their number.
    """
    published = sorted(set(published))
    steps = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    versions = event_versions(events, published).where(cal.contains(F.col("event_date")))
    moves = versions.select("patient_id", month_of(F.col("event_date")).alias("month"), "session_duration_sec", F.inline(steps)).where("at is not null")
    length, sign = F.col("session_duration_sec"), F.col("sign")
    by_patient = moves.groupBy("patient_id", "month", "at").agg(
        F.sum("sign").alias("events"), F.sum(F.coalesce(length.cast("long") * sign, F.lit(0))).alias("seconds"),
        F.sum(F.when(length.isNotNull(), sign).otherwise(0)).alias("timed"),
    )
    in_order = Window.partitionBy("patient_id", "month").orderBy("at")
    by_patient = by_patient.withColumn("held", F.sum("events").over(in_order))
    active = (F.col("held") > 0).cast("int")
    users = F.when(F.col("patient_id").isNotNull(), active - F.coalesce(F.lag(active).over(in_order), F.lit(0))).otherwise(0)
    sums = by_patient.withColumn("users", users).groupBy("month", "at").agg(*[F.sum(c).alias(c) for c in ("users", "events", "seconds", "timed")])
    # One row for each date and month: bounded by the calendar.
    dates = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(day).alias("published_on")) for i, day in enumerate(published)])
    grid = cal.months(events.sparkSession).select("month", F.inline(dates)).join(sums, ["at", "month"], "left")
    so_far = Window.partitionBy("month").orderBy("at")
    totals = grid.select("published_on", "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("users", "events", "seconds", "timed")])
    before = Window.partitionBy("month").orderBy("published_on")
    return totals.where("month <= published_on").select(
        "published_on", year_month(F.col("month")).alias("year_month"), F.col("users").alias("active_users"), F.col("events").alias("portal_events"),
        F.try_divide(F.col("seconds").cast("double"), F.col("timed").cast("double")).alias("avg_session_sec"),
        (F.col("users") - F.lag("users").over(before)).alias("users_change"), (F.col("events") - F.lag("events").over(before)).alias("events_change"),
    )
