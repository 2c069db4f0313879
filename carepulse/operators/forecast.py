"""Which active patients will go dark: learned from earlier dates whose outcome is known."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR
from carepulse.functions.partitions import spread
from carepulse.functions.ranking import unique_rank
from carepulse.operators.features import enrolled
from carepulse.operators.kpis import daily_patient_events
from carepulse.session import cut_lineage

INPUTS = ["idle", "recent_days", "middle_days", "older_days", "recent_events", "older_events", "span", "tenure"]
HORIZON = 60


def activity_before(patients: DataFrame, events: DataFrame, dates: Sequence[dt.date], horizon: int = HORIZON, reach: int = 180) -> DataFrame:
    """Enrolled patients active in the ``horizon`` days up to each of ``dates``: model inputs and ``went_dark``.

    The inputs come from the ``reach`` days up to the date. ``went_dark`` is 1
    when no event follows within ``horizon`` days, and the only column that
    later events change. Sign-up lies at least ``horizon`` days back.
    """
    ago = F.datediff("as_of", "event_date")
    near = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: F.datediff(d, F.col("event_date")).between(-horizon, reach - 1))

    def within(low: int, high: int):
        return ago.between(low, high - 1)

    seen = spread(daily_patient_events(events), "patient_id").select("*", F.explode(near).alias("as_of")).groupBy("patient_id", "as_of").agg(
        F.min(F.when(ago >= 0, ago)).alias("days_since_last_active"),
        F.max(F.when(ago >= 0, ago)).alias("oldest"),
        F.count_if(within(0, 30)).alias("recent_days"),
        F.count_if(within(30, 90)).alias("middle_days"),
        F.count_if(within(90, reach)).alias("older_days"),
        F.sum(F.when(within(0, 60), F.col("events")).otherwise(0)).alias("recent_events"),
        F.sum(F.when(within(60, reach), F.col("events")).otherwise(0)).alias("older_events"),
        (F.count_if(ago < 0) == 0).cast("int").alias("went_dark"),
    )
    tenure = F.datediff("as_of", "portal_signup_date")
    found = seen.where(F.col("days_since_last_active") < horizon).join(enrolled(patients).select("patient_id", "portal_signup_date"), "patient_id")
    return found.where(tenure >= horizon).select(
        "as_of", "patient_id", F.col("days_since_last_active").cast("int").alias("days_since_last_active"), "went_dark",
        F.log1p("days_since_last_active").alias("idle"), F.log1p(F.col("oldest") - F.col("days_since_last_active")).alias("span"),
        F.log1p(tenure).alias("tenure"),
        *[F.log1p(c).alias(c) for c in ("recent_days", "middle_days", "older_days", "recent_events", "older_events")],
    )


def inactivity_forecast(
    patients: DataFrame, events: DataFrame, as_of: dt.date, last_day: dt.date = REPORTING_CALENDAR.end, horizon: int = HORIZON, lessons: int = 6
) -> DataFrame:
    """Patients active before ``as_of``, ranked by the probability that they go dark in the ``horizon`` days after it.

    The model learns from ``lessons`` earlier dates, 30 days apart, whose
    outcome was known by ``as_of``. Without such outcomes every patient gets
    0.5. ``went_dark`` tells what happened, or is NULL when the days after
    ``as_of`` run past ``last_day``.
    """
    earlier = [as_of - dt.timedelta(days=horizon + 30 * k) for k in range(lessons)]
    rows = cut_lineage(activity_before(patients, events, [as_of, *earlier], horizon))
    assembled = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rows)
    known, now = assembled.where(F.col("as_of") < F.lit(as_of)), assembled.where(F.col("as_of") == F.lit(as_of))
    if known.isEmpty():
        scored = now.withColumn("p_goes_dark", F.lit(0.5))
    else:
        model = LogisticRegression(featuresCol="features", labelCol="went_dark", regParam=1e-4, maxIter=100).fit(known)
        scored = model.transform(now).withColumn("p_goes_dark", F.get(vector_to_array("probability"), 1))
    outcome_known = as_of + dt.timedelta(days=horizon) <= last_day
    listed = scored.select(
        "patient_id", "days_since_last_active", "p_goes_dark", (F.col("went_dark") if outcome_known else F.lit(None)).cast("int").alias("went_dark")
    )
    ranked = unique_rank(listed, [F.col("p_goes_dark").desc(), F.col("patient_id").asc()], "risk_rank")
    return ranked.select("patient_id", "days_since_last_active", "p_goes_dark", F.col("risk_rank").cast("int").alias("risk_rank"), "went_dark")
