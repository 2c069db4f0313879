"""Per-patient engagement features, the composite score and its tiers.

The population is portal-enrolled patients. Event facts are reduced to one
row per (patient, day) first and then to one row per patient in a single
pass, so the trailing-window counts, recency and behaviour counts share one
scan and one shuffle of the deduplicated events. Population statistics
(min, max, median, quantile) are one-row aggregates attached with a broadcast
join on a constant key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.partitions import spread
from carepulse.functions.rounding import round_half_even
from carepulse.operators.cleaning import distinct_encounters, latest_events

# The reporting date of the published scores.
DEFAULT_AS_OF = dt.date(2026, 8, 8)

MESSAGE_SENT = "message_sent"
LAB_RESULT_VIEWED = "lab_result_viewed"

# Engagement tiers: label, sort order and the right-closed upper bound of the bin.
TIERS = [("Inactive", 1, 25.0), ("Low", 2, 50.0), ("Medium", 3, 75.0), ("High", 4, 100.0)]
TIER_FLOOR = -0.1


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery; Spark merges subqueries over the
    same aggregate into one, runs it once and inlines the values, so no join
    (and no broadcast) is planned at all.
    """
    return df.select("*", *[stats.select(c).scalar().alias(c) for c in stats.columns])


def enrolled(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("portal_enrolled"))


def patient_days(events: DataFrame, even: bool = False) -> DataFrame:
    """Latest event rows reduced to (patient_id, event_date) grain with counters.

    NULL dates form their own day, so all-time counts still include them.
    With ``even``, events and days are dealt out over all shuffle partitions
    before they are sorted and counted, so no task holds a whole file split.
    All copies of one event are then sorted by one task.
    """
    ev = latest_events(spread(events, "event_id") if even else events, ["patient_id", "event_date", "event_type", "session_duration_sec"])
    ev = ev.where(F.col("patient_id").isNotNull())
    return (
        (spread(ev, "patient_id", "event_date") if even else ev)
        .groupBy("patient_id", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.count("event_type").alias("typed_events"),
            F.count_if(F.col("event_type") == MESSAGE_SENT).alias("messages"),
            F.count_if(F.col("event_type") == LAB_RESULT_VIEWED).alias("lab_views"),
            F.sum("session_duration_sec").alias("duration_sum"),
            F.count("session_duration_sec").alias("duration_n"),
        )
    )


def event_profile(events: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, long_days: int = 180,
                  short_days: int = 90) -> DataFrame:
    """One row per patient with events: trailing-window, recency and behaviour figures.

    Windows hold dates on or after ``as_of - N`` days with no upper bound.
    """
    as_of = _as_date(as_of)
    long_start = F.lit(as_of - dt.timedelta(days=long_days))
    short_start = F.lit(as_of - dt.timedelta(days=short_days))
    in_long = F.col("event_date") >= long_start
    in_short = F.col("event_date") >= short_start
    return patient_days(events).groupBy("patient_id").agg(
        F.sum(F.when(in_long, F.col("typed_events"))).alias("events_180d"),
        F.sum(F.when(in_short, F.col("typed_events"))).alias("events_90d"),
        F.sum(F.when(in_long, F.col("duration_sum"))).alias("_duration_sum"),
        F.sum(F.when(in_long, F.col("duration_n"))).alias("_duration_n"),
        F.count_if(in_long).alias("distinct_active_days_180d"),
        F.max("event_date").alias("last_active_date"),
        F.sum("messages").alias("messages_180d"),
        F.sum("lab_views").alias("lab_views"),
    ).withColumn(
        "avg_session_sec", F.try_divide(F.col("_duration_sum").cast("double"), F.col("_duration_n").cast("double"))
    )


def trailing_activity(events: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, long_days: int = 180,
                      short_days: int = 90) -> DataFrame:
    """Per-patient activity in the trailing windows, for patients active in the long one."""
    prof = event_profile(events, as_of, long_days, short_days)
    return prof.where(F.col("distinct_active_days_180d") > 0).select(
        "patient_id",
        F.coalesce(F.col("events_180d"), F.lit(0)).cast("long").alias("events_180d"),
        F.coalesce(F.col("events_90d"), F.lit(0)).cast("long").alias("events_90d"),
        "avg_session_sec",
        F.col("distinct_active_days_180d").cast("long"),
    )


def _recency(as_of: dt.date) -> list[Column]:
    tenure = F.datediff(F.lit(as_of), F.col("portal_signup_date"))
    return [
        tenure.cast("int").alias("tenure_days"),
        F.col("last_active_date"),
        F.coalesce(F.datediff(F.lit(as_of), F.col("last_active_date")), tenure).cast("int").alias(
            "days_since_last_active"
        ),
    ]


def recency_tenure(patients: DataFrame, events: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days since portal sign-up and since last activity, per enrolled patient.

    A patient never active gets their tenure as recency.
    """
    as_of = _as_date(as_of)
    last = (
        latest_events(events, ["patient_id", "event_date"])
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.max("event_date").alias("last_active_date"))
    )
    return enrolled(patients).select("patient_id", "portal_signup_date").join(last, "patient_id", "left").select(
        "patient_id", *_recency(as_of)
    )


def encounter_profile(encounters: DataFrame) -> DataFrame:
    """All-time telehealth visits and no-shows per patient (encounters counted once)."""
    enc = distinct_encounters(encounters, ["patient_id", "encounter_type", "status"])
    return enc.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count_if(F.col("encounter_type") == "Telehealth").alias("telehealth_visits"),
        F.count_if(F.col("status") == "No-Show").alias("no_shows"),
    )


def behaviour_counts(patients: DataFrame, events: DataFrame, encounters: DataFrame) -> DataFrame:
    """All-time messages, lab views, telehealth visits and no-shows per enrolled patient."""
    ev = patient_days(events).groupBy("patient_id").agg(
        F.sum("messages").alias("messages_180d"), F.sum("lab_views").alias("lab_views")
    )
    out = (
        enrolled(patients).select("patient_id")
        .join(ev, "patient_id", "left")
        .join(encounter_profile(encounters), "patient_id", "left")
    )
    return out.select(
        "patient_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("messages_180d", "lab_views", "telehealth_visits", "no_shows")],
    )


def survey_means(surveys: DataFrame) -> DataFrame:
    """Mean of non-NULL CSAT per patient, from exact tenths."""
    return (
        surveys.where(F.col("csat_score").isNotNull())
        .groupBy("patient_id")
        .agg(F.sum((F.col("csat_score") * 10).cast("long")).alias("_tenths"), F.count("*").alias("_n"))
        .select("patient_id", (F.col("_tenths") / (F.col("_n") * 10.0)).alias("avg_csat"))
    )


def csat_median_impute(patients: DataFrame, surveys: DataFrame) -> DataFrame:
    """Mean CSAT per enrolled patient; patients without one get the median of the means."""
    pop = enrolled(patients).select("patient_id").join(survey_means(surveys), "patient_id", "left")
    median = pop.agg(F.median("avg_csat").alias("_median"))
    return attach_stats(pop, median).select(
        "patient_id", F.coalesce(F.col("avg_csat"), F.col("_median")).cast("double").alias("avg_csat")
    )


FEATURE_COLUMNS = [
    "patient_id", "age", "gender", "region", "insurance_type", "chronic_condition_flag",
    "patient_since", "portal_signup_date", "preferred_device", "tenure_days", "events_180d",
    "events_90d", "avg_session_sec", "distinct_active_days_180d", "last_active_date",
    "days_since_last_active", "messages_180d", "lab_views", "telehealth_visits", "no_shows", "avg_csat",
]


def patient_features(
    patients: DataFrame,
    events: DataFrame,
    encounters: DataFrame,
    surveys: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One feature row per enrolled patient.

    Trailing-window and behaviour counts are zero for patients without rows
    (``avg_session_sec`` too); CSAT is median-imputed; no other NULL is filled.
    """
    as_of = _as_date(as_of)
    base = enrolled(patients).select(
        "patient_id", "age", "gender", "region", "insurance_type", "chronic_condition_flag",
        "patient_since", "portal_signup_date", "preferred_device",
    )
    means = survey_means(surveys)
    joined = (
        base.join(event_profile(events, as_of), "patient_id", "left")
        .join(encounter_profile(encounters), "patient_id", "left")
        .join(means, "patient_id", "left")
    )
    # The median comes from the enrolled patients' survey means alone, so its
    # subquery never re-reads the event facts.
    median = enrolled(patients).select("patient_id").join(means, "patient_id").agg(
        F.median("avg_csat").alias("_median")
    )
    joined = attach_stats(joined, median)

    def zero(c: str, t: str = "long") -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    return joined.select(
        "patient_id", "age", "gender", "region", "insurance_type", "chronic_condition_flag",
        "patient_since", "portal_signup_date", "preferred_device",
        F.datediff(F.lit(as_of), F.col("portal_signup_date")).cast("int").alias("tenure_days"),
        zero("events_180d"),
        zero("events_90d"),
        zero("avg_session_sec", "double"),
        zero("distinct_active_days_180d"),
        "last_active_date",
        F.coalesce(
            F.datediff(F.lit(as_of), F.col("last_active_date")),
            F.datediff(F.lit(as_of), F.col("portal_signup_date")),
        ).cast("int").alias("days_since_last_active"),
        zero("messages_180d"),
        zero("lab_views"),
        zero("telehealth_visits"),
        zero("no_shows"),
        F.coalesce(F.col("avg_csat"), F.col("_median")).cast("double").alias("avg_csat"),
    )


def minmax_columns(df: DataFrame, inputs: dict[str, Column]) -> DataFrame:
    """Add ``(x - min) / (max - min)`` for each named input over all rows of ``df``.

    A constant input gives 0 on every non-NULL row; NULL stays NULL.
    """
    staged = df.select("*", *[expr.cast("double").alias(f"_x_{name}") for name, expr in inputs.items()])
    aggs = []
    for name in inputs:
        aggs += [F.min(f"_x_{name}").alias(f"_lo_{name}"), F.max(f"_x_{name}").alias(f"_hi_{name}")]
    joined = attach_stats(staged, staged.agg(*aggs))
    for name in inputs:
        x, lo, hi = F.col(f"_x_{name}"), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        joined = joined.withColumn(
            name, F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
        )
    return joined.drop(*[c for c in joined.columns if c.startswith(("_x_", "_lo_", "_hi_"))])


def minmax_scale(features: DataFrame) -> DataFrame:
    """The four score inputs rescaled to 0-1 over all rows (no clipping)."""
    out = minmax_columns(
        features,
        {
            "recency_mm": F.col("days_since_last_active"),
            "events_90d_mm": F.col("events_90d"),
            "active_days_mm": F.col("distinct_active_days_180d"),
            "breadth_mm": F.col("messages_180d") + F.col("lab_views"),
        },
    )
    return out.select("patient_id", "recency_mm", "events_90d_mm", "active_days_mm", "breadth_mm")


def winsorize(features: DataFrame, recency_cap: int = 180, quantile: float = 0.98) -> DataFrame:
    """Cap recency at a constant and 90-day events at their linearly interpolated quantile."""
    cap = features.agg(F.percentile(F.col("events_90d").cast("double"), quantile).alias("events_90d_cap"))
    out = attach_stats(features, cap)
    ev = F.col("events_90d").cast("double")
    rec = F.col("days_since_last_active").cast("double")
    return out.select(
        "patient_id",
        F.col("events_90d_cap").cast("double"),
        F.when(ev.isNull(), None).otherwise(F.least(ev, F.col("events_90d_cap"))).alias("events_90d_clipped"),
        F.when(rec.isNull(), None).otherwise(F.least(rec, F.lit(float(recency_cap)))).alias("recency_clipped"),
    )


# Weights of the engagement composite: recency, frequency, depth, breadth.
SCORE_WEIGHTS = (0.40, 0.30, 0.20, 0.10)


def _score_inputs() -> dict[str, Column]:
    return {
        "ev": F.col("events_90d").cast("double"),
        "rec": F.col("days_since_last_active").cast("double"),
        "depth": F.col("distinct_active_days_180d").cast("double"),
        "breadth": (F.col("messages_180d") + F.col("lab_views")).cast("double"),
    }


def score_statistics(quantile: float = 0.98) -> list[Column]:
    """The population figures that scores are relative to, for one ``agg`` call."""
    inputs = _score_inputs()
    bounds = [f(x).alias(f"_{name}_{end}") for name, x in inputs.items() for f, end in ((F.min, "lo"), (F.max, "hi"))]
    return [F.percentile(inputs["ev"], quantile).alias("_p98"), *bounds]


def composite_score(recency_cap: int = 180) -> Column:
    """The weighted 0-100 composite (1 decimal, halves to even) of a feature row with :func:`score_statistics` beside it.

    Clipping is monotone, so the min and max of a clipped input are the clipped min and max.
    """
    inputs = _score_inputs()
    caps = {"rec": F.lit(float(recency_cap)), "ev": F.col("_p98")}

    def scaled(name: str) -> Column:
        x, lo, hi = inputs[name], F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        missing = x.isNull()
        if name in caps:
            x, lo, hi = (F.least(v, caps[name]) for v in (x, lo, hi))
        return F.when(missing, F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))

    w_r, w_f, w_d, w_b = SCORE_WEIGHTS
    raw = F.lit(100.0) * (
        F.lit(w_r) * (F.lit(1.0) - scaled("rec"))
        + F.lit(w_f) * scaled("ev")
        + F.lit(w_d) * scaled("depth")
        + F.lit(w_b) * scaled("breadth")
    )
    return round_half_even(raw, 1)


def engagement_score(features: DataFrame, recency_cap: int = 180, quantile: float = 0.98) -> DataFrame:
    """Features plus the weighted 0-100 composite ``engagement_score`` (1 decimal, halves to even).

    All population statistics come from one aggregate.
    """
    stats = features.agg(*score_statistics(quantile))
    return attach_stats(features, stats).withColumn("engagement_score", composite_score(recency_cap)).drop(*stats.columns)


def tier_of(score: Column) -> tuple[Column, Column]:
    """(tier label, tier order) of a rounded score; NULL outside (-0.1, 100]."""
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    lower = TIER_FLOOR
    for name, rank, upper in TIERS:
        inside = (score > F.lit(lower)) & (score <= F.lit(upper))
        label = F.when(inside, F.lit(name)).otherwise(label)
        order = F.when(inside, F.lit(rank)).otherwise(order)
        lower = upper
    return label, order


def engagement_tier(scores: DataFrame) -> DataFrame:
    """Scores plus ``engagement_tier`` and ``tier_order``."""
    label, order = tier_of(F.col("engagement_score"))
    return scores.withColumn("engagement_tier", label).withColumn("tier_order", order.cast("int"))


def tier_distribution(tiers: DataFrame) -> DataFrame:
    """Patients and share per tier, all four tiers in order, empty ones as 0."""
    spark = tiers.sparkSession
    labels = spark.createDataFrame([(n, o) for n, o, _ in TIERS], "engagement_tier string, tier_order int")
    counts = tiers.where(F.col("engagement_tier").isNotNull()).groupBy("engagement_tier").agg(
        F.count("*").alias("patients")
    )
    total = tiers.agg(F.count("engagement_tier").alias("total_patients"))
    out = attach_stats(labels.join(counts, "engagement_tier", "left"), total)
    patients = F.coalesce(F.col("patients"), F.lit(0)).cast("long")
    share = F.try_divide(patients.cast("double"), F.col("total_patients").cast("double")) * F.lit(100.0)
    return out.select(
        "engagement_tier",
        "tier_order",
        patients.alias("patients"),
        F.col("total_patients").cast("long"),
        round_half_even(share, 1).alias("pct_patients"),
    ).orderBy("tier_order")
