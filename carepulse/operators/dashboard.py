"""Datasets behind the executive dashboard.

All inputs here are month-grain report outputs (a few dozen rows per
series), so the windows below are partitioned by KPI or run over a bounded
series; nothing grows with the raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import round_half_even

# Headline KPIs: (name, source report, decimals for sparklines, lower is better).
HEADLINE_KPIS = [
    ("active_users", "executive_summary", 0, False),
    ("participation_rate_pct", "participation_rate", 1, False),
    ("nps_score", "executive_summary", 1, False),
    ("telehealth_adoption_pct", "executive_summary", 1, False),
    ("avg_csat", "executive_summary", 2, False),
    ("no_show_rate_pct", "executive_summary", 1, True),
]


def kpi_series(summary: DataFrame, participation: DataFrame) -> DataFrame:
    """Long form (kpi, year_month, value) of the six headline series."""
    parts = []
    for kpi, source, _, _ in HEADLINE_KPIS:
        df = summary if source == "executive_summary" else participation
        parts.append(df.select(F.lit(kpi).alias("kpi"), "year_month", F.col(kpi).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _value_format(kpi: Column, value: Column) -> Column:
    pct = F.concat(F.format_string("%.1f", value), F.lit("%"))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kpi == "active_users", F.format_number(value, 0))
        .when(kpi == "nps_score", F.format_string("%.0f", F.rint(value)))
        .when(kpi == "avg_csat", F.format_string("%.2f", value))
        .otherwise(pct)
    )


def kpi_tiles(summary: DataFrame, participation: DataFrame) -> DataFrame:
    """Latest value, its text form and the change on the prior month per headline KPI."""
    series = kpi_series(summary, participation)
    latest_first = Window.partitionBy("kpi").orderBy(F.col("year_month").desc())
    last_two = series.withColumn("_n", F.row_number().over(latest_first)).where(F.col("_n") <= 2)
    tiles = last_two.groupBy("kpi").agg(
        F.first(F.when(F.col("_n") == 1, F.col("value")), ignorenulls=True).alias("value"),
        F.first(F.when(F.col("_n") == 2, F.col("value")), ignorenulls=True).alias("prior"),
    )
    change = (F.col("value") - F.col("prior")) / F.abs(F.col("prior")) * F.lit(100.0)
    delta = F.when((F.col("prior") != 0) & F.col("value").isNotNull(), round_half_even(change, 1))
    lower_better = [k for k, _, _, low in HEADLINE_KPIS if low]
    return tiles.select(
        "kpi",
        "value",
        _value_format(F.col("kpi"), F.col("value")).alias("value_fmt"),
        "prior",
        delta.alias("delta_pct"),
        F.when(F.col("kpi").isin(lower_better), F.lit("down")).otherwise(F.lit("up")).alias("good_direction"),
    )


def kpi_direction(tiles: DataFrame) -> DataFrame:
    """'up' when a KPI moved the favourable way, 'down' when not, 'flat' on 0 or NULL."""
    d = F.col("delta_pct")
    favourable = F.when(F.col("good_direction") == "down", d < 0).otherwise(d > 0)
    direction = F.when(d.isNull() | (d == 0), F.lit("flat")).when(favourable, F.lit("up")).otherwise(F.lit("down"))
    return tiles.select("kpi", "delta_pct", direction.alias("direction"))


def kpi_sparklines(summary: DataFrame, participation: DataFrame, n: int = 12) -> DataFrame:
    """The last ``n`` monthly values of each headline KPI; position 1 is the oldest."""
    series = kpi_series(summary, participation)
    latest_first = Window.partitionBy("kpi").orderBy(F.col("year_month").desc())
    tail = series.withColumn("_n", F.row_number().over(latest_first)).where(F.col("_n") <= n)
    oldest_first = Window.partitionBy("kpi").orderBy("year_month")
    value = (
        F.when(F.col("kpi") == "active_users", round_half_even(F.col("value"), 0))
        .when(F.col("kpi") == "avg_csat", round_half_even(F.col("value"), 2))
        .otherwise(round_half_even(F.col("value"), 1))
    )
    return tail.select(
        "kpi", "year_month", F.row_number().over(oldest_first).cast("int").alias("position"), value.alias("value")
    )


def trend_series(summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Full monthly series: 'mau' from the summary, 'nps' and 'csat' from the survey trends."""
    parts = summary.select(F.lit("mau").alias("series"), "year_month", F.col("active_users").cast("double").alias("value"))
    parts = parts.unionByName(
        trends.select(F.lit("nps").alias("series"), "year_month", round_half_even(F.col("nps_score"), 1).alias("value"))
    ).unionByName(
        trends.select(F.lit("csat").alias("series"), "year_month", round_half_even(F.col("avg_csat"), 2).alias("value"))
    )
    in_order = Window.partitionBy("series").orderBy("year_month")
    return parts.select("series", "year_month", F.row_number().over(in_order).cast("int").alias("position"), "value")


def latest_department_ranking(dept_month: DataFrame) -> DataFrame:
    """Departments of the greatest reported month, by events descending then name."""
    latest = dept_month.agg(F.max("year_month").alias("year_month"))
    rows = dept_month.join(latest, "year_month", "left_semi")
    order = Window.orderBy(F.col("total_events").desc(), F.col("department_name").asc())
    return rows.select(
        F.row_number().over(order).cast("int").alias("position"),
        "year_month", "department_name", "total_events", "active_patients", "avg_session_sec",
    )


def retention_matrix(retention: DataFrame, last: int | None = None, offsets: int = 13) -> DataFrame:
    """Cohort-by-offset grid of retention percentages (m0..), gaps NULL.

    ``last`` keeps only the most recent cohorts (the dashboard shows the last
    10 cohorts and offsets 0-9).
    """
    grid = (
        retention.groupBy("cohort_month", "cohort_patients")
        .pivot("months_since_signup", list(range(offsets)))
        .agg(F.first("retention_pct"))
    )
    grid = grid.select("cohort_month", "cohort_patients", *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(offsets)])
    if last is not None:
        newest = Window.orderBy(F.col("cohort_month").desc())
        grid = grid.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= last).drop("_n")
    return grid


def campaign_leaderboard(effectiveness: DataFrame) -> DataFrame:
    """Campaigns by lift descending (ties by id) with their engagement rates."""
    order = Window.orderBy(F.col("avg_engagement_lift").desc_nulls_last(), F.col("campaign_id").asc())
    return effectiveness.select(
        F.row_number().over(order).cast("int").alias("position"),
        "campaign_id", "campaign_name", "avg_engagement_lift", "campaign_engagement_rate_pct",
    )


def _as_list(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """One-row frame holding ``df``'s rows as an ordered array of structs in column ``name``."""
    key = F.struct(*[F.col(c) for c in order])
    packed = df.select(key.alias("_k"), F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    return packed.agg(F.transform(F.sort_array(F.collect_list(F.struct("_k", "_row"))), lambda x: x["_row"]).alias(name))


def dashboard_payload(
    tiles: DataFrame,
    sparklines: DataFrame,
    trends: DataFrame,
    ranking: DataFrame,
    retention: DataFrame,
    leaderboard: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """The dashboard's data as one JSON document (one row, column ``payload``).

    Each part is a bounded report output (a handful of rows per KPI, month,
    department, cohort, campaign or tier), packed into an ordered array.
    """
    parts = [
        _as_list(tiles, "tiles", ["kpi"]),
        _as_list(sparklines, "sparklines", ["kpi", "position"]),
        _as_list(trends, "trends", ["series", "position"]),
        _as_list(ranking, "department_ranking", ["position"]),
        _as_list(retention, "retention_matrix", ["cohort_month"]),
        _as_list(leaderboard, "campaign_leaderboard", ["position"]),
        _as_list(tiers, "tier_distribution", ["tier_order"]),
    ]
    spark = tiles.sparkSession
    fields = [p.select(p.columns[0]).scalar().alias(p.columns[0]) for p in parts]
    return spark.range(1).select(F.to_json(F.struct(*fields)).alias("payload"))
