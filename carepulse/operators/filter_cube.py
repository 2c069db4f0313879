"""The monthly dashboard figures for every setting of the dashboard's filters, ready to look up.

A patient has one value for each filter. So every fact is first summed up by
patient and month, then by the patients' values; a patient counts once there,
and all settings of the filters are sums over that small table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, year_month
from carepulse.functions.rounding import safe_ratio
from carepulse.operators.cleaning import distinct_encounters
from carepulse.operators.kpis import IN_PERSON, NO_SHOW, TELEHEALTH, calendar_events, survey_counts

FILTERS = ["region", "insurance_type", "department_id", "engagement_tier"]


def _all_settings(leaves: DataFrame, keys: list[str], sums: list[Column]) -> DataFrame:
    """Sums by ``keys`` for all combinations of set and unset filters; a NULL value passes only where its filter is unset."""
    settings = [[*chosen, *keys] for n in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, n)]
    grouped = leaves.groupingSets(settings, *FILTERS, *keys).agg(*sums, *[F.grouping(c).alias(f"unset_{c}") for c in FILTERS])
    for c in FILTERS:
        grouped = grouped.where(F.col(c).isNotNull() | (F.col(f"unset_{c}") == 1))
    return grouped.drop(*[f"unset_{c}" for c in FILTERS])


def dashboard_filter_cube(
    patients: DataFrame, tiers: DataFrame, events: DataFrame, encounters: DataFrame, surveys: DataFrame, responses: DataFrame,
    cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """One row per month and setting of the filters that any fact passes.

    Filters are patient attributes, the primary department among them; an
    encounter's department is its own. ``tiers`` has ``patient_id``,
    ``engagement_score`` and ``engagement_tier``. Facts of unknown patients pass
    where no patient filter is set.
    """
    people = patients.join(tiers.select("patient_id", "engagement_score", "engagement_tier"), "patient_id", "left").select(
        "patient_id", "region", "insurance_type", F.col("primary_department_id").alias("department_id"), "engagement_tier", "engagement_score"
    )

    def monthly(facts: DataFrame, date: str, sums: list[Column], *keys: str) -> DataFrame:
        """A fact summed by patient and month, with the patient's values beside."""
        by_patient = facts.where(cal.contains(F.col(date))).groupBy("patient_id", *keys, month_of(F.col(date)).alias("month")).agg(*sums)
        return by_patient.join(people.drop("engagement_score", *keys), "patient_id", "left")

    visits = distinct_encounters(encounters, ["patient_id", "department_id", "encounter_date", "encounter_type", "status"])
    facts = [
        calendar_events(events, cal, ["patient_id", "session_duration_sec"]).groupBy("patient_id", "month").agg(
            F.count("*").alias("portal_events"), F.sum("session_duration_sec").alias("duration_sum"), F.count("session_duration_sec").alias("duration_n"),
        ).join(people.drop("engagement_score"), "patient_id", "left").withColumn("active_patients", F.col("patient_id").isNotNull().cast("long")),
        monthly(visits, "encounter_date", [
            F.count("*").alias("total_encounters"), F.count_if(F.col("encounter_type") == TELEHEALTH).alias("telehealth"),
            F.count_if(F.col("encounter_type") == IN_PERSON).alias("in_person"), F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        ], "department_id"),
        monthly(surveys, "survey_date", survey_counts()),
        monthly(responses, "response_date", [F.count("*").alias("touches"), F.count_if(F.col("engaged_flag")).alias("engaged")]),
    ]
    leaves, counts = None, []
    for fact in facts:
        own = [c for c in fact.columns if c not in ("patient_id", "month", *FILTERS)]
        counts += own
        leaf = fact.groupBy("month", *FILTERS).agg(*[F.sum(c).alias(c) for c in own])
        leaves = leaf if leaves is None else leaves.unionByName(leaf, allowMissingColumns=True)
    cube = _all_settings(leaves, ["month"], [F.sum(c).alias(c) for c in counts])
    panel = _all_settings(people, [], [
        F.count("*").alias("total_patients"), F.count("engagement_score").alias("scored"), F.sum(F.rint(F.col("engagement_score") * 10).cast("long")).alias("score_tenths"),
    ]).select(*[F.col(c).alias(f"of_{c}") for c in FILTERS], "total_patients", "scored", "score_tenths")
    same = F.lit(True)
    for c in FILTERS:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return cube.join(panel, same, "left").select(
        year_month(F.col("month")).alias("year_month"), *FILTERS,
        count("total_patients").alias("total_patients"),
        F.try_divide(F.col("score_tenths").cast("double"), F.col("scored") * 10.0).alias("avg_engagement_score"),
        count("active_patients").alias("active_patients"),
        safe_ratio(count("active_patients"), F.col("total_patients")).alias("participation"),
        count("portal_events").alias("portal_events"),
        safe_ratio(F.col("duration_sum"), F.col("duration_n")).alias("avg_session_sec"),
        count("total_encounters").alias("total_encounters"),
        safe_ratio(F.col("telehealth"), F.col("telehealth") + F.col("in_person")).alias("telehealth_adoption"),
        safe_ratio(F.col("no_shows"), F.col("in_person")).alias("no_show_rate"),
        count("responses").alias("survey_responses"),
        (F.lit(100.0) * safe_ratio(F.col("promoters") - F.col("detractors"), F.col("responses"))).alias("nps"),
        F.try_divide(F.col("csat_tenths").cast("double"), F.col("csat_n") * 10.0).alias("avg_csat"),
        count("touches").alias("campaign_touches"),
        count("engaged").alias("campaign_engaged"),
    )
