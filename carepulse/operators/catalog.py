"""Every monthly BI measure by every attribute that filters it, as one long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, year_month
from carepulse.functions.rounding import safe_ratio
from carepulse.operators.cleaning import distinct_encounters
from carepulse.operators.kpis import IN_PERSON, NO_SHOW, TELEHEALTH, calendar_events

# Attributes by dimension table, and the key that facts point to it by.
ATTRIBUTES = {
    "patients": ("patient_id", ["gender", "region", "insurance_type", "primary_department_id", "chronic_condition_flag", "preferred_device"]),
    "departments": ("department_id", ["region_hub"]),
    "providers": ("provider_id", ["department_id", "region", "telehealth_enabled"]),
    "campaigns": ("campaign_id", ["target_segment", "target_department_id", "channel"]),
}


def _long(counts: DataFrame, dimensions: dict[str, DataFrame], measures: dict[str, Column]) -> DataFrame:
    """Sum ``counts`` (by ``month`` and dimension keys) for each value of each attribute, and list the measures of the sums."""
    keys = [ATTRIBUTES[name][0] for name in dimensions]
    sums = [c for c in counts.columns if c not in ("month", *keys)]
    rows, joined = [], counts
    for name, table in dimensions.items():
        key, attributes = ATTRIBUTES[name]
        named = {f"{name}.{a}": F.col(a).cast("string").alias(f"{name}_{a}") for a in attributes}
        joined = joined.join(table.select(key, *named.values()), key, "left")
        rows += [F.struct(F.lit(label).alias("attribute"), F.col(label.replace(".", "_")).alias("attribute_value")) for label in named]
    grouped = joined.select("month", *sums, F.inline(F.array(*rows))).groupBy("month", "attribute", "attribute_value").agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    listed = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()])
    return grouped.select(year_month(F.col("month")).alias("year_month"), "attribute", "attribute_value", F.inline(listed))


def measure_catalog(
    patients: DataFrame, providers: DataFrame, departments: DataFrame, campaigns: DataFrame,
    events: DataFrame, encounters: DataFrame, surveys: DataFrame, responses: DataFrame, cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """All monthly measures by attribute value: ``year_month``, ``attribute``, ``attribute_value``, ``measure``, ``value``.

    Facts are counted by month and keys before they meet the dimensions. A
    patient has one value of each attribute, so patient-months add up to
    distinct patients. NULL stands for missing attributes and unknown ids.
    """
    def c(name: str) -> Column:
        return F.col(name)

    def monthly(fact: DataFrame, day: str) -> DataFrame:
        return fact.where(cal.contains(c(day))).withColumn("month", month_of(c(day)))

    portal = calendar_events(events, cal, ["patient_id", "session_duration_sec"]).groupBy("month", "patient_id").agg(
        F.count("*").alias("events"), F.sum("session_duration_sec").alias("seconds"), F.count("session_duration_sec").alias("timed")
    ).withColumn("active", c("patient_id").isNotNull().cast("int"))
    visits = monthly(distinct_encounters(encounters), "encounter_date").groupBy("month", "patient_id", "department_id", "provider_id").agg(
        F.count("*").alias("visits"), F.count_if(c("encounter_type") == TELEHEALTH).alias("remote"),
        F.count_if(c("encounter_type") == IN_PERSON).alias("in_person"), F.count_if(c("status") == NO_SHOW).alias("missed"),
    )
    answers = monthly(surveys, "survey_date").groupBy("month", "patient_id").agg(
        F.count("*").alias("answers"), F.count_if(c("nps_score") >= 9).alias("promoters"), F.count_if(c("nps_score") <= 6).alias("detractors"),
        F.sum((c("csat_score") * 10).cast("long")).alias("tenths"), F.count("csat_score").alias("rated"),
    )
    touches = monthly(responses, "response_date").groupBy("month", "patient_id", "campaign_id").agg(
        F.count("*").alias("touches"), F.count_if(c("engaged_flag")).alias("engaged")
    )
    parts = [
        _long(portal, {"patients": patients}, {
            "active_patients": c("active"), "portal_events": c("events"), "avg_session_sec": safe_ratio(c("seconds"), c("timed")),
        }),
        _long(visits, {"patients": patients, "departments": departments, "providers": providers}, {
            "total_encounters": c("visits"), "telehealth_visits": c("remote"), "in_person_visits": c("in_person"),
            "telehealth_adoption": safe_ratio(c("remote"), c("remote") + c("in_person")),
            "no_shows": c("missed"), "no_show_rate": safe_ratio(c("missed"), c("in_person")),
        }),
        _long(answers, {"patients": patients}, {
            "survey_responses": c("answers"), "promoters": c("promoters"), "detractors": c("detractors"),
            "nps": safe_ratio(c("promoters") - c("detractors"), c("answers")) * 100.0,
            "avg_csat": F.try_divide(c("tenths").cast("double"), c("rated") * 10.0),
        }),
        _long(touches, {"patients": patients, "campaigns": campaigns}, {
            "campaign_touches": c("touches"), "campaign_engaged": c("engaged"), "engagement_rate": safe_ratio(c("engaged"), c("touches")),
        }),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
