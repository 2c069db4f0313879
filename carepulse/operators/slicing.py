"""Slicing, drill-down and audiences.

Dimension filters reach the facts as semi-joins after the facts are reduced
to (patient, month) or (key, month) grain, so a filter never forces a
row-level join of the largest fact with the largest dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, month_ordinal, year_month
from carepulse.functions.ranking import hashed_rank
from carepulse.functions.rounding import safe_ratio
from carepulse.operators.cleaning import distinct_encounters
from carepulse.operators.kpis import (
    IN_PERSON,
    NO_SHOW,
    TELEHEALTH,
    active_patient_months,
    calendar_events,
    patient_month_activity,
)

# Department names in the order the engagement heatmap lays them out;
# other names follow alphabetically.
HEATMAP_DEPARTMENT_ORDER = [
    "Primary Care", "Cardiology", "Pediatrics", "Oncology", "Behavioral Health", "Endocrinology",
    "Orthopedics", "Dermatology",
]

# Campaign target segments and the patients each one takes; any other
# (or NULL) segment takes every patient.
SEGMENT_ALL = "All"
SEGMENT_CHRONIC = "Chronic Condition"
SEGMENT_SENIOR = "65+"
SEGMENT_COVERAGE = "Medicaid/Uninsured"


def sliced_measures(
    events: DataFrame,
    encounters: DataFrame,
    patients: DataFrame,
    region: str | None = "South",
    insurance_type: str | None = "Medicare",
    department_id: str | None = "D01",
    cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Monthly portal and visit measures restricted through the patient and department dimensions.

    Events count when their patient has the region, insurance type and
    primary department; encounters when their patient has the region and
    insurance type and the encounter's own department matches. A ``None``
    parameter does not filter.
    """
    p = patients
    if region is not None:
        p = p.where(F.col("region") == F.lit(region))
    if insurance_type is not None:
        p = p.where(F.col("insurance_type") == F.lit(insurance_type))
    event_patients = p if department_id is None else p.where(F.col("primary_department_id") == F.lit(department_id))
    ev = (
        patient_month_activity(events, cal)
        .join(event_patients.select("patient_id"), "patient_id", "left_semi")
        .groupBy("month")
        .agg(F.count("*").alias("active_patients"), F.sum("events").alias("portal_events"))
    )
    enc = distinct_encounters(encounters, ["patient_id", "department_id", "encounter_date", "encounter_type", "status"])
    enc = enc.where(cal.contains(F.col("encounter_date")))
    if department_id is not None:
        enc = enc.where(F.col("department_id") == F.lit(department_id))
    per_patient = enc.groupBy("patient_id", month_of(F.col("encounter_date")).alias("month")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("encounter_type") == TELEHEALTH).alias("tele"),
        F.count_if(F.col("status") == NO_SHOW).alias("ns"),
    )
    vis = (
        per_patient.join(p.select("patient_id"), "patient_id", "left_semi")
        .groupBy("month")
        .agg(F.sum("n").alias("total_encounters"), F.sum("tele").alias("telehealth_visits"), F.sum("ns").alias("no_shows"))
    )

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return ev.join(vis, "month", "full").select(
        year_month(F.col("month")).alias("year_month"),
        zero("active_patients"), zero("portal_events"), zero("total_encounters"), zero("telehealth_visits"),
        zero("no_shows"),
    ).orderBy("year_month")


def provider_drilldown(
    encounters: DataFrame,
    providers: DataFrame,
    region: str | None = None,
    cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Visit volume, telehealth adoption and no-show rate per encounter department and provider.

    Encounters are aggregated per (department, provider) before they meet the
    provider dimension; unknown or NULL providers drop out.
    """
    enc = distinct_encounters(encounters, ["provider_id", "department_id", "encounter_date", "encounter_type", "status"])
    g = (
        enc.where(cal.contains(F.col("encounter_date")) & F.col("provider_id").isNotNull())
        .groupBy("department_id", "provider_id")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_if(F.col("encounter_type") == TELEHEALTH).alias("telehealth_visits"),
            F.count_if(F.col("encounter_type") == IN_PERSON).alias("in_person_visits"),
            F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        )
    )
    prov = providers if region is None else providers.where(F.col("region") == F.lit(region))
    g = g.join(prov.select("provider_id"), "provider_id", "left_semi")
    return g.select(
        "department_id", "provider_id",
        F.col("total_encounters").cast("long"), F.col("telehealth_visits").cast("long"),
        F.col("in_person_visits").cast("long"), F.col("no_shows").cast("long"),
        safe_ratio(F.col("telehealth_visits"), F.col("telehealth_visits") + F.col("in_person_visits")).alias(
            "telehealth_adoption"
        ),
        safe_ratio(F.col("no_shows"), F.col("in_person_visits")).alias("no_show_rate"),
    )


def provider_noshow_trend(
    encounters: DataFrame, providers: DataFrame, cal: Calendar = REPORTING_CALENDAR, months: int = 3
) -> DataFrame:
    """Each provider's monthly no-show rate and its mean over a month and the ``months - 1`` before it.

    No-shows of any type are held against in-person visits, so a rate may
    exceed 1; it is NULL in months without such visits, which the mean leaves
    out. Unknown and NULL providers drop out.
    """
    enc = distinct_encounters(encounters, ["provider_id", "encounter_date", "encounter_type", "status"])
    monthly = (
        enc.where(cal.contains(F.col("encounter_date")) & F.col("provider_id").isNotNull())
        .groupBy("provider_id", month_of(F.col("encounter_date")).alias("month"))
        .agg(
            F.count_if(F.col("encounter_type") == IN_PERSON).alias("in_person_visits"),
            F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        )
        .withColumn("no_show_rate", safe_ratio(F.col("no_shows"), F.col("in_person_visits")))
    )
    # A provider has at most one row for each calendar month.
    recent = Window.partitionBy("provider_id").orderBy(month_ordinal(F.col("month"))).rangeBetween(-(months - 1), 0)
    return (
        monthly.withColumn("rolling_no_show_rate", F.avg("no_show_rate").over(recent))
        .join(providers.select("provider_id", "provider_name", "region"), "provider_id")
        .select(
            "provider_id", year_month(F.col("month")).alias("year_month"), "provider_name", "region",
            F.col("in_person_visits").cast("long"), F.col("no_shows").cast("long"), "no_show_rate", "rolling_no_show_rate",
        )
    )


def date_hierarchy(events: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Events and distinct active patients at overall, year, quarter and month level.

    Distinct counts are recomputed at each level from (patient, month) pairs,
    never summed from the level below.
    """
    ev = calendar_events(events, cal, ["patient_id"])
    per_pair = ev.groupBy("patient_id", "month").agg(F.count("*").alias("events"))
    staged = per_pair.select(
        "patient_id", "events",
        F.year("month").cast("string").alias("y"),
        F.concat(F.year("month").cast("string"), F.lit("-Q"), F.quarter("month").cast("string")).alias("q"),
        year_month(F.col("month")).alias("m"),
    )
    rolled = staged.rollup("y", "q", "m").agg(
        F.sum("events").alias("portal_events"),
        F.count_distinct("patient_id").alias("active_patients"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 7, F.lit("all")).when(F.col("_gid") == 3, F.lit("year"))
        .when(F.col("_gid") == 1, F.lit("quarter")).otherwise(F.lit("month"))
    )
    period = (
        F.when(F.col("_gid") == 7, F.lit("all")).when(F.col("_gid") == 3, F.col("y"))
        .when(F.col("_gid") == 1, F.col("q")).otherwise(F.col("m"))
    )
    return rolled.select(
        level.alias("level"), period.alias("period"),
        F.col("portal_events").cast("long"), F.col("active_patients").cast("long"),
    )


def time_intelligence(events: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Per calendar month: events, year-to-date events, same month last year, YTD distinct patients.

    Year-to-date distinct patients accumulate each patient's first active
    month of the year, so they are exact without a distinct over a window.
    """
    spark = events.sparkSession
    pairs = calendar_events(events, cal, ["patient_id"])
    monthly = pairs.groupBy("month").agg(F.count("*").alias("portal_events"))
    firsts = (
        active_patient_months(events, cal)
        .groupBy("patient_id", F.year("month").alias("_y"))
        .agg(F.min("month").alias("month"))
        .groupBy("month").agg(F.count("*").alias("_new_in_year"))
    )
    months = cal.months(spark).select("month")
    m = (
        months.join(monthly, "month", "left").join(firsts, "month", "left")
        .select(
            "month",
            F.coalesce(F.col("portal_events"), F.lit(0)).cast("long").alias("portal_events"),
            F.coalesce(F.col("_new_in_year"), F.lit(0)).cast("long").alias("_new"),
        )
    )
    # The calendar's months: a bounded series, windowed per year.
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    last_year = m.select(F.add_months(F.col("month"), 12).alias("month"), F.col("portal_events").alias("events_last_year"))
    return (
        m.join(last_year, "month", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            "portal_events",
            F.sum("portal_events").over(ytd).cast("long").alias("ytd_events"),
            F.col("events_last_year").cast("long"),
            F.sum("_new").over(ytd).cast("long").alias("ytd_active_patients"),
        )
        .orderBy("year_month")
    )


def department_scope(df: DataFrame, grants: DataFrame, user_name: str = "analyst_03",
                     column: str = "department_id") -> DataFrame:
    """Rows of ``df`` whose department is granted to ``user_name``; rows otherwise unchanged.

    A semi-join, so repeated grants do not repeat rows and repeated rows stay.
    This is a convenience filter, not an access-control boundary.
    """
    granted = grants.where(F.col("user_name") == F.lit(user_name)).where(F.col("department_id").isNotNull())
    return df.join(
        granted.select(F.col("department_id").alias("_granted")), F.col(column) == F.col("_granted"), "left_semi"
    )


def heatmap_column(name: str) -> str:
    """Column name of a department in the heatmap: lower case, spaces as underscores."""
    return name.lower().replace(" ", "_")


def department_heatmap(dept_month: DataFrame, departments: DataFrame) -> DataFrame:
    """Month-by-department grid of portal events; one column per department name."""
    names = sorted(
        {r[0] for r in departments.select("department_name").distinct().collect() if r[0] is not None},
        key=lambda n: (HEATMAP_DEPARTMENT_ORDER.index(n) if n in HEATMAP_DEPARTMENT_ORDER else len(HEATMAP_DEPARTMENT_ORDER), n),
    )
    grid = dept_month.groupBy("year_month").pivot("department_name", names).agg(F.first("total_events"))
    return grid.select(
        "year_month", *[F.col(f"`{n}`").cast("long").alias(heatmap_column(n)) for n in names]
    ).orderBy("year_month")


def lift_waterfall(effectiveness: DataFrame) -> DataFrame:
    """Running start and end of lift across campaigns ordered by lift (ties by id)."""
    order = Window.orderBy(F.col("avg_engagement_lift").desc_nulls_last(), F.col("campaign_id").asc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("avg_engagement_lift").over(before), F.lit(0.0))
    return effectiveness.select(
        F.row_number().over(order).cast("int").alias("position"),
        "campaign_id",
        "avg_engagement_lift",
        start.cast("double").alias("start_value"),
    ).withColumn("end_value", F.col("start_value") + F.col("avg_engagement_lift"))


def patient_segments(patients: DataFrame) -> DataFrame:
    """(patient_id, primary_department_id, segment) for every segment a patient qualifies for."""
    segs = F.array_compact(
        F.array(
            F.lit(SEGMENT_ALL),
            F.when(F.col("chronic_condition_flag"), F.lit(SEGMENT_CHRONIC)),
            F.when(F.col("age") >= 65, F.lit(SEGMENT_SENIOR)),
            F.when(F.col("insurance_type").isin("Medicaid", "Uninsured"), F.lit(SEGMENT_COVERAGE)),
        )
    )
    return patients.select("patient_id", "primary_department_id", F.explode(segs).alias("segment"))


def campaign_audience(campaigns: DataFrame, patients: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """Eligible (campaign_id, patient_id) pairs by target segment and optional department.

    Each patient is expanded into the (at most four) segments it qualifies
    for, and campaigns are matched on segment as an equi-join. The campaign
    side is broadcast after its size is checked; beyond ``broadcast_limit``
    rows it is a shuffled join that adaptive execution can split.
    """
    known = [SEGMENT_CHRONIC, SEGMENT_SENIOR, SEGMENT_COVERAGE]
    camp = campaigns.select(
        "campaign_id",
        F.when(F.col("target_segment").isin(known), F.col("target_segment")).otherwise(F.lit(SEGMENT_ALL)).alias("segment"),
        "target_department_id",
    )
    if campaigns.count() <= broadcast_limit:
        camp = F.broadcast(camp)
    joined = patient_segments(patients).join(camp, "segment")
    dept_ok = F.col("target_department_id").isNull() | (F.col("primary_department_id") == F.col("target_department_id"))
    return joined.where(dept_ok).select("campaign_id", "patient_id")


def audience_sample(audience: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Seeded draw without replacement of ``round(fraction * n)`` patients per campaign (halves up)."""
    ranked = hashed_rank(audience, ["campaign_id"], "patient_id", seed, hash_groups=True)
    take = F.floor(F.col("group_rows") * F.lit(float(fraction)) + F.lit(0.5))
    return ranked.where(F.col("draw_rank") <= take).select("campaign_id", "patient_id")
