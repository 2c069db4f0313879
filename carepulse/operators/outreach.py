"""What outreach achieved: against patients it left alone, and by single channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import round_ratio, safe_ratio
from carepulse.operators.kpis import daily_patient_events, touched_patients
from carepulse.operators.slicing import SEGMENT_ALL, SEGMENT_CHRONIC, SEGMENT_COVERAGE, SEGMENT_SENIOR

# Campaigns are sent to every task up to this number.
BROADCAST_CAMPAIGNS = 100_000
# The patient attribute that each target segment selects by; any other segment takes every patient.
SEGMENT_OF = {"chronic": SEGMENT_CHRONIC, "senior": SEGMENT_SENIOR, "coverage": SEGMENT_COVERAGE}


def _patient_kinds(patients: DataFrame) -> DataFrame:
    """What campaigns select patients by; NULL attributes never qualify."""
    return patients.select(
        "patient_id",
        F.coalesce("chronic_condition_flag", F.lit(False)).alias("chronic"),
        F.coalesce(F.col("age") >= 65, F.lit(False)).alias("senior"),
        F.coalesce(F.col("insurance_type").isin("Medicaid", "Uninsured"), F.lit(False)).alias("coverage"),
        F.col("primary_department_id").alias("department"),
    )


def _eligible() -> Column:
    """Whether a campaign's target segment and department take a patient."""
    segment, department = F.col("target_segment"), F.col("target_department_id")
    in_segment = F.coalesce(*[F.when(segment == s, F.col(c)) for c, s in SEGMENT_OF.items()], F.lit(True))
    return in_segment & (department.isNull() | (department == F.col("department")))


def campaign_control_lift(
    campaigns: DataFrame, responses: DataFrame, patients: DataFrame, events: DataFrame, days: int = 30
) -> DataFrame:
    """The change in activity of touched eligible patients against that of untouched ones, per ended campaign.

    A patient's change is the events in the ``days`` days after the campaign's
    end less those in the ``days`` days before its start. Growth that all
    patients share cancels out in ``net_lift``. The untouched are all eligible
    patients less the touched ones, so only patients with events near a
    campaign and touched ones are ever listed by campaign.
    """
    ended = campaigns.where("end_date is not null").select("campaign_id", "start_date", "end_date", "target_segment", "target_department_id")
    small = ended.count() <= BROADCAST_CAMPAIGNS

    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    rules = ended.drop("start_date", "end_date")
    window = F.array(*[F.struct(F.date_add(F.col(end), step * i).alias("event_date"), F.lit(step).alias("sign"))
                       for end, step in (("start_date", -1), ("end_date", 1)) for i in range(1, days + 1)])
    near = daily_patient_events(events).join(sent(ended.select("campaign_id", F.inline(window))), "event_date")
    changes = near.groupBy("campaign_id", "patient_id").agg(F.sum(F.col("events") * F.col("sign")).alias("change"))
    touched = responses.join(sent(ended.select("campaign_id")), "campaign_id", "left_semi").select("campaign_id", "patient_id").distinct()
    # Patients with a change, touched ones, or both.
    listed = changes.withColumn("touched", F.lit(0)).unionByName(touched.select("*", F.lit(0).alias("change"), F.lit(1).alias("touched")))
    listed = listed.groupBy("campaign_id", "patient_id").agg(F.sum("change").alias("change"), F.max("touched").alias("touched"))
    sums = listed.join(_patient_kinds(patients), "patient_id").join(sent(rules), "campaign_id").where(_eligible()).groupBy("campaign_id").agg(
        F.sum("touched").alias("n_touched"), F.sum(F.col("change") * F.col("touched")).alias("touched_sum"), F.sum("change").alias("all_sum")
    )
    # Patients are counted by kind and department first, and then by the segments that take them.
    kinds = _patient_kinds(patients).groupBy("chronic", "senior", "coverage", "department").agg(F.count("*").alias("n"))
    segments = F.array(F.lit(SEGMENT_ALL), *[F.when(F.col(c), F.lit(s)) for c, s in SEGMENT_OF.items()])
    taken = F.when(F.col("target_segment").isin(*SEGMENT_OF.values()), F.col("target_segment")).otherwise(F.lit(SEGMENT_ALL))
    eligible = (
        kinds.select("*", F.explode(segments).alias("segment")).join(sent(rules.withColumn("segment", taken)), "segment")
        .where("target_department_id is null or target_department_id = department")
        .groupBy("campaign_id").agg(F.sum("n").alias("n_eligible"))
    )
    zero = F.lit(0).cast("long")
    n_touched, touched_sum, all_sum = (F.coalesce(c, zero) for c in ("n_touched", "touched_sum", "all_sum"))
    counted = eligible.join(sums, "campaign_id", "left").select(
        "campaign_id", n_touched.alias("touched_patients"), (F.col("n_eligible") - n_touched).alias("untouched_patients"),
        touched_sum.alias("touched_sum"), (all_sum - touched_sum).alias("untouched_sum"),
    )
    # The difference of the means as one ratio of whole numbers, to round it exactly.
    t, u = (F.col(f"{g}_patients").cast("decimal(19,0)") for g in ("touched", "untouched"))
    top, bottom = F.col("touched_sum") * u - F.col("untouched_sum") * t, t * u
    hundredths = F.call_function("div", F.abs(top) * 200 + bottom, bottom * 2)
    return counted.select(
        "campaign_id", "touched_patients", "untouched_patients",
        round_ratio(F.col("touched_sum"), F.col("touched_patients"), 2).alias("touched_change"),
        round_ratio(F.col("untouched_sum"), F.col("untouched_patients"), 2).alias("untouched_change"),
        F.when(bottom > 0, F.signum(top.cast("double")) * hundredths / 100.0 + 0.0).alias("net_lift"),
    )


def channel_effectiveness(responses: DataFrame, campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Reach, engagement and activity lift of each single channel over all campaigns that used it.

    A campaign over several channels, written ``Email+SMS``, counts in full for
    each of them, once; empty names are ignored.
    """
    channels = campaigns.select("campaign_id", F.explode(F.array_distinct(F.split("channel", r"\+"))).alias("channel")).where("channel <> ''")
    if channels.count() <= BROADCAST_CAMPAIGNS:
        channels = F.broadcast(channels)
    by_patient = touched_patients(responses, campaigns, events).join(channels, "campaign_id").groupBy("channel", "patient_id").agg(
        F.sum("k").alias("k"), F.sum("engaged").alias("engaged"), F.sum(F.col("k") * (F.col("after") - F.col("before"))).alias("lift")
    )
    by_channel = by_patient.groupBy("channel").agg(
        F.count("*").alias("patients_reached"), F.sum("k").alias("campaign_touches"),
        F.sum("engaged").alias("campaign_engaged"), F.sum("lift").alias("lift"),
    )
    used = responses.select("campaign_id").distinct().join(channels, "campaign_id").groupBy("channel").agg(F.count("*").alias("campaigns"))
    return by_channel.join(used, "channel").select(
        "channel", "campaigns", "patients_reached", "campaign_touches", "campaign_engaged",
        safe_ratio(F.col("campaign_engaged"), F.col("campaign_touches")).alias("engagement_rate"),
        round_ratio(F.col("lift"), F.col("campaign_touches"), 2).alias("avg_engagement_lift"),
    )


def campaign_lift_by_segment(responses: DataFrame, campaigns: DataFrame, patients: DataFrame, events: DataFrame) -> DataFrame:
    """Before/after activity lift of each campaign by the patient attributes that campaigns select by.

    ``is_target`` tells whether the campaign selects by that attribute. Unknown
    patients and NULL attributes form a group of their own, so that the groups
    of an attribute add up to the campaign.
    """
    segment = F.col("target_segment")
    attributes = {
        "chronic_condition": (F.col("chronic_condition_flag").cast("string"), segment == SEGMENT_CHRONIC),
        "age_65_plus": ((F.col("age") >= 65).cast("string"), segment == SEGMENT_SENIOR),
        "insurance_type": (F.col("insurance_type"), segment == SEGMENT_COVERAGE),
        "department": (F.col("primary_department_id"), F.col("target_department_id").isNotNull()),
    }
    groups = F.array(*[
        F.struct(F.lit(name).alias("attribute"), value.alias("attribute_value"), F.coalesce(selects, F.lit(False)).alias("is_target"))
        for name, (value, selects) in attributes.items()
    ])
    known = patients.select("patient_id", "chronic_condition_flag", "age", "insurance_type", "primary_department_id")
    touched = touched_patients(responses, campaigns, events).join(known, "patient_id", "left")
    sums = touched.join(campaigns.select("campaign_id", "target_segment", "target_department_id"), "campaign_id").select(
        "campaign_id", "k", "engaged", "before", "after", F.inline(groups)
    ).groupBy("campaign_id", "attribute", "attribute_value", "is_target").agg(
        F.count("*").alias("patients_reached"), F.sum("engaged").alias("patients_engaged"), F.sum("k").alias("touches"),
        F.sum(F.col("k") * F.col("before")).alias("before"), F.sum(F.col("k") * F.col("after")).alias("after"),
    )
    return sums.select(
        "campaign_id", "attribute", "attribute_value", "is_target", "patients_reached", "patients_engaged",
        round_ratio(F.col("before"), F.col("touches"), 2).alias("avg_events_30d_before"),
        round_ratio(F.col("after"), F.col("touches"), 2).alias("avg_events_30d_after"),
        round_ratio(F.col("after") - F.col("before"), F.col("touches"), 2).alias("avg_engagement_lift"),
    )
