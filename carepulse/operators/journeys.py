"""Patients over time: silent spells and returns, surveys traced to visits, and the effect of first telehealth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, year_month
from carepulse.functions.rounding import safe_ratio
from carepulse.operators.cleaning import distinct_encounters
from carepulse.operators.features import enrolled
from carepulse.operators.kpis import IN_PERSON, TELEHEALTH, daily_patient_events

COMPLETED = "Completed"


def silent_spells(
    patients: DataFrame, events: DataFrame, as_of: dt.date = REPORTING_CALENDAR.end, start: dt.date = REPORTING_CALENDAR.start, days: int = 60
) -> DataFrame:
    """Spells of at least ``days`` days without portal activity: ``patient_id``, ``silent_from``, ``returned_on``, ``silent_days``.

    A spell begins on an active date and ends on the next one, or is still open
    at ``as_of``. Enrolled patients who were never active are silent from their
    sign-up. Each patient is at most one row for each day here.
    """
    members = enrolled(patients).select("patient_id", "portal_signup_date")
    active = daily_patient_events(events).where(F.col("event_date").between(F.lit(start), F.lit(as_of))).select("patient_id", "event_date")
    signup = F.when(F.col("portal_signup_date") <= F.lit(as_of), F.col("portal_signup_date"))
    dates = members.join(active, "patient_id", "left").select("patient_id", F.coalesce("event_date", signup).alias("silent_from"))
    following = F.lead("silent_from").over(Window.partitionBy("patient_id").orderBy("silent_from"))
    return (
        dates.where("silent_from is not null")
        .withColumn("returned_on", following)
        .withColumn("silent_days", F.datediff(F.coalesce("returned_on", F.lit(as_of)), "silent_from"))
        .where(F.col("silent_days") >= days)
    )


def touches_in_silence(spells: DataFrame, responses: DataFrame, campaigns: DataFrame, as_of: dt.date = REPORTING_CALENDAR.end) -> DataFrame:
    """Every campaign touch that reached a patient in a silent spell, the day of the return included."""
    known = responses.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    touches = known.select("patient_id", "response_id", "campaign_id", "response_date")
    in_spell = (F.col("response_date") > F.col("silent_from")) & (F.col("response_date") <= F.coalesce("returned_on", F.lit(as_of)))
    return spells.join(touches, "patient_id").where(in_spell)


def dormancy_returns(spells: DataFrame, touches: DataFrame) -> DataFrame:
    """Each silent spell with its number of ``touches`` and the latest one (of several on a day, the highest ``response_id``)."""
    by_spell = touches.groupBy("patient_id", "silent_from").agg(
        F.count("*").alias("touches"), F.max(F.struct("response_date", "response_id", "campaign_id")).alias("last")
    )
    return spells.join(by_spell, ["patient_id", "silent_from"], "left").select(
        "patient_id", "silent_from", "returned_on", "silent_days", F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
        F.col("last.campaign_id").alias("last_campaign_id"), F.col("last.response_date").alias("last_touch_date"),
    )


def returns_by_campaign(touches: DataFrame) -> DataFrame:
    """Per campaign the patients it touched in a silent spell, and those of them who came back."""
    once = touches.groupBy("campaign_id", "patient_id").agg(F.count("returned_on").alias("returns"))
    return once.groupBy("campaign_id").agg(F.count("*").alias("silent_patients_touched"), F.count_if(F.col("returns") > 0).alias("patients_returned"))


def surveys_with_visits(surveys: DataFrame, encounters: DataFrame, days: int = 30, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Every survey of the calendar with the completed visit it followed, or NULLs.

    That is the patient's latest visit from ``days`` days before the survey to
    its day, of several on one day the highest ``encounter_id``. Both sides are
    reduced to one row for each patient and day before they meet.
    """
    visits = distinct_encounters(
        encounters.where((F.col("status") == COMPLETED) & F.col("encounter_date").isNotNull()),
        ["patient_id", "encounter_date", "department_id", "provider_id", "encounter_type"],
    )
    visit = F.struct("encounter_date", "encounter_id", "department_id", "provider_id", "encounter_type")
    by_day = visits.groupBy("patient_id", "encounter_date").agg(F.max(visit).alias("visit"))
    counted = surveys.where(cal.contains(F.col("survey_date")))
    asked = counted.select("patient_id", "survey_date").distinct()
    near = F.col("encounter_date").between(F.date_sub("survey_date", days), F.col("survey_date"))
    found = asked.join(by_day, "patient_id").where(near).groupBy("patient_id", "survey_date").agg(F.max("visit").alias("visit"))
    return counted.join(found, ["patient_id", "survey_date"], "left").select(
        "survey_id", "patient_id", "survey_date", "nps_score", "csat_score", "visit.*"
    )


def visit_satisfaction(traced: DataFrame) -> DataFrame:
    """NPS and mean satisfaction of the surveys with a visit: overall and by its department, provider and type."""
    levels = {"all": F.lit("all"), "department": F.col("department_id"), "provider": F.col("provider_id"), "encounter_type": F.col("encounter_type")}
    rows = F.array(*[F.struct(F.lit(level).alias("level"), value.alias("value")) for level, value in levels.items()])
    counts = traced.where("encounter_id is not null").select("nps_score", "csat_score", F.inline(rows)).groupBy("level", "value").agg(
        F.count("*").alias("survey_responses"),
        (F.count_if(F.col("nps_score") >= 9) - F.count_if(F.col("nps_score") <= 6)).alias("net"),
        F.sum((F.col("csat_score") * 10).cast("long")).alias("tenths"), F.count("csat_score").alias("rated"),
    )
    return counts.select(
        "level", "value", "survey_responses", (safe_ratio(F.col("net"), F.col("survey_responses")) * 100.0).alias("nps"),
        F.try_divide(F.col("tenths").cast("double"), F.col("rated") * 10.0).alias("avg_csat"),
    )


def telehealth_effect(
    patients: DataFrame, encounters: DataFrame, events: DataFrame,
    first: dt.date = dt.date(2024, 2, 1), last: dt.date = dt.date(2026, 6, 30), days: int = 30,
) -> DataFrame:
    """Monthly change in portal use after a first telehealth visit, against patients seen in person that month.

    A patient's change is the events in the ``days`` days after the visit less
    those in as many days before. Comparison patients had no telehealth up to
    ``days`` days after theirs. Growth that both groups share cancels out.
    """
    done = encounters.where((F.col("status") == COMPLETED) & F.col("patient_id").isNotNull()).select("patient_id", "encounter_date", "encounter_type")
    start = done.where(F.col("encounter_type") == TELEHEALTH).groupBy("patient_id").agg(F.min("encounter_date").alias("first_telehealth"))
    adopters = start.select("patient_id", F.col("first_telehealth").alias("index_date"), F.lit(1).alias("adopter"))
    seen = (
        done.where((F.col("encounter_type") == IN_PERSON) & F.col("encounter_date").isNotNull())
        .groupBy("patient_id", month_of(F.col("encounter_date")).alias("month")).agg(F.min("encounter_date").alias("index_date"))
        .join(start, "patient_id", "left")
        .where(F.col("first_telehealth").isNull() | (F.datediff("first_telehealth", "index_date") > days))
        .select("patient_id", "index_date", F.lit(0).alias("adopter"))
    )
    members = enrolled(patients).select("patient_id", "portal_signup_date")
    studied = (
        adopters.unionByName(seen).where(F.col("index_date").between(F.lit(first), F.lit(last)))
        .join(members, "patient_id").where(F.datediff("index_date", "portal_signup_date") >= days).drop("portal_signup_date")
    )
    daily = daily_patient_events(events).withColumnRenamed("patient_id", "_patient")
    after = F.datediff("event_date", "index_date")
    near = (F.col("patient_id") == F.col("_patient")) & F.col("event_date").between(F.date_sub("index_date", days), F.date_add("index_date", days))
    changes = studied.join(daily, near, "left").groupBy("patient_id", "index_date", "adopter").agg(
        F.coalesce(F.sum(F.signum(after).cast("long") * F.col("events")), F.lit(0)).alias("change")
    )
    adopter, other = F.col("adopter") == 1, F.col("adopter") == 0
    groups = changes.groupBy(year_month(F.col("index_date")).alias("year_month")).agg(
        F.count_if(adopter).alias("adopters"), F.count_if(other).alias("comparison_patients"),
        F.sum(F.when(adopter, F.col("change"))).alias("a"), F.sum(F.when(other, F.col("change"))).alias("c"),
    )
    return groups.select(
        "year_month", "adopters", "comparison_patients", safe_ratio(F.col("a"), F.col("adopters")).alias("adopter_change"),
        safe_ratio(F.col("c"), F.col("comparison_patients")).alias("comparison_change"),
    ).withColumn("net_effect", F.col("adopter_change") - F.col("comparison_change"))
