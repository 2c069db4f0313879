"""The eight monthly KPI reports of the engagement programme.

Each function takes the raw tables and returns one flat DataFrame with the
report's columns, sorted the way the report is read. Facts are restricted to
the reporting calendar by a date range predicate; events are counted once per
``event_id`` (latest row) and encounters once per ``encounter_id``.

Scale notes shared by all reports: big facts are aggregated to
(patient, month) or (key, month) grain *before* they meet a dimension, so the
shared monitoring account that owns a large share of the events shrinks to a
few dozen rows before any join, and the joins that remain are between
month-grain aggregates and dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import (
    REPORTING_CALENDAR,
    Calendar,
    month_of,
    month_ordinal,
    year_month,
)
from carepulse.functions.rounding import pct, round_ratio, scaled_ratio
from carepulse.operators.cleaning import distinct_encounters, latest_events

TELEHEALTH = "Telehealth"
IN_PERSON = "In-Person Visit"
NO_SHOW = "No-Show"


def calendar_events(events: DataFrame, cal: Calendar, columns: list[str]) -> DataFrame:
    """Latest event rows whose date lies in the calendar, with a ``month`` column."""
    ev = latest_events(events, [*columns, "event_date"])
    return ev.where(cal.contains(F.col("event_date"))).withColumn("month", month_of(F.col("event_date")))


def active_patient_months(events: DataFrame, cal: Calendar) -> DataFrame:
    """Distinct (patient_id, month) pairs with at least one calendar event."""
    return (
        calendar_events(events, cal, ["patient_id"])
        .where(F.col("patient_id").isNotNull())
        .select("patient_id", "month")
        .distinct()
    )


def monthly_actives(events: DataFrame, cal: Calendar) -> DataFrame:
    """(month, active_users): distinct non-NULL patients per month with events; 0 if no event has a patient."""
    pairs = calendar_events(events, cal, ["patient_id"]).select("patient_id", "month").distinct()
    return pairs.groupBy("month").agg(F.count("patient_id").alias("active_users"))


def monthly_active_users(
    events: DataFrame, patients: DataFrame, cal: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Distinct active patients per month against the running total of sign-ups.

    Only months with activity appear. The running total exists only for
    months that had a portal sign-up; any other month gets NULL, even after
    earlier sign-ups.
    """
    active = monthly_actives(events, cal)
    signups = (
        patients.where(F.col("portal_enrolled") & cal.contains(F.col("portal_signup_date")))
        .groupBy(month_of(F.col("portal_signup_date")).alias("month"))
        .agg(F.count("*").alias("signups"))
    )
    # A month-grain series: at most one row per calendar month.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = signups.select("month", F.sum("signups").over(running).alias("cumulative_enrolled"))
    return (
        active.join(cumulative, "month", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            F.col("active_users").cast("long"),
            F.col("cumulative_enrolled").cast("long"),
            pct(F.col("active_users"), F.col("cumulative_enrolled")).alias("mau_rate_pct"),
        )
        .orderBy("year_month")
    )


def panel_sizes(patients: DataFrame, cal: Calendar) -> DataFrame:
    """(month, panel_size): patients who arrived on or before each month's end.

    Arrivals before the calendar count from the first month; arrivals after
    its end never count. Computed as a running sum of arrivals per month, so
    no month is ever compared with every patient.
    """
    arrivals = (
        patients.where(F.col("patient_since").isNotNull() & (F.col("patient_since") <= F.lit(cal.end)))
        .groupBy(F.greatest(month_of(F.col("patient_since")), F.lit(cal.first_month)).alias("month"))
        .agg(F.count("*").alias("arrivals"))
    )
    spark = patients.sparkSession
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cal.months(spark)
        .join(arrivals, "month", "left")
        .select("month", F.sum(F.coalesce(F.col("arrivals"), F.lit(0))).over(running).alias("panel_size"))
    )


def participation_rate(
    events: DataFrame, patients: DataFrame, cal: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Monthly share of the whole patient panel, enrolled or not, active on the portal."""
    pairs = active_patient_months(events, cal)
    chronic = patients.where(F.col("chronic_condition_flag")).select("patient_id")
    participants = pairs.groupBy("month").agg(F.count("*").alias("participating_patients"))
    chronic_participants = (
        pairs.join(chronic, "patient_id", "left_semi")
        .groupBy("month")
        .agg(F.count("*").alias("chronic_participants"))
    )
    return (
        panel_sizes(patients, cal)
        .where(F.col("panel_size") > 0)
        .join(participants, "month", "left")
        .join(chronic_participants, "month", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            F.col("panel_size").cast("long"),
            F.coalesce(F.col("participating_patients"), F.lit(0)).cast("long").alias("participating_patients"),
            pct(F.coalesce(F.col("participating_patients"), F.lit(0)), F.col("panel_size")).alias(
                "participation_rate_pct"
            ),
            F.coalesce(F.col("chronic_participants"), F.lit(0)).cast("long").alias("chronic_participants"),
        )
        .orderBy("year_month")
    )


def patient_month_activity(events: DataFrame, cal: Calendar) -> DataFrame:
    """Per (patient_id, month): events, summed and counted durations.

    The pre-aggregation that lets event facts meet the patient dimension at
    (patient, month) grain.
    """
    return (
        calendar_events(events, cal, ["patient_id", "session_duration_sec"])
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "month")
        .agg(
            F.count("*").alias("events"),
            F.sum("session_duration_sec").alias("duration_sum"),
            F.count("session_duration_sec").alias("duration_n"),
        )
    )


def department_engagement(
    events: DataFrame,
    patients: DataFrame,
    departments: DataFrame,
    cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Events, active patients and mean session length per department-month, ranked in month.

    The department is the patient's primary one, grouped by name (departments
    sharing a name merge). Ties in events share a rank and the next rank skips.
    """
    per_patient = patient_month_activity(events, cal).join(
        patients.select("patient_id", F.col("primary_department_id").alias("department_id")),
        "patient_id",
    )
    # Each (patient, month) row is one patient, so a row count is a distinct count.
    per_department = per_patient.groupBy("department_id", "month").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("patients"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("duration_n").alias("duration_n"),
    )
    named = per_department.join(departments.select("department_id", "department_name"), "department_id")
    grouped = named.groupBy("department_name", "month").agg(
        F.sum("events").alias("total_events"),
        F.sum("patients").alias("active_patients"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("duration_n").alias("duration_n"),
    )
    in_month = Window.partitionBy("month").orderBy(F.col("total_events").desc())
    return (
        grouped.select(
            "department_name",
            year_month(F.col("month")).alias("year_month"),
            F.col("total_events").cast("long"),
            F.col("active_patients").cast("long"),
            round_ratio(F.col("duration_sum"), F.col("duration_n"), 0).alias("avg_session_sec"),
            F.rank().over(in_month).cast("int").alias("engagement_rank_in_month"),
        )
        .orderBy("year_month", "engagement_rank_in_month", "department_name")
    )


def cohort_retention(
    events: DataFrame,
    patients: DataFrame,
    cal: Calendar = REPORTING_CALENDAR,
    max_offset: int = 12,
) -> DataFrame:
    """Share of each monthly sign-up cohort active 0..max_offset months after signing up.

    Cells without activity are absent, not zero.
    """
    cohorts = patients.where(
        F.col("portal_enrolled") & cal.contains(F.col("portal_signup_date"))
    ).select("patient_id", month_of(F.col("portal_signup_date")).alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_patients"))
    offsets = (
        active_patient_months(events, cal)
        .join(cohorts, "patient_id")
        .withColumn("months_since_signup", month_ordinal(F.col("month")) - month_ordinal(F.col("cohort")))
        .where(F.col("months_since_signup").between(0, max_offset))
        .groupBy("cohort", "months_since_signup")
        .agg(F.count("*").alias("active_patients"))
    )
    return (
        offsets.join(sizes, "cohort")
        .select(
            year_month(F.col("cohort")).alias("cohort_month"),
            F.col("cohort_patients").cast("long"),
            F.col("months_since_signup").cast("int"),
            F.col("active_patients").cast("long"),
            pct(F.col("active_patients"), F.col("cohort_patients")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_signup")
    )


def encounter_counts() -> list:
    """Conditional counts of the visit mix, for one ``agg`` call."""
    return [
        F.count("*").alias("total_encounters"),
        F.count_if(F.col("encounter_type") == IN_PERSON).alias("in_person_visits"),
        F.count_if(F.col("encounter_type") == TELEHEALTH).alias("telehealth_visits"),
        F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
    ]


def noshow_telehealth(
    encounters: DataFrame, departments: DataFrame, cal: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Visit mix, telehealth adoption and no-show rate per month and encounter department."""
    enc = distinct_encounters(encounters, ["department_id", "encounter_date", "encounter_type", "status"])
    per_id = (
        enc.where(cal.contains(F.col("encounter_date")))
        .groupBy(month_of(F.col("encounter_date")).alias("month"), "department_id")
        .agg(*encounter_counts())
    )
    grouped = per_id.join(departments.select("department_id", "department_name"), "department_id").groupBy(
        "month", "department_name"
    ).agg(*[F.sum(c).alias(c) for c in ("total_encounters", "in_person_visits", "telehealth_visits", "no_shows")])
    return (
        grouped.select(
            year_month(F.col("month")).alias("year_month"),
            "department_name",
            F.col("total_encounters").cast("long"),
            F.col("in_person_visits").cast("long"),
            F.col("telehealth_visits").cast("long"),
            pct(F.col("telehealth_visits"), F.col("telehealth_visits") + F.col("in_person_visits")).alias(
                "telehealth_adoption_pct"
            ),
            F.col("no_shows").cast("long"),
            pct(F.col("no_shows"), F.col("in_person_visits")).alias("no_show_rate_pct"),
        )
        .orderBy("year_month", "department_name")
    )


def daily_patient_events(events: DataFrame) -> DataFrame:
    """(patient_id, event_date, events): latest event rows counted per patient-day.

    The day grain bounds every patient, however active, to one row per date.
    """
    return (
        latest_events(events, ["patient_id", "event_date"])
        .where(F.col("patient_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("patient_id", "event_date")
        .agg(F.count("*").alias("events"))
    )


def touched_patients(
    responses: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    days_before: int = 30,
    days_after: int = 30,
) -> DataFrame:
    """Per campaign and touched patient: touches ``k``, ``engaged`` ones, and events ``before`` and ``after``.

    A touch is a response row of a known campaign. Before counts the patient's
    events dated ``response_date - days_before`` .. ``response_date - 1``; after
    counts ``response_date`` .. ``response_date + days_after``. Repeat touches of
    one patient by one campaign pool their windows.

    The band join runs between touches and *daily* event counts, so a patient's
    side of the join is bounded by the number of distinct days, not events.
    """
    touches = responses.join(campaigns.select("campaign_id"), "campaign_id", "left_semi").select(
        "response_id", "campaign_id", "patient_id", "response_date", "engaged_flag"
    )
    daily = daily_patient_events(events)
    t, d = touches.alias("t"), daily.alias("d")
    lo = F.date_sub(F.col("t.response_date"), days_before)
    hi = F.date_add(F.col("t.response_date"), days_after)
    windowed = t.join(
        d,
        (F.col("t.patient_id") == F.col("d.patient_id")) & F.col("d.event_date").between(lo, hi),
        "left",
    )
    before = F.col("d.event_date") < F.col("t.response_date")
    per_touch = windowed.groupBy(
        F.col("t.response_id"), F.col("t.campaign_id"), F.col("t.patient_id"), F.col("t.engaged_flag")
    ).agg(
        F.coalesce(F.sum(F.when(before, F.col("d.events"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(~before, F.col("d.events"))), F.lit(0)).alias("after"),
    )
    return per_touch.groupBy("campaign_id", "patient_id").agg(
        F.count("*").alias("k"),
        F.count_if(F.col("engaged_flag")).alias("engaged"),
        F.sum("before").alias("before"),
        F.sum("after").alias("after"),
    )


def campaign_effectiveness(
    responses: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    days_before: int = 30,
    days_after: int = 30,
) -> DataFrame:
    """Reach, engagement rate and before/after activity lift per campaign.

    Means are over touches; every one of a patient's touches carries the counts
    that :func:`touched_patients` pools.
    """
    pooled = touched_patients(responses, campaigns, events, days_before, days_after)
    per_campaign = pooled.groupBy("campaign_id").agg(
        F.count("*").alias("patients_reached"),
        F.sum("engaged").alias("patients_engaged"),
        F.sum("k").alias("touches"),
        F.sum(F.col("k") * F.col("before")).alias("before_total"),
        F.sum(F.col("k") * F.col("after")).alias("after_total"),
    )
    return (
        per_campaign.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id")
        .select(
            "campaign_id",
            "campaign_name",
            F.col("patients_reached").cast("long"),
            F.col("patients_engaged").cast("long"),
            pct(F.col("patients_engaged"), F.col("patients_reached")).alias("campaign_engagement_rate_pct"),
            round_ratio(F.col("before_total"), F.col("touches"), 2).alias("avg_events_30d_before"),
            round_ratio(F.col("after_total"), F.col("touches"), 2).alias("avg_events_30d_after"),
            round_ratio(F.col("after_total") - F.col("before_total"), F.col("touches"), 2).alias(
                "avg_engagement_lift"
            ),
        )
        .orderBy(F.col("avg_engagement_lift").desc(), "campaign_id")
    )


def survey_counts() -> list:
    """Conditional counts of survey scores, for one ``agg`` call."""
    return [
        F.count("*").alias("responses"),
        F.count_if(F.col("nps_score") >= 9).alias("promoters"),
        F.count_if(F.col("nps_score") <= 6).alias("detractors"),
        F.sum((F.col("csat_score") * 10).cast("long")).alias("csat_tenths"),
        F.count("csat_score").alias("csat_n"),
    ]


def nps_scaled() -> F.Column:
    """NPS in tenths of a point (a long)."""
    return scaled_ratio(F.col("promoters") - F.col("detractors"), F.col("responses"), 1, 100)


def csat_scaled() -> F.Column:
    """Mean CSAT in hundredths (a long); CSAT is summed exactly in tenths."""
    return scaled_ratio(F.col("csat_tenths"), F.col("csat_n") * 10, 2, 1)


def nps_csat_trends(surveys: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Monthly NPS and mean CSAT with the change on the previous reported month.

    A NULL NPS still counts as a response. Changes use the rounded values of
    the previous output row, so empty months are skipped.
    """
    monthly = (
        surveys.where(cal.contains(F.col("survey_date")))
        .groupBy(month_of(F.col("survey_date")).alias("month"))
        .agg(*survey_counts())
        .select("month", "responses", nps_scaled().alias("nps10"), csat_scaled().alias("csat100"))
    )
    # One row per month: a month-grain series.
    prev = Window.orderBy("month")
    return (
        monthly.select(
            year_month(F.col("month")).alias("year_month"),
            F.col("responses").cast("long"),
            (F.col("nps10") / 10.0).alias("nps_score"),
            (F.col("csat100") / 100.0).alias("avg_csat"),
            ((F.col("nps10") - F.lag("nps10").over(prev)) / 10.0).alias("nps_mom_change"),
            ((F.col("csat100") - F.lag("csat100").over(prev)) / 100.0).alias("csat_mom_change"),
        )
        .orderBy("year_month")
    )


def monthly_event_figures(events: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Per month: active users, events and the duration sum and count of calendar events."""
    return (
        calendar_events(events, cal, ["patient_id", "session_duration_sec"])
        .groupBy("month")
        .agg(
            F.count_distinct("patient_id").alias("active_users"),
            F.count("*").alias("portal_events"),
            F.sum("session_duration_sec").alias("duration_sum"),
            F.count("session_duration_sec").alias("duration_n"),
        )
    )


def monthly_visit_figures(encounters: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Per month: visit-mix counts of calendar encounters (each encounter once)."""
    return (
        distinct_encounters(encounters, ["encounter_date", "encounter_type", "status"])
        .where(cal.contains(F.col("encounter_date")))
        .groupBy(month_of(F.col("encounter_date")).alias("month"))
        .agg(*encounter_counts())
    )


def monthly_survey_figures(surveys: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Per month: survey counts, promoters, detractors and CSAT tenths."""
    return (
        surveys.where(cal.contains(F.col("survey_date")))
        .groupBy(month_of(F.col("survey_date")).alias("month"))
        .agg(*survey_counts())
    )


def monthly_campaign_figures(responses: DataFrame, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Per month: campaign touches and engaged touches by response date."""
    return (
        responses.where(cal.contains(F.col("response_date")))
        .groupBy(month_of(F.col("response_date")).alias("month"))
        .agg(F.count("*").alias("campaign_touches"), F.count_if(F.col("engaged_flag")).alias("campaign_engaged"))
    )


def assemble_summary(
    months: DataFrame, ev: DataFrame, enc: DataFrame, sv: DataFrame, cr: DataFrame
) -> DataFrame:
    """The executive summary from the four month-grain figure tables, gap-free over ``months``."""

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return (
        months.select("month")
        .join(ev, "month", "left")
        .join(enc, "month", "left")
        .join(sv, "month", "left")
        .join(cr, "month", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            zero("active_users"),
            zero("portal_events"),
            round_ratio(F.col("duration_sum"), F.col("duration_n"), 0).alias("avg_session_sec"),
            zero("telehealth_visits"),
            pct(F.col("telehealth_visits"), F.col("telehealth_visits") + F.col("in_person_visits")).alias(
                "telehealth_adoption_pct"
            ),
            pct(F.col("no_shows"), F.col("in_person_visits")).alias("no_show_rate_pct"),
            (nps_scaled() / 10.0).alias("nps_score"),
            (csat_scaled() / 100.0).alias("avg_csat"),
            zero("campaign_touches"),
            zero("campaign_engaged"),
        )
        .orderBy("year_month")
    )


def executive_summary(
    events: DataFrame,
    encounters: DataFrame,
    surveys: DataFrame,
    responses: DataFrame,
    cal: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Gap-free monthly table of headline portal, visit, satisfaction and campaign figures.

    Each fact is aggregated to month grain on its own and left-joined onto the
    calendar's months; empty months give 0 counts and NULL averages and rates.
    """
    return assemble_summary(
        cal.months(events.sparkSession),
        monthly_event_figures(events, cal),
        monthly_visit_figures(encounters, cal),
        monthly_survey_figures(surveys, cal),
        monthly_campaign_figures(responses, cal),
    )
