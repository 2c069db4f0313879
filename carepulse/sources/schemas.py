"""Declared schemas of the warehouse tables.

Ids and categories are text kept exactly as stored; CSAT is decimal(2,1) so
sums do not depend on partition order; dates are ``date``; ``recorded_at`` is
the UTC arrival time of a portal event.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.StringType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("region_hub", T.StringType()),
])

PROVIDERS = T.StructType([
    T.StructField("provider_id", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("department_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("telehealth_enabled", T.BooleanType()),
])

PATIENTS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("primary_department_id", T.StringType()),
    T.StructField("chronic_condition_flag", T.BooleanType()),
    T.StructField("patient_since", T.DateType()),
    T.StructField("portal_enrolled", T.BooleanType()),
    T.StructField("portal_signup_date", T.DateType()),
    T.StructField("preferred_device", T.StringType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("target_segment", T.StringType()),
    T.StructField("target_department_id", T.StringType()),
    T.StructField("channel", T.StringType()),
])

DEPARTMENT_GRANTS = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("department_id", T.StringType()),
])

PORTAL_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("session_duration_sec", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

ENCOUNTERS = T.StructType([
    T.StructField("encounter_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("department_id", T.StringType()),
    T.StructField("encounter_date", T.DateType()),
    T.StructField("encounter_type", T.StringType()),
    T.StructField("status", T.StringType()),
])

SURVEYS = T.StructType([
    T.StructField("survey_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("survey_date", T.DateType()),
    T.StructField("nps_score", T.IntegerType()),
    T.StructField("csat_score", T.DecimalType(2, 1)),
])

CAMPAIGN_RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("response_date", T.DateType()),
    T.StructField("engaged_flag", T.BooleanType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

# The eight source tables in load order: dimensions first, then facts.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "providers": PROVIDERS,
    "patients": PATIENTS,
    "campaigns": CAMPAIGNS,
    "portal_events": PORTAL_EVENTS,
    "encounters": ENCOUNTERS,
    "surveys": SURVEYS,
    "campaign_responses": CAMPAIGN_RESPONSES,
}

ALL_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS,
    "department_grants": DEPARTMENT_GRANTS,
    "dim_date": DIM_DATE,
}
