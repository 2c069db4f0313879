"""CSV ingest, the warehouse refresh, integrity checks and KPI extracts.

Source exports are headed UTF-8 CSV files. They are read as text with the
declared column names and conformed column by column, so an unparsable value
becomes NULL instead of failing the load or dropping its row. The warehouse
is one Parquet table per name under a root folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, date_spine
from carepulse.sources.schemas import SOURCE_SCHEMAS

log = logging.getLogger(__name__)

# Flag spellings accepted in the exports.
TRUE_TEXT = ["True", "true", "1"]
FALSE_TEXT = ["False", "false", "0"]

# Standard CSV doubles a quote inside quoted text.
CSV_QUOTING = {"quote": '"', "escape": '"'}

# Timestamps are written and read with microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def conform_types(raw: DataFrame, schema: T.StructType, trim_text: bool = False) -> DataFrame:
    """Cast text columns to the declared types; anything unparsable becomes NULL.

    Text stays exactly as written unless ``trim_text`` is set. Flags accept
    True/true/1 and False/false/0.
    """
    cols = []
    for field in schema.fields:
        c = F.trim(F.col(field.name)) if trim_text else F.col(field.name)
        t = field.dataType
        if isinstance(t, T.StringType):
            out = c
        elif isinstance(t, T.BooleanType):
            out = F.when(c.isin(TRUE_TEXT), F.lit(True)).when(c.isin(FALSE_TEXT), F.lit(False))
        elif isinstance(t, T.TimestampType):
            out = F.try_to_timestamp(c)
        else:
            out = c.try_cast(t)
        cols.append(out.cast(t).alias(field.name))
    return raw.select(*cols)


def csv_ingest(spark: SparkSession, path: str, table: str, trim_text: bool = False) -> DataFrame:
    """Read one source table's headed CSV export with its declared schema.

    Columns are found by their names in the header, in any order; further
    columns are ignored and a missing one is an error. All part files of a
    folder must have the same header, else reading them fails. Quoted text may
    hold commas, doubled quotes and line breaks. Files without such line breaks
    are read in splits, so one large file is shared by many tasks.
    """
    schema = SOURCE_SCHEMAS[table]
    # A line break inside quotes leaves an odd number of quotes on its line.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken_lines = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    raw = (
        spark.read.options(**CSV_QUOTING)
        .option("header", True)
        .option("multiLine", broken_lines)
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if missing := [f.name for f in schema.fields if f.name not in raw.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return conform_types(raw, schema, trim_text)


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV: NULL as an empty field, timestamps with microseconds."""
    (
        df.write.mode("overwrite").options(**CSV_QUOTING)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Date column of each fact table.
FACT_DATES = {
    "portal_events": "event_date",
    "encounters": "encounter_date",
    "surveys": "survey_date",
    "campaign_responses": "response_date",
}


def warehouse_load(
    spark: SparkSession,
    csv_root: str,
    warehouse_root: str,
    cal: Calendar = REPORTING_CALENDAR,
    partition_facts: bool = False,
) -> DataFrame:
    """Load the eight CSV exports, build ``dim_date``, replace all nine warehouse tables.

    ``csv_root/<table>`` holds each export (a file or a folder of part files).
    With ``partition_facts`` the four facts are stored partitioned by their
    date column, so the reports' calendar predicates prune partitions (the
    layout for large warehouses; one folder per day). Returns (table_name,
    row_count) with the rows stored, counted from the written tables.
    """
    tables: dict[str, DataFrame] = {name: csv_ingest(spark, f"{csv_root}/{name}", name) for name in SOURCE_SCHEMAS}
    tables["dim_date"] = date_spine(spark, cal.start, cal.end)
    counts = []
    for name, df in tables.items():
        target = f"{warehouse_root}/{name}.parquet"
        writer = df.write.mode("overwrite")
        if name in FACT_DATES and partition_facts:
            # Gathers each day's rows, but splits days that are too large for one task.
            writer = df.hint("rebalance", FACT_DATES[name]).write.mode("overwrite").partitionBy(FACT_DATES[name])
        elif name in FACT_DATES:
            # Date-ordered files give tight row-group statistics, so the
            # reports' calendar predicates skip row groups in the scan.
            writer = df.sortWithinPartitions(FACT_DATES[name]).write.mode("overwrite")
        writer.parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Declared keys of the warehouse: (table, column) pairs.
PRIMARY_KEYS = {
    "departments": "department_id",
    "providers": "provider_id",
    "patients": "patient_id",
    "campaigns": "campaign_id",
    "portal_events": "event_id",
    "encounters": "encounter_id",
    "surveys": "survey_id",
    "campaign_responses": "response_id",
}
REQUIRED_COLUMNS = [("departments", "department_name"), ("providers", "provider_name"), ("campaigns", "campaign_name")]
FOREIGN_KEYS = [
    ("providers", "department_id", "departments", "department_id"),
    ("patients", "primary_department_id", "departments", "department_id"),
    ("campaigns", "target_department_id", "departments", "department_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("portal_events", "patient_id", "patients", "patient_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("surveys", "patient_id", "patients", "patient_id"),
    ("campaign_responses", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("campaign_responses", "campaign_id", "campaigns", "campaign_id"),
]
CALENDAR_KEYS = [
    ("portal_events", "event_date"),
    ("encounters", "encounter_date"),
    ("surveys", "survey_date"),
    ("campaign_responses", "response_date"),
]


def integrity_audit(tables: Callable[[str], DataFrame], cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Violation counts of primary keys, required columns and foreign keys.

    ``tables(name)`` returns a warehouse table. Child values are counted per
    distinct value before the anti-join with the parent keys, so a heavily
    repeated value costs one row in the join. Nothing is repaired.
    """
    parts: list[DataFrame] = []

    def entry(table: str, check: str, column: str, violations: Column) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
            F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
        )

    calendar_columns = dict(CALENDAR_KEYS)
    required = dict(REQUIRED_COLUMNS)
    for table, key in PRIMARY_KEYS.items():
        # One pass per table for its key, required-column and calendar checks.
        aggs = [(F.count("*") - F.count_distinct(key)).alias("dup"), F.count_if(F.col(key).isNull()).alias("nul")]
        if table in required:
            aggs.append(F.count_if(F.col(required[table]).isNull()).alias("req"))
        if table in calendar_columns:
            day = F.col(calendar_columns[table])
            aggs.append(F.count_if(day.isNotNull() & ~cal.contains(day)).alias("cal"))
        entries = [entry(table, "primary_key", key, F.col("dup")), entry(table, "not_null", key, F.col("nul"))]
        if table in required:
            entries.append(entry(table, "not_null", required[table], F.col("req")))
        if table in calendar_columns:
            entries.append(entry(table, "foreign_key", calendar_columns[table], F.col("cal")))
        parts.append(tables(table).agg(*aggs).select(F.inline(F.array(*entries))))
    values: list[DataFrame] = []
    for child in dict.fromkeys(child for child, *_ in FOREIGN_KEYS):
        # One pass per child table counts the values of all its foreign keys.
        links = [F.struct(F.lit(child).alias("child"), F.lit(column).alias("column"), F.lit(parent).alias("parent"), F.col(column).alias("value"))
                 for table, column, parent, _ in FOREIGN_KEYS if table == child]
        found = tables(child).select(F.inline(F.array(*links))).where("value is not null")
        values.append(found.groupBy("child", "column", "parent", "value").agg(F.count("*").alias("n")))
    parents = dict.fromkeys((parent, key) for _, _, parent, key in FOREIGN_KEYS)
    keys = [tables(parent).select(F.lit(parent).alias("parent"), F.col(key).alias("value")) for parent, key in parents]
    orphans = reduce(DataFrame.unionByName, values).join(reduce(DataFrame.unionByName, keys), ["parent", "value"], "left_anti")
    sums = [F.sum(F.when((F.col("child") == child) & (F.col("column") == column), F.col("n"))).alias(f"{child}_{column}")
            for child, column, *_ in FOREIGN_KEYS]
    entries = [entry(child, "foreign_key", column, F.col(f"{child}_{column}")) for child, column, *_ in FOREIGN_KEYS]
    parts.append(orphans.agg(*sums).select(F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, parts)


# Extract names of the eight KPI reports, in publishing order.
EXTRACT_NAMES = {
    "monthly_active_users": "01_monthly_active_users",
    "participation_rate": "02_patient_participation_rate",
    "department_engagement": "03_engagement_by_department",
    "cohort_retention": "04_cohort_retention",
    "noshow_telehealth": "05_appointment_noshow_telehealth",
    "campaign_effectiveness": "06_campaign_effectiveness",
    "nps_csat_trends": "07_nps_csat_trends",
    "executive_summary": "08_executive_summary_view",
}

# Row order of each extract: column names, a leading '-' meaning descending.
EXTRACT_ORDER = {
    "01_monthly_active_users": ["year_month"],
    "02_patient_participation_rate": ["year_month"],
    "03_engagement_by_department": ["year_month", "engagement_rank_in_month", "department_name"],
    "04_cohort_retention": ["cohort_month", "months_since_signup"],
    "05_appointment_noshow_telehealth": ["year_month", "department_name"],
    "06_campaign_effectiveness": ["-avg_engagement_lift", "campaign_id"],
    "07_nps_csat_trends": ["year_month"],
    "08_executive_summary_view": ["year_month"],
}


def _order(names: list[str]) -> list:
    return [F.col(n[1:]).desc() if n.startswith("-") else F.col(n) for n in names]


# Known column types of the published extracts.
EXTRACT_SCHEMAS = {
    "01_monthly_active_users": "year_month string, active_users bigint, cumulative_enrolled bigint, mau_rate_pct double",
    "02_patient_participation_rate": "year_month string, panel_size bigint, participating_patients bigint, "
    "participation_rate_pct double, chronic_participants bigint",
    "03_engagement_by_department": "department_name string, year_month string, total_events bigint, "
    "active_patients bigint, avg_session_sec double, engagement_rank_in_month int",
    "04_cohort_retention": "cohort_month string, cohort_patients bigint, months_since_signup int, "
    "active_patients bigint, retention_pct double",
    "05_appointment_noshow_telehealth": "year_month string, department_name string, total_encounters bigint, "
    "in_person_visits bigint, telehealth_visits bigint, telehealth_adoption_pct double, no_shows bigint, "
    "no_show_rate_pct double",
    "06_campaign_effectiveness": "campaign_id string, campaign_name string, patients_reached bigint, "
    "patients_engaged bigint, campaign_engagement_rate_pct double, avg_events_30d_before double, "
    "avg_events_30d_after double, avg_engagement_lift double",
    "07_nps_csat_trends": "year_month string, responses bigint, nps_score double, avg_csat double, "
    "nps_mom_change double, csat_mom_change double",
    "08_executive_summary_view": "year_month string, active_users bigint, portal_events bigint, "
    "avg_session_sec double, telehealth_visits bigint, telehealth_adoption_pct double, no_show_rate_pct double, "
    "nps_score double, avg_csat double, campaign_touches bigint, campaign_engaged bigint",
}


def publish_extracts(
    spark: SparkSession,
    reports: dict[str, Callable[[], DataFrame]],
    out_root: str,
    staging_root: str,
) -> DataFrame:
    """Run each report in name order and write it as a headed CSV extract.

    A report is first materialised under ``staging_root``; only when that
    succeeds is ``out_root/<extract>`` replaced, so a failing report writes
    nothing and leaves its older extract in place. Extracts are month- or
    campaign-grain tables, so each is written as a single sorted file.
    Returns (extract_name, row_count) for the extracts written.
    """
    written = []
    for name in sorted(reports, key=lambda n: EXTRACT_NAMES.get(n, n)):
        extract = EXTRACT_NAMES.get(name, name)
        staged = f"{staging_root}/{extract}"
        try:
            df = reports[name]()
            columns = df.columns
            df.write.mode("overwrite").parquet(staged)
        except Exception as exc:  # a failing report is reported and skipped
            log.warning("extract %s not published: %s", extract, exc)
            continue
        result = spark.read.parquet(staged)
        ordered = result.select(*columns).orderBy(*_order(EXTRACT_ORDER.get(extract, [columns[0]])))
        (
            ordered.coalesce(1).write.mode("overwrite").options(**CSV_QUOTING)
            .option("header", True).option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{out_root}/{extract}")
        )
        written.append((extract, result.count()))
    return spark.createDataFrame(written, "extract_name string, row_count bigint")


def read_extract(spark: SparkSession, path: str, extract: str) -> DataFrame:
    """Read a published extract back with its known column types (empty field = NULL)."""
    return (
        spark.read.schema(EXTRACT_SCHEMAS[extract]).options(**CSV_QUOTING)
        .option("header", True).option("multiLine", True).csv(f"{path}/{extract}")
    )
