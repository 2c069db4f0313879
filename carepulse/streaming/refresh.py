"""Restartable month-grain refresh of reports from streams of fact rows.

Fact rows arrive as Structured Streaming sources (portal events in
``recorded_at`` order). Each micro-batch is handled by ``foreachBatch``:

1. the batch is written to the row store under its own ``batch_id`` folder,
   so a replayed batch (after a crash, before its commit) overwrites itself
   and nothing is counted twice;
2. the months the batch touches are found - for events also the months of
   earlier rows that share an ``event_id`` with the batch, because a re-sent
   event replaces its earlier row, possibly in another month;
3. only those months are read from the store, which is partitioned by month,
   and recomputed with the same operators the batch reports use; the results
   are written as that batch's month figures;
4. the current report is the latest figures of each month.

Progress (source offsets and commits) lives in the query's checkpoint
folder, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar, month_of, year_month
from carepulse.functions.partitions import spread
from carepulse.operators import kpis
from carepulse.operators.cleaning import latest_events
from carepulse.sources.schemas import CAMPAIGN_RESPONSES, ENCOUNTERS, PORTAL_EVENTS, SURVEYS

# Fact streams of the executive summary: name -> (schema, id column, date column).
SUMMARY_FACTS = {
    "portal_events": (PORTAL_EVENTS, "event_id", "event_date"),
    "encounters": (ENCOUNTERS, "encounter_id", "encounter_date"),
    "surveys": (SURVEYS, "survey_id", "survey_date"),
    "campaign_responses": (CAMPAIGN_RESPONSES, "response_id", "response_date"),
}

# One envelope carries every fact through a single stream and a single
# checkpoint: the fact name, its id and date, and one typed struct column per
# fact of which only the row's own is set.


def to_envelope(fact: str, df: DataFrame) -> DataFrame:
    """Wrap a fact's rows as envelopes."""
    _, key, day = SUMMARY_FACTS[fact]
    bodies = [
        (F.struct(*[F.col(c) for c in schema.fieldNames()]) if name == fact else F.lit(None).cast(schema)).alias(name)
        for name, (schema, _, _) in SUMMARY_FACTS.items()
    ]
    return df.select(F.lit(fact).alias("fact"), F.col(key).alias("record_id"), F.col(day).alias("day"), *bodies)


def from_envelope(fact: str, env: DataFrame, *more: str) -> DataFrame:
    """The fact's rows back from their envelopes, with the declared schema, and ``more`` columns of the envelope."""
    return env.where(F.col("fact") == fact).select(f"{fact}.*", *more)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _triggered(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def latest_by_month(figures: DataFrame) -> DataFrame:
    """The most recent batch's figures of each month (month-grain, one row per month)."""
    newest = Window.partitionBy("month").orderBy(F.col("batch_id").desc())
    return figures.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "batch_id")


# Stored month of rows whose date is missing or outside the calendar.
OUTSIDE = "outside"
# Columns that stored rows are partitioned by.
STORED_UNDER = [T.StructField("stored_month", T.StringType()), T.StructField("batch_id", T.LongType())]


def stored_month(day: Column, cal: Calendar) -> Column:
    """The month under which a row of this day is stored."""
    return F.coalesce(F.when(cal.contains(day), year_month(day)), F.lit(OUTSIDE)).alias("stored_month")


class StoredRows:
    """The rows of one fact taken in so far, partitioned by batch and month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str, cal: Calendar):
        self.spark, self.path, self.day, self.cal = spark, path, day, cal
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, *STORED_UNDER])

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")

    def of_months(self, months: list[str], rows: DataFrame | None = None) -> DataFrame:
        """The stored rows of these months; other months' files are not read. ``rows`` are the stored rows, if read already."""
        return (self.rows() if rows is None else rows).where(F.col("stored_month").isin(months)).select(*self.columns)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.columns, stored_month(F.col(self.day), self.cal)).write.mode("overwrite").partitionBy(
            "stored_month"
        ).parquet(f"{self.path}/rows/batch_id={batch_id}")

    def refreshed(self, rows: DataFrame, batch_id: int) -> tuple[list[str], DataFrame]:
        """The months that a batch of the stored ``rows`` touches, and all rows that decide their figures."""
        months = _months(rows.where(F.col("batch_id") == batch_id))
        return months, self.of_months(months, rows)


class StoredEvents(StoredRows):
    """Stored portal events, where a re-sent event replaces its earlier row, possibly in another month.

    Events with rows in several months are also kept in a small table of their
    own. With it, a month is recomputed without reading the others: it shows
    which of the month's rows have been replaced elsewhere.
    """

    def moved_ids(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Events of the batch that have rows in several months; of earlier batches this reads the ids alone, and sends each once."""
        month = F.coalesce(F.expr("try_cast(replace(stored_month, '-') as int)"), F.lit(0))
        ids = rows.select("event_id", month.alias("month"), (F.col("batch_id") == batch_id).alias("arrived"))
        return (
            spread(ids, "event_id")
            .groupBy(F.col("event_id").alias("moved_id"))
            .agg(F.max("arrived").alias("arrived"), F.min("month").alias("first"), F.max("month").alias("last"))
            .where("arrived and first < last")
            .select("moved_id")
        )

    def refreshed(self, rows: DataFrame, batch_id: int) -> tuple[list[str], DataFrame]:
        arrived, moved = F.col("batch_id") == batch_id, self.moved_ids(rows, batch_id)
        # Few events move. Stored, their ids are known to be few, and the rows need no shuffle to meet them.
        moved.hint("rebalance").write.mode("overwrite").parquet(f"{self.path}/moved_ids/batch_id={batch_id}")
        moved = self.spark.read.schema(moved.schema).parquet(f"{self.path}/moved_ids/batch_id={batch_id}")
        rows.join(moved, F.col("event_id").eqNullSafe(F.col("moved_id")), "left_semi").drop("batch_id").write.mode(
            "overwrite"
        ).parquet(f"{self.path}/moved/batch_id={batch_id}")
        replaced = self.spark.read.schema(self.schema).parquet(f"{self.path}/moved")
        months = _months(rows.where(arrived).select("stored_month").union(replaced.where(arrived).select("stored_month")))
        # Rows that stand in both are copies, and copies of an event count once.
        return months, self.of_months(months, rows).unionByName(replaced.select(*self.columns))


def _months(rows: DataFrame) -> list[str]:
    """Stored months of the rows: at most one for each calendar month, and one for other dates."""
    return sorted(r.stored_month for r in rows.select("stored_month").distinct().collect())


def _month_table(spark: SparkSession, months: list[str]) -> DataFrame:
    """Calendar months among ``months``, one row each with the month's first day."""
    days = [(dt.date.fromisoformat(f"{m}-01"),) for m in months if m != OUTSIDE]
    return F.broadcast(spark.createDataFrame(days, "month date"))


class SummaryRefresh:
    """Keeps the monthly executive summary current as the four facts arrive in batches."""

    FIGURES: dict[str, Callable[[DataFrame, Calendar], DataFrame]] = {
        "portal_events": kpis.monthly_event_figures,
        "encounters": kpis.monthly_visit_figures,
        "surveys": kpis.monthly_survey_figures,
        "campaign_responses": kpis.monthly_campaign_figures,
    }

    def __init__(self, spark: SparkSession, store: str, cal: Calendar = REPORTING_CALENDAR):
        self.spark = spark
        self.store = store.rstrip("/")
        self.cal = cal
        bodies = [T.StructField(fact, schema) for fact, (schema, _, _) in SUMMARY_FACTS.items()]
        self.schema = T.StructType([*bodies, T.StructField("fact", T.StringType()), *STORED_UNDER])
        self.rows = {
            fact: (StoredEvents if fact == "portal_events" else StoredRows)(
                spark, f"{self.store}/{fact}", schema, day, cal
            )
            for fact, (schema, _, day) in SUMMARY_FACTS.items()
        }

    def source(self, landing: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
        """One envelope stream over the landing folders of the four facts."""
        streams = []
        for fact, path in landing.items():
            schema = SUMMARY_FACTS[fact][0]
            reader = self.spark.readStream.schema(schema)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            streams.append(to_envelope(fact, reader.parquet(path)))
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s)
        return out

    def start(self, stream: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Start the refresh: over everything available now (default), or every ``processing_time``."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return _triggered(writer, processing_time).start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # One pass over the batch stores the rows of all facts.
        batch.select("*", stored_month(F.col("day"), self.cal)).write.mode("overwrite").partitionBy("fact", "stored_month").parquet(
            f"{self.store}/rows/batch_id={batch_id}"
        )
        # The store's files are listed once for all facts.
        stored = self.spark.read.schema(self.schema).parquet(f"{self.store}/rows")
        # The facts do not depend on each other, and the short steps of one leave room for the others.
        with ThreadPoolExecutor(len(self.FIGURES)) as facts:
            list(facts.map(inheritable_thread_target(self.spark)(lambda fact: self._refresh(fact, stored, batch_id)), self.FIGURES))
        self.summary().write.mode("overwrite").parquet(f"{self.store}/summary/batch_id={batch_id}")

    def _refresh(self, fact: str, stored: DataFrame, batch_id: int) -> None:
        months, rows = self.rows[fact].refreshed(from_envelope(fact, stored, "stored_month", "batch_id"), batch_id)
        figures = self.FIGURES[fact](rows, self.cal)
        refreshed = _month_table(self.spark, months).join(figures, "month", "left").withColumn("batch_id", F.lit(batch_id))
        refreshed.write.mode("overwrite").parquet(f"{self.store}/figures/{fact}/batch_id={batch_id}")

    def _figures(self, fact: str) -> DataFrame:
        empty = figures_schema(self.spark, self.FIGURES[fact], fact, self.cal)
        return latest_by_month(_read_or_empty(self.spark, f"{self.store}/figures/{fact}", empty))

    def summary(self) -> DataFrame:
        """The executive summary over everything taken in so far."""
        return kpis.assemble_summary(
            self.cal.months(self.spark),
            *[self._figures(f) for f in self.FIGURES],
        )


def figures_schema(spark: SparkSession, figures_of, fact: str, cal: Calendar) -> T.StructType:
    """Schema of a fact's stored month figures (its figures plus ``batch_id``)."""
    schema, _, _ = SUMMARY_FACTS[fact]
    probe = figures_of(spark.createDataFrame([], schema), cal)
    return T.StructType([*probe.schema.fields, T.StructField("batch_id", T.LongType())])


class MonthlyActivesRefresh:
    """Monthly active patients and events from the portal event stream, dropping late rows.

    A row is too late when ``recorded_at`` is more than ``late_days`` after
    the end of its event day (UTC); such rows, and rows without a calendar
    date, never enter the store. Among stored rows each ``event_id`` counts
    once, as its latest row.
    """

    def __init__(self, spark: SparkSession, store: str, late_days: int = 30, cal: Calendar = REPORTING_CALENDAR):
        self.spark = spark
        self.store = store.rstrip("/")
        self.late_days = late_days
        self.cal = cal
        self.events = StoredEvents(spark, f"{self.store}/portal_events", PORTAL_EVENTS, "event_date", cal)

    def on_time(self, events: DataFrame) -> DataFrame:
        last_day = F.date_add(F.col("event_date"), self.late_days + 1)
        deadline = F.make_timestamp(
            F.year(last_day), F.month(last_day), F.dayofmonth(last_day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
        )
        return events.where(self.cal.contains(F.col("event_date")) & (F.col("recorded_at") <= deadline))

    def source(self, landing: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(PORTAL_EVENTS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing)

    def start(self, stream: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Start counting: over everything available now (default), or every ``processing_time``."""
        writer = (
            self.on_time(stream)
            .select("event_id", "patient_id", "event_date", "recorded_at", "event_type",
                    "session_duration_sec", "device_type")
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
        )
        return _triggered(writer, processing_time).start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.events.add(batch, batch_id)
        months, rows = self.events.refreshed(self.events.rows(), batch_id)
        counts = latest_events(rows, ["patient_id", "event_date"]).groupBy(month_of(F.col("event_date")).alias("month")).agg(
            F.count_distinct("patient_id").alias("active_users"), F.count("*").alias("portal_events")
        )
        refreshed = _month_table(self.spark, months).join(counts, "month", "left").withColumn("batch_id", F.lit(batch_id))
        refreshed.write.mode("overwrite").parquet(f"{self.store}/counts/batch_id={batch_id}")

    def result(self) -> DataFrame:
        """Final counts per month with a counted event."""
        schema = "month date, active_users bigint, portal_events bigint, batch_id bigint"
        counts = latest_by_month(_read_or_empty(self.spark, f"{self.store}/counts", T._parse_datatype_string(schema)))
        return counts.where(F.col("portal_events") > 0).select(
            year_month(F.col("month")).alias("year_month"),
            F.col("active_users").cast("long"),
            F.col("portal_events").cast("long"),
        ).orderBy("year_month")
