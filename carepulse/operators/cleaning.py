"""Fact-table hygiene shared by every report.

Portal events can be re-sent: an exact copy, or a correction that reuses the
``event_id`` with a later ``recorded_at``. Every report counts an event once,
as its latest row. Encounters can be loaded twice as identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import cut_lineage


# Order that picks an event's surviving row: latest arrival first, of tied rows
# the one with fewest NULLs, then the row's values, so that exact ties resolve
# the same way in every report.
EVENT_TIE_BREAK = ["patient_id", "event_date", "event_type", "session_duration_sec", "device_type"]


# Column metadata of an ``event_id`` that no two rows share.
_LATEST_ONLY = "latest_rows_only"


def mark_latest(events: DataFrame) -> DataFrame:
    """State that ``events`` holds each event once, so that :func:`latest_events` returns it without a shuffle."""
    return events.withMetadata("event_id", {_LATEST_ONLY: True})


def latest_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the row with the latest ``recorded_at``.

    The plan is a hash exchange on ``event_id`` with a per-key top-1: Spark
    inserts a partial group limit before the exchange, so every input split
    keeps at most one row per event before the shuffle. However many copies
    of one event are re-sent, the task that owns it receives at most one row
    per input split. Ties on
    ``recorded_at`` are broken by the row's values (``EVENT_TIE_BREAK``), so
    every report and every rerun keeps the same row. ``columns`` selects what
    is returned. Events marked by :func:`mark_latest` are returned as they are.
    """
    cols = list(columns) if columns is not None else list(events.columns)
    keep = list(dict.fromkeys(["event_id", *cols, "recorded_at"]))
    if events.schema["event_id"].metadata.get(_LATEST_ONLY):
        return events.select(*keep)
    # The shuffled columns are the same for every caller, so several reports
    # in one plan share one exchange.
    carried = list(dict.fromkeys(["event_id", "recorded_at", *EVENT_TIE_BREAK, *keep]))
    nulls = sum((F.col(c).isNull().cast("int") for c in EVENT_TIE_BREAK), F.lit(0))
    order = [F.col("recorded_at").desc_nulls_last(), nulls, *[F.col(c).asc_nulls_last() for c in EVENT_TIE_BREAK]]
    w = Window.partitionBy("event_id").orderBy(*order)
    return (
        events.select(*carried)
        .withColumn("_latest", F.row_number().over(w))
        .where(F.col("_latest") == 1)
        .select(*keep)
    )


def distinct_encounters(encounters: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``encounter_id``.

    Rows that share an ``encounter_id`` are identical copies, so a distinct
    over the id and the wanted columns removes them; it plans as a hash
    aggregate with map-side combining.
    """
    cols = list(columns) if columns is not None else list(encounters.columns)
    keep = list(dict.fromkeys(["encounter_id", *cols]))
    return encounters.select(*keep).distinct()


# Quarantine reasons in the order they are tested; a row gets the first that applies.
QUARANTINE_REASONS = ["repeat", "no_patient", "unknown_patient", "no_date", "outside_calendar"]


def unknown_patient_ids(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct non-NULL event patient ids that no patients row carries."""
    ids = events.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return ids.join(patients.select("patient_id"), "patient_id", "left_anti")


def flag_events(events: DataFrame, patients: DataFrame, cal, broadcast_limit: int = 1_000_000,
                copies_per_task: int = 100_000) -> DataFrame:
    """Every portal event row with ``reason``: NULL when accepted, else the first failing check.

    'repeat' marks each row of an event_id other than its surviving row (the
    one :func:`latest_events` keeps); the survivor alone is checked for the
    other reasons. Repeats are counted per distinct content: its rows, less one
    where the content survives. That count is an aggregate over whole contents,
    so the re-sends of one event, equal or not, spread over all tasks; equal
    copies are regenerated from the counts in chunks of ``copies_per_task`` rows.
    Unknown patients are found on distinct ids; that exception list is
    broadcast once its size is checked, so event rows (with their heavily
    skewed patient ids) never shuffle on patient_id. Beyond ``broadcast_limit``
    ids it is a shuffled join that adaptive execution splits when skewed.
    """
    cols = list(events.columns)
    survivors = latest_events(events).select(*cols)
    repeats = (
        events.withColumn("_rows", F.lit(1))
        .unionByName(survivors.withColumn("_rows", F.lit(-1)))
        .groupBy(*cols).agg(F.sum("_rows").alias("_repeats"))
        .where(F.col("_repeats") > 0)
    )
    unknown = cut_lineage(unknown_patient_ids(events, patients).withColumn("_unknown", F.lit(True)))
    if unknown.count() <= broadcast_limit:
        unknown = F.broadcast(unknown)
    checked = survivors.join(unknown, "patient_id", "left").withColumn(
        "reason",
        F.when(F.col("patient_id").isNull(), F.lit("no_patient"))
        .when(F.col("_unknown"), F.lit("unknown_patient"))
        .when(F.col("event_date").isNull(), F.lit("no_date"))
        .when(~cal.contains(F.col("event_date")), F.lit("outside_calendar")),
    ).select(*cols, "reason")
    chunk = F.lit(int(copies_per_task))
    chunks = repeats.select(
        *cols, "_repeats",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("_repeats") / chunk).cast("int") - 1)).alias("_chunk"),
    ).withColumn("_n", F.least(chunk, F.col("_repeats") - F.col("_chunk") * chunk).cast("int"))
    spread = chunks.repartition(*cols, "_chunk") if copies_per_task > 0 else chunks
    copies = spread.select(*cols, F.explode(F.array_repeat(F.lit(True), F.col("_n"))).alias("_copy")).select(
        *cols, F.lit("repeat").alias("reason")
    )
    return checked.unionByName(copies)


def quarantined(flagged: DataFrame) -> DataFrame:
    """The rows of :func:`flag_events` that carry a reason, in the published shape."""
    return flagged.where(F.col("reason").isNotNull()).select(
        "event_id", "patient_id", "event_date", "recorded_at", "reason"
    )


def accepted(flagged: DataFrame) -> DataFrame:
    """The rows of :func:`flag_events` without a reason, unchanged."""
    return flagged.where(F.col("reason").isNull()).drop("reason")
