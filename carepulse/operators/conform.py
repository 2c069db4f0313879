"""One spelling for each category: variants in case and surrounding space are found and rewritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The category columns of the warehouse tables.
CATEGORY_COLUMNS = {
    "patients": ["region", "gender", "insurance_type", "preferred_device"],
    "providers": ["region"],
    "campaigns": ["target_segment"],
    "portal_events": ["event_type", "device_type"],
    "encounters": ["encounter_type", "status"],
}
# Spellings to replace are sent to every task up to this number.
BROADCAST_SPELLINGS = 100_000


def trimmed(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks at both ends; NULL when nothing is left."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))


def category_spellings(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every stored value of ``columns`` with its rows and the spelling its category is to have.

    Values that are equal trimmed and in lower case form a category. Its
    spelling is the trimmed one with the most rows, of equals the first by code
    point. The table is read once for all its columns.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns])
    stored = (
        table.select(F.inline(pairs)).where("stored_value is not null")
        .groupBy("column_name", "stored_value").agg(F.count("*").alias("row_count"))
        .withColumn("spelling", trimmed(F.col("stored_value")))
    )
    of_spelling = Window.partitionBy("column_name", "category", "spelling")
    of_category = Window.partitionBy("column_name", "category")
    best = F.min(F.struct((-F.col("spelling_rows")).alias("rows"), F.col("spelling"))).over(of_category)
    return (
        stored.withColumn("category", F.lower("spelling"))
        .withColumn("spelling_rows", F.sum("row_count").over(of_spelling))
        .select("column_name", "stored_value", F.when(F.col("spelling").isNotNull(), best["spelling"]).alias("conformed_value"), "row_count")
    )


def conform_table(table: DataFrame, columns: Sequence[str], spellings: DataFrame) -> DataFrame:
    """``table`` with the conformed spelling in ``columns``; all rows and other values stay as they are."""
    changed = spellings.where("not conformed_value <=> stored_value")
    small = changed.count() <= BROADCAST_SPELLINGS
    out = table
    for i, c in enumerate(columns):
        new = changed.where(F.col("column_name") == c).select(F.col("stored_value").alias(f"_from_{i}"), F.struct("conformed_value").alias(f"_to_{i}"))
        out = out.join(F.broadcast(new) if small else new, F.col(c) == F.col(f"_from_{i}"), "left").withColumn(
            c, F.when(F.col(f"_to_{i}").isNull(), F.col(c)).otherwise(F.col(f"_to_{i}.conformed_value"))
        )
    return out.select(table.columns)


def all_spellings(spellings: Mapping[str, DataFrame]) -> DataFrame:
    """The spellings of several tables as one report."""
    out = None
    for name, found in spellings.items():
        part = found.select(F.lit(name).alias("table_name"), "column_name", "stored_value", "conformed_value", "row_count")
        out = part if out is None else out.unionByName(part)
    return out
