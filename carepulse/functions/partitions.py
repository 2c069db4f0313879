"""Partitions whose tasks need little memory, whatever the data compresses to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in ``spark.sql.shuffle.partitions`` partitions.

    Adaptive execution merges the partitions of other shuffles by their
    compressed size. Narrow rows of ids and dates compress so well that a few
    tasks would then hold them all, and their memory would grow with the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
