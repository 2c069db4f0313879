"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import WorkTables


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    ``links`` has integer columns ``a`` and ``b``; direction, order, repeats and
    links to oneself do not matter. Each round links every larger neighbour of
    an id, and then the id with its smaller neighbours, to the smallest among
    them, until nothing changes. That takes few rounds also for long chains,
    and a round moves each link at most twice, so a hub with very many
    neighbours costs no more than they do. Rounds are written to the shared
    checkpoint folder.
    """
    work = WorkTables(links.sparkSession, "components")

    def starred(edges: DataFrame) -> DataFrame:
        """Link both ends of each edge (u > v) to the smallest neighbour of u."""
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        return edges.join(least, "u")

    edges = work.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "round0"
    )
    state, number = None, 0
    while True:
        # Large star: every id links its larger neighbours to its smallest neighbour or itself.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = starred(both).where("v > u").select(F.col("v").alias("u"), F.least("m", F.col("u")).alias("v")).distinct()
        # Small star: every id links itself and its smaller neighbours to the smallest of them.
        small = starred(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        number += 1
        edges = work.save(small, f"round{number}")
        work.drop(f"round{number - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        state = now
