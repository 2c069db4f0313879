"""Typed access to the warehouse tables stored as Parquet.

Each table lives at ``<root>/<name>.parquet`` (a file or a directory of part
files). Reading with the declared schema keeps types stable and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.cleaning import latest_events, mark_latest
from carepulse.sources.schemas import ALL_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema, columns in declared order.

    A fact stored partitioned by its date column reads the same way; its
    date predicates then prune whole partitions.
    """
    schema = ALL_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


class Warehouse:
    """Lazy handle on the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @cached_property
    def providers(self) -> DataFrame:
        return self.table("providers")

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @cached_property
    def department_grants(self) -> DataFrame:
        return self.table("department_grants")

    @cached_property
    def portal_events(self) -> DataFrame:
        return self.table("portal_events")

    @cached_property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @cached_property
    def surveys(self) -> DataFrame:
        return self.table("surveys")

    @cached_property
    def campaign_responses(self) -> DataFrame:
        return self.table("campaign_responses")


def warehouse(spark: SparkSession, root: str | Warehouse) -> Warehouse:
    """A :class:`Warehouse` for ``root``, which may already be one."""
    return root if isinstance(root, Warehouse) else Warehouse(spark, root)


class PreparedWarehouse(Warehouse):
    """A warehouse whose portal events are reduced to the latest row of each event once, and stored.

    The stored table is marked as holding each event once, so reports read it
    as it is: they shuffle no events to find the latest rows, and their date
    filters reach the scan. It is written under ``folder``, which must be
    shared by the cluster. Encounter copies are left to the reports, whose
    aggregates drop them before any shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        super().__init__(spark, root)
        self.folder = folder.rstrip("/")

    @cached_property
    def portal_events(self) -> DataFrame:
        latest_events(self.table("portal_events")).write.mode("overwrite").parquet(f"{self.folder}/portal_events.parquet")
        return mark_latest(read_table(self.spark, self.folder, "portal_events"))
