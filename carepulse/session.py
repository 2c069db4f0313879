"""Spark session defaults for carepulse jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every carepulse job relies on: UTC date arithmetic, adaptive
# execution (runtime coalescing, skew-join splitting and size-checked
# broadcast conversion) and Arrow for the few pandas-based steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "carepulse",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the carepulse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs that cut lineage or keep progress write below this folder, which must
    be visible to every executor. It is read from ``spark.checkpoint.dir`` (or
    a directory already set on the SparkContext). Only a single-machine
    ``local`` session without one gets a fresh private folder, because there
    the local disk is the shared disk; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running this job"
            )
        root = tempfile.mkdtemp(prefix="carepulse-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Tables that one run of a job writes on its way, in a new folder of the shared checkpoint root.

    Later steps read a table instead of recomputing it, also after executors
    are lost. :meth:`drop` deletes tables that nothing reads any more; it takes
    only names that this object has saved.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self._folder = run_folder(spark, job)
        self._saved: dict[str, None] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        self._saved[name] = None
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            del self._saved[name]
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def finish(self, df: DataFrame) -> DataFrame:
        """Save the job's result and drop all other tables."""
        earlier = list(self._saved)
        result = self.save(df, "result")
        self.drop(*earlier)
        return result


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used before iterative or multiply-read steps (model fitting, published
    tables), so a lost executor re-reads the checkpoint instead of recomputing
    the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
