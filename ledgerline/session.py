"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE re-plans joins from runtime sizes (a join side that turns out
# small is broadcast, a large one stays a shuffle join) and splits skewed partitions, which matters
# because one company may hold a large share of all billing lines.
#
# On a large cluster also size ``spark.sql.shuffle.partitions`` so that the largest shuffle (the
# billing lines' copy removal) gets partitions of a few hundred MB: AQE then merges small ones
# (to the advisory size below) and splits skewed ones, but it never raises the initial count.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write intermediate or landing tables put them here, never on a machine-local disk.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass an explicit output path")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of the job ``name``."""
    return f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used where several outputs share one expensive input: each output then scans the staged table
    (columnar, with pushdown) instead of recomputing it, and the lineage stops at the table, so a
    lost executor costs a re-read rather than a recomputation.  With ``free_shuffles``, what was shuffled
    on the way leaves the executors' disks once the table is written, not when the session happens to clean up.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)
