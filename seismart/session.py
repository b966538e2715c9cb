"""Session settings the pipeline relies on, and its shared scratch location.

Times in the feed are UTC and are stored without a zone, so every entry point
pins the session time zone to UTC. Adaptive execution is switched on so that
joins pick broadcast or sort-merge from runtime sizes and skewed partitions
are split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Lists of so many values reach a Parquet scan, which then skips what holds none of them.
LISTED_VALUES = 1_000

#: Scans of fewer tasks are small enough to be dealt out again.
SMALL_SCAN_TASKS = 8

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(LISTED_VALUES),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of this library expects."""
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder.

    ``spark.checkpoint.dir`` when the session names one. A local session may go
    without and then uses a folder under ``spark.sql.warehouse.dir``; on a
    cluster that folder could be local to each machine, so there it is an error.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not shared:
        shared = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seismart-scratch"
    return shared.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared scratch folder."""
    return f"{shared_dir(spark)}/seismart-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared scratch folder and read it back.

    Used where a result is read more than once and must stay identical between
    reads (generated keys, iterative rounds), and so that a lost executor
    re-reads it instead of recomputing it. Unlike an eager checkpoint of an
    uncached frame, the write computes ``df`` a single time, and the planner
    sees the written size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a small scan as many tasks as the session has cores.

    A table stored as one large file with one row group is read by a single
    task, which leaves CPU-heavy per-row work (line parsing, distance pairs)
    on one core. Such a scan is redistributed round-robin. Only scans of a few
    tasks are, whatever the number of cores: they read at most about 1 GB, so
    no large table is shuffled for it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN_TASKS):
        return df.repartition(min(cores, 4 * SMALL_SCAN_TASKS))
    return df


def broadcast_or_stored(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """``df`` as one side of a join: broadcast when its known row count ``rows`` is within ``limit``, else written out.

    Spark splits hot keys only in joins whose two sides come straight from a
    shuffle. An aggregate shuffles before it groups, so it has to be stored first.
    """
    return broadcast_if_at_most(df, rows, limit) if rows <= limit else materialize(df)


def broadcast_if_at_most(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count ``rows`` is within ``limit``."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if rows <= limit else df
