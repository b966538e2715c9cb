"""Following the feed window by window: each request window's files are landed once.

The fetch log arrives as a stream, from a table or from the feed itself (see
``seismart.sources.feed_fetch``). Each micro-batch adds its requests to a log
under its batch number and lands the files it brought in. After a stop Spark
repeats the batch that was not finished; it then replaces its own part of the
log and its own files, so no window is lost or landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.session import materialize
from seismart.sources.feed import landed_fetches
from seismart.sources.feed_fetch import FeedDataSource, split_fetches
from seismart.sources.landing import land_files, read_landed

LOG_COLUMNS = ["fetch_id", "object_key", "feed_date", "starttime", "endtime", "requested_at", "http_status"]


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """Every request that has arrived so far."""
    return spark.read.parquet(f"{root}/fetch_log").select(*LOG_COLUMNS)


def land_batch(requests: DataFrame, lines: DataFrame, root: str, batch_id: int) -> None:
    """Add a batch of requests to the log and land the files that it made the latest of their objects.

    An object's landed file is that of its latest successful fetch in the whole
    log, so it does not matter in which order requests arrive.
    """
    requests = materialize(requests.select(*LOG_COLUMNS))
    entry = requests.withColumn("batch_id", F.lit(batch_id))
    entry.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/fetch_log")
    latest = landed_fetches(fetch_log(requests.sparkSession, root)).select("fetch_id")
    land_files(requests.join(latest, "fetch_id", "left_semi"), lines, f"{root}/landing")


def follow_requests(requests: DataFrame, lines: DataFrame, root: str) -> None:
    """Take in a stream of requests until all that is there has been read; ``lines`` holds what their fetches returned."""
    query = (
        requests.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda batch, batch_id: land_batch(batch, lines, root, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def follow_feed(spark: SparkSession, root: str, url: str, start: str, end: str | None = None, **options: str) -> None:
    """Request every window from ``start`` to ``end`` (by default yesterday) that has not landed yet, and land its files.

    ``url`` and ``options`` are those of the feed source. A failed request stops
    the run; the next run goes on with its window.
    """
    spark.dataSource.register(FeedDataSource)
    chosen = {"url": url, "start": start, **options} | ({} if end is None else {"end": end})
    stream = spark.readStream.format("quakefeed").options(**chosen).load()

    def land(batch: DataFrame, batch_id: int) -> None:
        requests, lines = split_fetches(materialize(batch))
        land_batch(requests, lines, root, batch_id)

    stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(land).trigger(availableNow=True).start().awaitTermination()


def window_report(spark: SparkSession, root: str) -> DataFrame:
    """starttime, endtime, landed_files, data_lines, missing_files for every window requested so far.

    Lines are counted in the landed files themselves. A file belongs to the
    window that its landed fetch asked for; an object is missing from each
    window it was requested for if no fetch of it ever succeeded.
    """
    log = materialize(fetch_log(spark, root))
    window = ["starttime", "endtime"]
    landed = landed_fetches(log).select("fetch_id", "object_key")
    sizes = read_landed(spark, f"{root}/landing").groupBy("object_key").agg((F.count("*") - 1).alias("data_lines"))
    files = (
        landed.join(log.select("fetch_id", *window), "fetch_id").join(sizes, "object_key", "left")
        .groupBy(*window).agg(F.count("*").alias("landed_files"), F.sum("data_lines").alias("data_lines"))
    )
    asked = log.select(*window, "object_key").distinct().join(landed.select("object_key", F.lit(1).alias("found")), "object_key", "left")
    windows = asked.groupBy(*window).agg(F.count(F.when(F.col("found").isNull(), 1)).alias("missing_files"))
    none = F.lit(0).cast("long")
    return windows.join(files, window, "left").select(
        *window, F.coalesce("landed_files", none).alias("landed_files"), F.coalesce("data_lines", none).alias("data_lines"), "missing_files"
    )
