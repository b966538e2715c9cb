"""Fetching the event feed over HTTP as a Spark data source.

Each requested day is one GET of a URL built from a template with ``{start}``
and ``{end}`` (the day and the next day, ``YYYY-MM-DD``). Days are spread
over at most ``maxParallel`` input partitions, so no more requests than that
run at once, and each request has a timeout. Fetches run on executors; the
driver only lists the days.

The source returns one row per fetched line (``line_no`` 0 is the header),
and one row with a NULL line for a failed request, together with the fetch's
log fields, so a caller can append to both the fetch log and the line table.
Any URL scheme that ``urllib`` opens works, including ``file://``, which
lets tests and offline runs read prepared files.

As a stream, the source's offset is the next day to request, so a query with a
checkpoint goes on where it stopped. There a failed request is an error, and the
day is requested again by the next run.

A retried task fetches again and may receive different rows, so the result
should be landed once (``land_files``) and read from the landing zone after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from seismart.session import materialize
from seismart.sources.feed import HTTP_OK

# http_status logged for a request that got no HTTP response (refused, timed out, missing file).
NO_RESPONSE = 0

FETCH_SCHEMA = (
    "object_key string, feed_date date, starttime string, endtime string, "
    "requested_at timestamp_ntz, http_status int, line_no int, line string"
)


class _DaysPartition(InputPartition):
    def __init__(self, days: list[str]):
        super().__init__(days)
        self.days = days


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.start = dt.date.fromisoformat(options["start"])
        yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        self.end = dt.date.fromisoformat(options["end"]) if "end" in options else yesterday
        self.parallel = max(1, int(options.get("maxParallel", "8")))
        self.timeout = float(options.get("timeoutSeconds", "60"))
        self.key_template = options.get("objectKey", "earthquakes/{day}.csv")

    def partitions(self):
        return self.partitions_of(self.start, self.end)

    def partitions_of(self, first: dt.date, last: dt.date) -> list[InputPartition]:
        days = [(first + dt.timedelta(days=n)).isoformat() for n in range((last - first).days + 1)]
        groups = [days[i::self.parallel] for i in range(self.parallel)]
        return [_DaysPartition(g) for g in groups if g]

    def read(self, partition):
        import urllib.error
        import urllib.request

        for day in partition.days:
            start = dt.date.fromisoformat(day)
            end = (start + dt.timedelta(days=1)).isoformat()
            url = self.url.format(start=day, end=end)
            key = self.key_template.format(day=day)
            requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    text = resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                yield (key, start, day, end, requested, err.code, None, None)
                continue
            except (urllib.error.URLError, TimeoutError):
                yield (key, start, day, end, requested, NO_RESPONSE, None, None)
                continue
            for n, line in enumerate(text.splitlines()):
                yield (key, start, day, end, requested, status, n, line)


class FeedStreamReader(DataSourceStreamReader):
    """The feed as a stream of request windows."""

    def __init__(self, options: dict):
        self.feed = FeedReader(options)

    def initialOffset(self) -> dict:
        return {"next": self.feed.start.isoformat()}

    def latestOffset(self) -> dict:
        return {"next": max(self.feed.start, self.feed.end + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.feed.partitions_of(dt.date.fromisoformat(start["next"]), dt.date.fromisoformat(end["next"]) - dt.timedelta(days=1))

    def read(self, partition: InputPartition):
        for row in self.feed.read(partition):
            if row[5] != HTTP_OK:
                raise OSError(f"the request for {row[2]} failed with status {row[5]}")
            yield row


class FeedDataSource(DataSource):
    """``spark.read`` or ``readStream`` with ``format("quakefeed")`` and options url, start, end, maxParallel, timeoutSeconds."""

    @classmethod
    def name(cls):
        return "quakefeed"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def fetch_feed(spark: SparkSession, url: str, start, end, max_parallel: int = 8,
               timeout_seconds: float = 60.0) -> DataFrame:
    """Fetch every day from ``start`` to ``end`` once; returns the rows of ``FETCH_SCHEMA``.

    The fetched rows are written out before they are returned, so every later
    use reads the same fetch instead of requesting the feed again.
    """
    spark.dataSource.register(FeedDataSource)
    return materialize(
        spark.read.format("quakefeed")
        .option("url", url)
        .option("start", str(start))
        .option("end", str(end))
        .option("maxParallel", str(max_parallel))
        .option("timeoutSeconds", str(timeout_seconds))
        .load()
    )


def split_fetches(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fetch log and the line table of fetched rows, keyed by a fetch id.

    The fetch id hashes the object key and the request time, so the same
    fetch gets the same id in both tables.
    """
    with_id = fetched.withColumn("fetch_id", F.xxhash64("object_key", "requested_at"))
    requests = (
        with_id.groupBy("fetch_id", "object_key", "feed_date", "starttime", "endtime", "requested_at")
        .agg(F.max("http_status").alias("http_status"))
        .withColumn("attempt", F.lit(1))
        .select("fetch_id", "object_key", "feed_date", "starttime", "endtime", "requested_at",
                "attempt", "http_status")
    )
    lines = with_id.where(F.col("line").isNotNull()).select("fetch_id", "line_no", "line")
    return requests, lines
