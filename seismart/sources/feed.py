"""The landing zone of the event feed, read from its fetch log and raw lines.

``feed_requests`` logs every HTTP fetch of a feed object (one day of one
shard); ``feed_lines`` holds the CSV text of every successful fetch, line by
line. The landed file of an object is its latest successful fetch: a rerun
replaces an earlier file, a failed fetch replaces nothing.

Lines are split and bound to columns by their file's header name, never by
position, so files with reordered, missing or extra columns and a leading
index column all parse to the same 22 staging columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.csv_fields import null_if_token, split_line
from seismart.functions.numbers import decimal_or_null
from seismart.functions.timestamps import parse_iso_timestamp
from seismart.session import broadcast_if_at_most
from seismart.schemas import (
    FEED_COLUMNS,
    NUMERIC_COLUMNS,
    STAGING_COLUMNS,
    TIMESTAMP_COLUMNS,
    staging_name,
)

HTTP_OK = 200
# Largest number of files whose header positions are broadcast to every task.
MAX_BROADCAST_FILES = 500_000


def landed_fetches(requests: DataFrame) -> DataFrame:
    """One row per object_key with a successful fetch: the fetch that landed.

    The latest successful ``requested_at`` wins, ties going to the larger
    fetch_id. A max over a struct is a partial aggregate, so only one row per
    object and map task crosses the shuffle.
    """
    best = F.max(F.struct("requested_at", "fetch_id", "feed_date")).alias("landed")
    return (
        requests.where(F.col("http_status") == HTTP_OK)
        .groupBy("object_key")
        .agg(best)
        .select(
            "object_key",
            F.col("landed.feed_date").alias("feed_date"),
            F.col("landed.fetch_id").alias("fetch_id"),
            F.col("landed.requested_at").alias("requested_at"),
        )
    )


def _position_column(feed_col: str) -> str:
    return f"_pos_{staging_name(feed_col)}"


def successful_fetches(requests: DataFrame) -> DataFrame:
    """object_key, feed_date, fetch_id, requested_at of every fetch that returned a file."""
    return requests.where(F.col("http_status") == HTTP_OK).select(
        "object_key", "feed_date", "fetch_id", "requested_at"
    )


def fetch_headers(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per fetch in ``fetches``: its header, where each feed column sits, and what is missing.

    Columns: object_key, feed_date, fetch_id, requested_at, header (array of
    names), missing_columns (required names absent, sorted), header_complete,
    and one 1-based ``_pos_<staging name>`` per feed column (0 when absent).
    """
    header_lines = lines.where(F.col("line_no") == 0).select("fetch_id", "line")
    required = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    missing = F.array_sort(F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)))
    return (
        fetches.select("object_key", "feed_date", "fetch_id", "requested_at")
        .join(header_lines, "fetch_id")
        .withColumn("header", split_line(F.col("line")))
        .withColumn("missing_columns", missing)
        .withColumn("header_complete", F.size("missing_columns") == 0)
        .select(
            "object_key", "feed_date", "fetch_id", "requested_at", "header",
            "missing_columns", "header_complete",
            *[
                F.array_position(F.col("header"), c).cast("int").alias(_position_column(c))
                for c in FEED_COLUMNS
            ],
        )
    )


def landed_headers(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``fetch_headers`` of the landed file of every object."""
    return fetch_headers(landed_fetches(requests), lines)


def _field(pos_col: str) -> Column:
    pos = F.col(pos_col)
    return null_if_token(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)))


def parse_fetches(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of the given fetches as the 22 staging columns, as text.

    Columns: fetch_id, line_no, object_key, feed_date, requested_at,
    header_complete (of the line's file), then the staging columns in table order. Empty fields and missing-value tokens are
    NULL, a column absent from the header is NULL, and all other text is
    verbatim. Repeated lines all stay.
    """
    n_files = fetches.count()
    headers = broadcast_if_at_most(
        fetch_headers(fetches, lines).drop("header", "missing_columns"), n_files, MAX_BROADCAST_FILES
    )
    data = lines.where(F.col("line_no") >= 1).select("fetch_id", "line_no", "line")
    # Exploded, so that each line is split once: as a plain column, Spark would put the split into a later filter wherever the filter names a field.
    bound = data.join(headers, "fetch_id").withColumn("_fields", F.explode(F.array(split_line(F.col("line")))))
    return bound.select(
        "fetch_id",
        "line_no",
        "object_key",
        "feed_date",
        "requested_at",
        "header_complete",
        *[_field(_position_column(c)).alias(staging_name(c)) for c in _feed_in_staging_order()],
    )


def parse_feed_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``parse_fetches`` over the landed file of every object."""
    return parse_fetches(landed_fetches(requests), lines)


def _feed_in_staging_order():
    by_staging = {staging_name(c): c for c in FEED_COLUMNS}
    return [by_staging[c] for c in STAGING_COLUMNS]


def typed_columns(parsed: DataFrame) -> list[Column]:
    """The 22 staging columns of parsed text, typed as staging stores them.

    Times become UTC timestamps without zone (NULL when invalid), numbers
    doubles parsed from decimal text (NULL when not a number), the rest text.
    """
    out = []
    for c in STAGING_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            out.append(parse_iso_timestamp(F.col(c)).alias(c))
        elif c in NUMERIC_COLUMNS:
            out.append(decimal_or_null(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def typed_feed_rows(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed data lines with typed staging columns, plus fetch_id, line_no, object_key, feed_date."""
    parsed = parse_feed_lines(requests, lines)
    return parsed.select("fetch_id", "line_no", "object_key", "feed_date", *typed_columns(parsed))


def feed_window_scan(requests: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Typed feed events with ``start <= time <= end`` (both ends inclusive, as the feed's).

    Lines with a NULL or invalid time are left out; nothing is deduplicated.
    """
    rows = typed_feed_rows(requests, lines)
    window = (F.col("time") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("time") <= F.lit(end).cast("timestamp_ntz")
    )
    return rows.where(window).select("fetch_id", "line_no", *STAGING_COLUMNS)


def landed_file_summary(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed object: which fetch landed, how many data lines it has, header check."""
    data_lines = (
        lines.where(F.col("line_no") >= 1).groupBy("fetch_id").agg(F.count("*").alias("data_lines"))
    )
    headers = landed_headers(requests, lines)
    return (
        headers.join(data_lines, "fetch_id", "left")
        .select(
            "object_key",
            "feed_date",
            "fetch_id",
            "requested_at",
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            "header_complete",
        )
    )
