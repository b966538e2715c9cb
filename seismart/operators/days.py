"""Day bookkeeping: which days a layer holds, which still need loading.

A day is the unit of loading. A layer holds a day when it has any row on it
(one stray row is enough), and a loaded day is never loaded again. These
operators only move day lists around, so every result is at most one row per
calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.functions.timestamps import utc_date
from seismart.sources.feed import HTTP_OK, landed_file_summary


def with_event_date(staging: DataFrame) -> DataFrame:
    """Add event_date, the UTC date of ``time``, unless the table already carries it."""
    if "event_date" in staging.columns:
        return staging
    return staging.withColumn("event_date", utc_date(F.col("time")))


def staged_day_counts(staging: DataFrame) -> DataFrame:
    """day, rows: staging rows per UTC day."""
    return (
        with_event_date(staging)
        .groupBy(F.col("event_date").alias("day"))
        .agg(F.count("*").alias("rows"))
    )


def held_days(table: DataFrame, day_col: str = "event_date") -> DataFrame:
    """day: the distinct days a table has rows on."""
    return table.select(F.col(day_col).alias("day")).distinct()


def day_exists(table: DataFrame, day, day_col: str = "event_date") -> bool:
    """Whether a table has any row on ``day``; stops at the first row found."""
    return not table.where(F.col(day_col) == F.lit(day).cast("date")).isEmpty()


def requested_days(requests: DataFrame) -> DataFrame:
    """day: the distinct requested feed days."""
    return requests.select(F.col("feed_date").alias("day")).distinct()


def fully_landed_days(requests: DataFrame) -> DataFrame:
    """day: feed days on which every object has at least one successful fetch."""
    per_object = requests.groupBy("feed_date", "object_key").agg(
        F.max((F.col("http_status") == HTTP_OK).cast("int")).alias("ok")
    )
    return (
        per_object.groupBy(F.col("feed_date").alias("day"))
        .agg(F.min("ok").alias("all_ok"))
        .where(F.col("all_ok") == 1)
        .select("day")
    )


def skip_loaded_days(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """feed_date, staged_rows for requested days that staging already holds."""
    return (
        requested_days(requests)
        .join(staged_day_counts(staging), "day")
        .select(F.col("day").alias("feed_date"), F.col("rows").cast("long").alias("staged_rows"))
    )


def day_presence(requests: DataFrame, lines: DataFrame, staging: DataFrame) -> DataFrame:
    """table_name, day: landing days with a data line, and staging days with a row."""
    landing = (
        landed_file_summary(requests, lines)
        .where(F.col("data_lines") > 0)
        .select(F.lit("landing").alias("table_name"), F.col("feed_date").alias("day"))
        .distinct()
    )
    staged = held_days(with_event_date(staging)).select(F.lit("staging").alias("table_name"), "day")
    return landing.unionByName(staged)


def staging_gaps(staging: DataFrame) -> DataFrame:
    """day: dates inside the staged span with no staging row."""
    days = held_days(with_event_date(staging))
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(days, "day", "left_anti")


def pending_days(
    requests: DataFrame,
    staging_days: DataFrame,
    core_days: DataFrame,
    mart_days: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """layer, day: per layer, the days in [start, end] that need loading and are ready upstream.

    staging: fully landed feed days that staging does not hold. core: staged
    days without core rows. marts: core days without an all_count row.
    Start and end default to the earliest and latest requested feed day.
    """
    if start is None or end is None:
        lo, hi = requests.agg(F.min("feed_date"), F.max("feed_date")).first()
        start = lo if start is None else start
        end = hi if end is None else end
    if start is None:
        empty = staging_days.limit(0)
        return empty.select(F.lit("staging").alias("layer"), "day")

    def within(days: DataFrame) -> DataFrame:
        return days.where(
            (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") <= F.lit(end).cast("date"))
        )

    staging_todo = within(
        fully_landed_days(requests).join(requested_days(requests), "day").join(staging_days, "day", "left_anti")
    )
    core_todo = within(staging_days.join(core_days, "day", "left_anti"))
    marts_todo = within(core_days.join(mart_days, "day", "left_anti"))
    return (
        staging_todo.select(F.lit("staging").alias("layer"), "day")
        .unionByName(core_todo.select(F.lit("core").alias("layer"), "day"))
        .unionByName(marts_todo.select(F.lit("marts").alias("layer"), "day"))
    )
