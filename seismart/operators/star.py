"""The core star schema: per-event dimensions with date-prefixed keys, and the fact table.

Each staged event yields one row in each dimension (dimensions are not
deduplicated) and one fact row. Its key is

    k = (days since 1970-01-01 of event_date) * 1,000,000,000 + n

where n is the event's 1-based position within its day, ordered by time and
then id. The key needs no stored counter, is the same on every rerun and does
not depend on which days load together, so the fact table's three keys are
all k and the fact needs no join to find them.

Positions are computed without a window per day: a day can hold a large share
of all events (a swarm), and a window would sort that day in one task.
Instead rows are range-partitioned on (event_date, time, id), so a hot day
spreads over many tasks, each task numbers its rows in order, and a small
table of per-task, per-day row counts turns local numbers into positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismart.functions.timestamps import day_key, microsecond, weekday_name
from seismart.operators.days import with_event_date
from seismart.session import materialize

DAY_MULTIPLIER = 1_000_000_000
#: Staging columns that reach the star schema; the others are not sorted and stored with the keys.
STAR_COLUMNS = (
    "id", "time", "latitude", "longitude", "depth", "mag", "mag_type", "nst", "gap", "dmin", "rms", "place", "mag_error", "status", "mag_source",
)


def ordinal_within(df: DataFrame, group_col: str, order_cols: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``, the 1-based position of each row within its group in ``order_cols`` order.

    Exact, deterministic, and balanced even when one group holds most rows.
    The result is materialized, so the positions are fixed once computed.
    """
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [group_col, *order_cols]
    numbered = materialize(
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # One row per (task, group) run: at most partitions + groups rows.
    runs = numbered.groupBy(group_col, "_part").agg(
        F.count("*").alias("_run_rows"), F.min("_row").alias("_run_first")
    )
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_run_rows").over(before), F.lit(0)))
    return (
        numbered.join(F.broadcast(offsets.select(group_col, "_part", "_offset", "_run_first")), [group_col, "_part"])
        .withColumn(out_col, F.col("_offset") + (F.col("_row") - F.col("_run_first")) + 1)
        .drop("_part", "_row", "_offset", "_run_first")
    )


def keyed_events(staging: DataFrame, columns: tuple[str, ...] = STAR_COLUMNS) -> DataFrame:
    """The staging rows plus event_date and k, the event's surrogate key. Materialized.

    Of the rows' columns only id, time and those in ``columns`` are kept.
    """
    rows = with_event_date(staging)
    rows = rows.select(*[c for c in rows.columns if c in ("id", "time", "event_date", *columns)])
    positioned = ordinal_within(rows, "event_date", ["time", "id"], "_n")
    key = F.unix_date("event_date").cast("long") * F.lit(DAY_MULTIPLIER) + F.col("_n")
    return positioned.withColumn("k", key).drop("_n")


def surrogate_keys(staging: DataFrame) -> DataFrame:
    """id, event_date, k."""
    return keyed_events(staging, ()).select("id", "event_date", "k")


def dim_time(keyed: DataFrame) -> DataFrame:
    """One time row per event: calendar parts of its UTC time and the weekday name."""
    t = F.col("time")
    return keyed.select(
        F.col("k").alias("id"),
        t.alias("time"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
        microsecond(t).alias("microsecond"),
        weekday_name(t).alias("day_of_week"),
        "event_date",
    )


def dim_location(keyed: DataFrame, located: DataFrame) -> DataFrame:
    """One location row per event; ``located`` carries region and country per event key k."""
    return keyed.select("k", "latitude", "longitude", "place", "event_date").join(located.select("k", "region", "country"), "k", "left").select(
        F.col("k").alias("id"),
        "latitude",
        "longitude",
        "place",
        F.coalesce("region", F.lit("unknown")).alias("region"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
        "event_date",
    )


def dim_magnitude(keyed: DataFrame) -> DataFrame:
    """One magnitude row per event, text verbatim."""
    return keyed.select(F.col("k").alias("id"), "mag", "mag_type", "mag_error", "mag_source", "event_date")


def fact_earthquakes(keyed: DataFrame) -> DataFrame:
    """One fact row per event; its three dimension keys are all the event's key."""
    return keyed.select(
        "id", "depth", "nst", "gap", "dmin", "rms", "status",
        F.col("k").alias("time_id"),
        F.col("k").alias("location_id"),
        F.col("k").alias("magnitude_id"),
        "event_date",
    )


def located_events(fact: DataFrame, dim_location_rows: DataFrame, dim_time_rows: DataFrame) -> DataFrame:
    """id, date, region, country: each fact dated and placed through the star join."""
    loc = dim_location_rows.select(
        F.col("id").alias("location_id"), F.col("event_date").alias("_ld"), "region", "country"
    )
    t = dim_time_rows.select(F.col("id").alias("time_id"), F.col("event_date").alias("_td"), "time")
    return (
        fact.join(loc, (fact.location_id == loc.location_id) & (fact.event_date == loc._ld))
        .join(t, (fact.time_id == t.time_id) & (fact.event_date == t._td))
        .select(fact.id, day_key(F.col("time")).alias("date"), "region", "country")
    )
