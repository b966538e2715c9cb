"""Staging to the core star schema, and the star schema to the daily marts.

Both jobs take every pending day at once. A day counts as done in a layer
when the table its guard reads holds it: ``dim_time`` for the core layer and
``all_count`` for the marts. Those tables are written last, so a job stopped
between writes leaves the day unmarked, and the rerun rewrites the day's
partitions of the other tables with the same rows and keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.operators import geo, marts, star
from seismart.plans.warehouse import CORE_TABLES, MART_TABLES, Warehouse
from seismart.session import materialize


def _days_list(df: DataFrame, col: str = "day") -> list:
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _only(days: Iterable | None, candidates: list) -> list:
    if days is None:
        return candidates
    wanted = set(days)
    return [d for d in candidates if d in wanted]


def core_todo_days(warehouse: Warehouse, days: Iterable | None = None) -> list:
    """Days with staging rows and no dim_time rows (optionally limited to ``days``)."""
    staged = warehouse.staging().select(F.col("event_date").alias("day")).distinct()
    built = warehouse.days("dim_time")
    return _only(days, _days_list(staged.join(built, "day", "left_anti")))


def locate(events: DataFrame, places: DataFrame) -> DataFrame:
    """id, place_id, dist2, region, country for each event, by its nearest place."""
    nearest = geo.nearest_place(events.select("id", "latitude", "longitude"), places)
    return geo.place_attributes(nearest, places)


def locate_keys(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """k, region, country for each event of ``keyed``: the keys are shorter than the ids and sort faster."""
    events = keyed.select(F.col("k").alias("id"), "latitude", "longitude")
    return locate(events, places).select(F.col("id").alias("k"), "region", "country")


def star_frames(staging_rows: DataFrame, places: DataFrame) -> dict[str, DataFrame]:
    """The four core tables for the given staging rows (whole days only)."""
    keyed = star.keyed_events(staging_rows)
    return {
        "dim_location": star.dim_location(keyed, locate_keys(keyed, places)),
        "dim_magnitude": star.dim_magnitude(keyed),
        "fact_earthquakes": star.fact_earthquakes(keyed),
        "dim_time": star.dim_time(keyed),
    }


def build_star(
    warehouse: Warehouse,
    places: DataFrame,
    days: Iterable | None = None,
    after_write: Callable[[str], None] | None = None,
) -> list:
    """Build the star schema for every staged day not yet in dim_time; returns the days built.

    ``after_write`` is called with each table name once its write is done.
    """
    geo.require_places(places)
    todo = core_todo_days(warehouse, days)
    if not todo:
        return []
    rows = warehouse.staging(todo)
    frames = star_frames(rows, places)
    for table in CORE_TABLES:
        warehouse.write_days(frames[table], table)
        if after_write is not None:
            after_write(table)
    return todo


def mart_todo_days(warehouse: Warehouse, days: Iterable | None = None) -> list:
    """Days with dim_time rows and no all_count row (optionally limited to ``days``)."""
    built = warehouse.days("dim_time")
    published = warehouse.days("all_count")
    return _only(days, _days_list(built.join(published, "day", "left_anti")))


def read_star(warehouse: Warehouse, days: list) -> DataFrame:
    """id, date, region, country for the facts of ``days``, through the star join."""
    def on_days(table: str) -> DataFrame:
        return warehouse.read(table).where(F.col("event_date").isin(days))

    return star.located_events(on_days("fact_earthquakes"), on_days("dim_location"), on_days("dim_time"))


def mart_frames(located: DataFrame) -> dict[str, DataFrame]:
    """The three mart tables, plus the per-region counts, from located events."""
    counts = materialize(marts.place_day_counts(located))
    regions = marts.region_daily_count(counts)
    with_day = F.to_date("date")
    return {
        "country_count": marts.country_daily_count(counts).withColumn("event_date", with_day),
        "region_count": marts.top_region_daily(regions).withColumn("event_date", with_day),
        "all_count": marts.daily_count(counts).withColumn("event_date", with_day),
    }


def publish_marts(
    warehouse: Warehouse,
    days: Iterable | None = None,
    after_write: Callable[[str], None] | None = None,
) -> list:
    """Publish the three marts for every built day not yet in all_count; returns the days published."""
    todo = mart_todo_days(warehouse, days)
    if not todo:
        return []
    frames = mart_frames(read_star(warehouse, todo))
    for table in MART_TABLES:
        warehouse.write_days(frames[table], table)
        if after_write is not None:
            after_write(table)
    return todo


def publish_history(warehouse: Warehouse, days: Iterable | None = None) -> list:
    """Bring the weekly and monthly marts up to date; returns the (period, date) pairs written.

    Takes the periods of ``days``, or else those with a day whose locations were
    published or replaced since the history last showed them, so a rerun writes
    nothing. Regions and countries come from dim_location, since the daily mart
    only keeps each day's busiest region; only the days of those periods are read.
    """
    shown, current = warehouse.history_days()
    changed = set(days) & set(current) if days is not None else {d for d in shown.keys() | current.keys() if shown.get(d) != current.get(d)}
    if not changed:
        return []
    spark = warehouse.spark
    period = F.explode(marts.periods_of(F.col("event_date"))).alias("p")
    stale = spark.createDataFrame([(d,) for d in sorted(changed)], "event_date date").select(period).select("p.*").distinct()
    held = spark.createDataFrame([(d,) for d in sorted(current)], "event_date date").select("event_date", period).select("event_date", "p.*")
    # One row per day, week and month of the calendar.
    taken = held.join(stale, ["period", "date"]).collect()
    periods = F.broadcast(spark.createDataFrame(taken, "period string, date string, event_date date"))
    counts = (
        warehouse.read("dim_location").where(F.col("event_date").isin(sorted({r.event_date for r in taken})))
        .groupBy("event_date", "region", "country").agg(F.count("*").alias("n"))
        .join(periods, "event_date").select("period", "date", "region", "country", "n")
    )
    written = sorted({(r.period, r.date) for r in taken})
    if written:
        warehouse.write_history(marts.period_marts(counts))
    warehouse.mark_history({day: current.get(day) for day in changed})
    return written


def read_marts(warehouse: Warehouse, days: list | None = None) -> DataFrame:
    """mart, date, country, region, earthquakes_count of the published marts."""
    def pick(table: str) -> DataFrame:
        df = warehouse.read(table)
        return df if days is None else df.where(F.col("event_date").isin(days))

    return marts.mart_rows(pick("all_count"), pick("country_count"), pick("region_count"))


def core_table_stats(warehouse: Warehouse) -> DataFrame:
    """table_name, event_date, row_count, key_sum of the four core tables."""
    out = None
    for table in CORE_TABLES:
        key = "time_id" if table == "fact_earthquakes" else "id"
        stats = warehouse.read(table).groupBy("event_date").agg(
            F.count("*").cast("long").alias("row_count"), F.sum(key).cast("long").alias("key_sum")
        ).select(F.lit(table).alias("table_name"), "event_date", "row_count", "key_sum")
        out = stats if out is None else out.unionByName(stats)
    return out
