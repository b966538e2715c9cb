"""The daily count marts and their cross-checks.

Input is one row per event with its day and place: ``date`` ('yyyy-MM-dd'),
``region`` and ``country`` (see ``star.located_events``). Every event counts,
whatever its type; a day without events has no row, never a zero.

All three marts come from one small aggregate, the count per (date, region,
country), which is partially aggregated before its shuffle; the marts then
only re-group that aggregate, whose size is bounded by days x places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismart.session import materialize


def place_day_counts(located: DataFrame) -> DataFrame:
    """date, region, country, n: events per day, region name and country code."""
    return located.groupBy("date", "region", "country").agg(F.count("*").alias("n"))


def daily_count(counts: DataFrame) -> DataFrame:
    """date, earthquakes_count: the all_count mart."""
    return counts.groupBy("date").agg(F.sum("n").cast("long").alias("earthquakes_count"))


def country_daily_count(counts: DataFrame) -> DataFrame:
    """date, country, earthquakes_count: the country_count mart."""
    return counts.groupBy("date", "country").agg(F.sum("n").cast("long").alias("earthquakes_count"))


def region_daily_count(counts: DataFrame) -> DataFrame:
    """date, region, earthquakes_count: regions grouped by exact name across countries."""
    return counts.groupBy("date", "region").agg(F.sum("n").cast("long").alias("earthquakes_count"))


def top_region_daily(region_counts: DataFrame) -> DataFrame:
    """date, region, earthquakes_count: the busiest region per day, the region_count mart.

    Ties go to the name first in code-point order. The ranking window runs
    over the per-region aggregate, one small partition per day.
    """
    rank = Window.partitionBy("date").orderBy(F.col("earthquakes_count").desc(), F.col("region").asc())
    return (
        region_counts.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def region_window_count(located: DataFrame) -> DataFrame:
    """id, date, region, earthquakes_count: each event with the size of its (date, region) group.

    Written as an aggregate joined back to the events rather than a window
    partitioned by (date, region): the aggregate is partially combined before
    its shuffle. Both sides are written out first, which lets Spark split the
    join where one region holds most of a day's events.
    """
    located = materialize(located.select("id", "date", "region"))
    groups = materialize(located.groupBy("date", "region").agg(F.count("*").cast("long").alias("earthquakes_count")))
    return located.select("id", "date", "region").join(groups, ["date", "region"]).select(
        "id", "date", "region", "earthquakes_count"
    )


def mart_rows(all_count: DataFrame, country_count: DataFrame, region_count: DataFrame) -> DataFrame:
    """mart, date, country, region, earthquakes_count: the three marts in one tagged frame."""
    none = F.lit(None).cast("string")
    return (
        all_count.select(F.lit("all_count").alias("mart"), "date", none.alias("country"), none.alias("region"),
                         "earthquakes_count")
        .unionByName(country_count.select(F.lit("country_count").alias("mart"), "date", "country",
                                          none.alias("region"), "earthquakes_count"))
        .unionByName(region_count.select(F.lit("region_count").alias("mart"), "date", none.alias("country"),
                                         "region", "earthquakes_count"))
    )


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """mart, date, country, region, old_count, new_count: the rows of ``mart_rows`` that differ or that one side lacks.

    Null names equal each other. Both sides are small aggregates, so they are
    stacked and grouped, which compares nulls as equal.
    """
    key = ["mart", "date", "country", "region"]
    both = old.select(*key, F.col("earthquakes_count").alias("old_count"), F.lit(None).cast("long").alias("new_count")).unionByName(
        new.select(*key, F.lit(None).cast("long").alias("old_count"), F.col("earthquakes_count").alias("new_count"))
    )
    figures = both.groupBy(*key).agg(F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count"))
    return figures.where(~F.col("old_count").eqNullSafe(F.col("new_count")))


def mart_reconciliation(all_count: DataFrame, country_count: DataFrame, region_counts: DataFrame,
                        top_region: DataFrame) -> DataFrame:
    """date, all_count, country_sum, region_sum, top_count, ok: the marts checked against each other."""
    countries = country_count.groupBy("date").agg(F.sum("earthquakes_count").cast("long").alias("country_sum"))
    regions = region_counts.groupBy("date").agg(
        F.sum("earthquakes_count").cast("long").alias("region_sum"),
        F.max("earthquakes_count").cast("long").alias("_largest"),
    )
    top = top_region.select("date", F.col("earthquakes_count").alias("top_count"))
    joined = (
        all_count.select("date", F.col("earthquakes_count").alias("all_count"))
        .join(countries, "date", "full")
        .join(regions, "date", "full")
        .join(top, "date", "full")
    )
    ok = (
        (F.col("all_count") == F.col("country_sum"))
        & (F.col("country_sum") == F.col("region_sum"))
        & (F.col("top_count") <= F.col("all_count"))
        & (F.col("top_count") == F.col("_largest"))
    )
    return joined.select(
        "date", "all_count", "country_sum", "region_sum", "top_count",
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def periods_of(day: Column) -> Column:
    """The week (from Monday) and the calendar month of a day, as structs (period, date of its first day)."""
    return F.array(*[
        F.struct(F.lit(period).alias("period"), F.date_format(F.date_trunc(period, day), "yyyy-MM-dd").alias("date"))
        for period in ("week", "month")
    ])


def period_marts(counts: DataFrame) -> DataFrame:
    """The three marts by week and month, from the counts of ``place_day_counts`` per period.

    ``counts``: period, date, region, country, n. The busiest region is that of
    the whole period, also when it led on no single day; ties go to the name
    first in code-point order.
    """
    key = ["period", "date"]
    total = F.sum("n").cast("long").alias("earthquakes_count")
    regions = counts.groupBy(*key, "region").agg(total)
    busiest = F.min(F.struct((-F.col("earthquakes_count")).alias("_order"), "region", "earthquakes_count")).alias("top")
    none = F.lit(None).cast("string")
    parts = [
        counts.groupBy(*key).agg(total).select("*", F.lit("all_count").alias("mart"), none.alias("country"), none.alias("region")),
        counts.groupBy(*key, "country").agg(total).select("*", F.lit("country_count").alias("mart"), none.alias("region")),
        regions.groupBy(*key).agg(busiest).select(
            *key, "top.region", "top.earthquakes_count", F.lit("region_count").alias("mart"), none.alias("country")
        ),
    ]
    columns = [*key, "mart", "country", "region", "earthquakes_count"]
    return parts[0].select(columns).unionByName(parts[1].select(columns)).unionByName(parts[2].select(columns))
