"""How loads store days: file sizes, counts taken while writing, and ids found without reading other files."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from seismart.plans import core
from seismart.plans.warehouse import Warehouse
from seismart.schemas import ALL_COUNT_SCHEMA, STAGING_TABLE_SCHEMA


def _day(n):
    return dt.date(2026, 4, n)


def _located(spark, countries):
    """Rows of the location table for invented events, one for each (day, country)."""
    schema = Warehouse(spark, "unused").schema("dim_location")
    values = {"country": F.col("country"), "region": F.lit("r"), "event_date": F.col("event_date")}
    rows = spark.createDataFrame([(_day(n), c) for n, c in countries], "event_date date, country string")
    return rows.select(*[values.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in schema])


def _totals(spark, counts):
    rows = spark.createDataFrame([(_day(n), c) for n, c in counts], "event_date date, earthquakes_count long")
    return rows.withColumn("date", F.col("event_date").cast("string")).select(*{*ALL_COUNT_SCHEMA.fieldNames(), "event_date"})


def _staged(spark, ids):
    rows = ids.select("id", F.lit(_day(1)).alias("event_date"))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_TABLE_SCHEMA])


def test_small_days_are_one_file_and_huge_days_several(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    name = F.concat(F.lit("country "), F.col("id") % 50)
    huge = spark.range(200_000, numPartitions=8).select(F.lit(_day(1)).alias("event_date"), name.alias("country"), F.rand(1).alias("x"))
    small = spark.range(40, numPartitions=4).select(F.lit(_day(2)).alias("event_date"), name.alias("country"), F.rand(1).alias("x"))
    fields = wh.schema("dim_location")
    rows = huge.union(small).select(*[
        F.col(f.name) if f.name in ("country", "event_date") else (F.col("x") * 1e6).cast(f.dataType).alias(f.name) for f in fields
    ])
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        wh.write_days(rows, "dim_location")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [re.search(r"event_date=([\d-]+)", f)[1] for f in wh.read("dim_location").inputFiles()]
    assert files.count("2026-04-02") == 1
    assert files.count("2026-04-01") > 1
    assert [r.row_count for r in wh.loads().collect()] == [200_040]


def test_loads_leave_their_counts(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    assert wh.loads().collect() == []
    wh.write_days(_located(spark, [(1, "a"), (1, "b"), (2, "a")]), "dim_location")
    wh.write_days(_located(spark, [(2, "c")]), "dim_location")
    wh.write_days(_located(spark, [(2, "c")]).where("country = 'none'"), "dim_location")
    found = {(r.table_name, r.row_count, tuple(r.days), r.days_held) for r in wh.loads().collect()}
    assert found == {("dim_location", 3, (_day(1), _day(2)), 1), ("dim_location", 1, (_day(2),), 1), ("dim_location", 0, (), 0)}


def test_ids_that_no_file_holds_are_found_without_reading_rows(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write_days(_staged(spark, spark.range(50_000).select(F.concat(F.lit("us"), F.col("id") * 2).alias("id"))), "raw_earthquakes")

    def found_and_read(ids):
        rows = wh.staging().where(F.col("id").isin(ids)).select("id")
        found = [r[0] for r in rows.collect()]
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        return found, scan.metrics().get("numOutputRows").get().value()

    odd = [f"us{n}" for n in range(1, 601, 2)]
    assert found_and_read(odd) == ([], 0)
    found, read = found_and_read([*odd, "us4"])
    assert found == ["us4"]
    assert read > 0


def test_changed_countries_reach_the_weeks_even_if_the_total_stays(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write_days(_located(spark, [(1, "a"), (2, "a"), (20, "z")]), "dim_location")
    wh.write_days(_totals(spark, [(1, 1), (2, 1), (20, 1)]), "all_count")
    assert len(core.publish_history(wh)) == 3
    wh.write_days(_located(spark, [(2, "b")]), "dim_location")
    assert core.publish_history(wh) == [("month", "2026-04-01"), ("week", "2026-03-30")]
    assert core.publish_history(wh) == []
    weeks = wh.history().where("period = 'week' AND mart = 'country_count'")
    assert {(r.date, r.country, r.earthquakes_count) for r in weeks.collect()} == {
        ("2026-03-30", "a", 1), ("2026-03-30", "b", 1), ("2026-04-20", "z", 1)
    }
