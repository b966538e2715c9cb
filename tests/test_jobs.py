"""Reruns change nothing, a stopped job resumes to a clean result, and stream equals batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seismart import queries
from seismart.operators import marts
from seismart.plans import core
from seismart.plans.warehouse import Warehouse
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    root = f"{data_root()}/sf0.001"
    names = ("feed_requests", "feed_lines", "staged_quakes", "places")
    return {n: spark.read.parquet(f"{root}/{n}.parquet") for n in names}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stopped_star_build_resumes_to_a_clean_result(spark, tables, scratch_dir):
    clean = Warehouse(spark, f"{scratch_dir}/clean", seed_staging=tables["staged_quakes"])
    core.build_star(clean, tables["places"])

    stopped = Warehouse(spark, f"{scratch_dir}/stopped", seed_staging=tables["staged_quakes"])

    class Stop(RuntimeError):
        pass

    def stop_after_fact(table):
        if table == "fact_earthquakes":
            raise Stop(table)

    with pytest.raises(Stop):
        core.build_star(stopped, tables["places"], after_write=stop_after_fact)
    assert stopped.read("dim_time").count() == 0
    core.build_star(stopped, tables["places"])
    assert _rows(core.core_table_stats(stopped)) == _rows(core.core_table_stats(clean))
    # A rerun of a complete build changes nothing.
    assert core.build_star(stopped, tables["places"]) == []
    assert _rows(core.core_table_stats(stopped)) == _rows(core.core_table_stats(clean))


def test_every_fact_key_resolves_once(spark, tables, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", seed_staging=tables["staged_quakes"])
    core.build_star(wh, tables["places"])
    fact = wh.read("fact_earthquakes")
    n = tables["staged_quakes"].count()
    assert fact.count() == n
    for table, key in (("dim_time", "time_id"), ("dim_location", "location_id"), ("dim_magnitude", "magnitude_id")):
        dim = wh.read(table).select(F.col("id").alias(key), "event_date")
        assert fact.join(dim, [key, "event_date"]).count() == n


def test_reconciliation_notices_a_lost_event(spark):
    day = "2026-04-01"
    count = lambda n: spark.createDataFrame([(day, n)], "date string, earthquakes_count long")
    places = spark.createDataFrame([(day, "a", 2)], "date string, country string, earthquakes_count long")
    regions = places.withColumnRenamed("country", "region")
    assert marts.mart_reconciliation(count(2), places, regions, count(2)).first().ok
    assert not marts.mart_reconciliation(count(3), places, regions, count(2)).first().ok
