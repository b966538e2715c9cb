"""Joins in which one key holds most rows are split over several tasks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from seismart.operators import geo, marts

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "50KB",
}


@pytest.fixture
def small_partitions(spark):
    """A session in which a table of some megabytes behaves like one that fills a cluster."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def final_plan(df) -> str:
    df.toArrow()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_hot_region(small_partitions):
    region = F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("r"), F.col("id") % 500))
    located = small_partitions.range(200_000).select(F.md5(F.col("id").cast("string")).alias("id"), F.lit("2026-04-01").alias("date"), region.alias("region"))
    assert "skew=true" in final_plan(marts.region_window_count(located))


def test_hot_cell(small_partitions, monkeypatch):
    """Most events strike at one spot, and the places are too many to broadcast."""
    spot = F.when(F.col("id") % 10 < 8, 10.0).otherwise(F.rand(1) * 80)
    events = small_partitions.range(200_000).select(F.md5(F.col("id").cast("string")).alias("id"), spot.alias("latitude"), (spot + 1).alias("longitude"))
    places = small_partitions.range(2_000).select(F.col("id").alias("place_id"), (F.rand(2) * 90).alias("lat"), (F.rand(3) * 90).alias("lon"))
    plans, store = [], geo.materialize

    def watched(df):
        if "_places" in str(df._jdf.queryExecution().optimizedPlan()) and "_best" in df.columns:
            plans.append(final_plan(df))
        return store(df)

    monkeypatch.setattr(geo, "MAX_BROADCAST_PLACE_CELLS", 0)
    monkeypatch.setattr(geo, "materialize", watched)
    geo.nearest_place(events, places)
    assert "skew=true" in plans[0]
