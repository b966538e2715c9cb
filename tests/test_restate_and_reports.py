"""Days loaded anew, quarantined days that get repaired, weekly marts that grow, and the constraint report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seismart.operators import quality
from seismart.plans import core
from seismart.plans.warehouse import Warehouse
from seismart.schemas import STAGING_SCHEMA

REQUESTS = (
    "fetch_id long, object_key string, feed_date date, starttime string, endtime string, "
    "requested_at timestamp_ntz, attempt int, http_status int"
)


def _day(n):
    return dt.date(2026, 4, n)


def _staged(spark, events):
    """Made-up staged rows: (day number, id)."""
    rows = []
    for n, id_ in events:
        at = dt.datetime(2026, 4, n, 9)
        row = dict.fromkeys(STAGING_SCHEMA.fieldNames())
        row.update(id=id_, time=at, latitude=0.0, longitude=0.0, depth=1.0, mag=1.0, mag_type="ml", net="zz", updated=at,
                   place="x", type="earthquake", status="reviewed", location_source="zz", mag_source="zz")
        rows.append(tuple(row[c] for c in STAGING_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _places(spark):
    return spark.createDataFrame(
        [(1, "A", 0.0, 0.0, "North", "AA"), (2, "B", 1.5, 2.5, "South", "BB")],
        "place_id long, name string, lat double, lon double, admin1 string, cc string",
    )


def _held(wh):
    return sorted((r.event_date.day, r.id) for r in wh.staging().collect())


def test_weekly_marts_follow_newly_published_days(spark, scratch_dir):
    # 2026-04-05 is a Sunday.
    wh = Warehouse(spark, f"{scratch_dir}/wh", seed_staging=_staged(spark, [(3, "a"), (5, "b"), (6, "c")]))
    core.build_star(wh, _places(spark), [_day(3), _day(6)])
    core.publish_marts(wh)
    assert core.publish_history(wh) == [("month", "2026-04-01"), ("week", "2026-03-30"), ("week", "2026-04-06")]
    assert core.publish_history(wh) == []
    core.build_star(wh, _places(spark))
    core.publish_marts(wh)
    assert core.publish_history(wh) == [("month", "2026-04-01"), ("week", "2026-03-30")]
    found = {(r.date, r.mart): r.earthquakes_count for r in wh.history().where("period = 'week'").collect()}
    marts = ("all_count", "country_count", "region_count")
    assert found == {("2026-03-30", m): 2 for m in marts} | {("2026-04-06", m): 1 for m in marts}


def test_core_rows_are_checked_against_their_declarations(spark):
    staged = _staged(spark, [(1, "a"), (1, "b"), (2, "c" * 51)]).withColumn(
        "mag_type", F.when(F.col("id") == "a", None).when(F.col("id") == "b", "").otherwise("m" * 11)
    ).withColumn("mag_source", F.lit(None).cast("string")).withColumn("mag", F.lit(float("nan")))
    places = _places(spark).withColumn("admin1", F.lit("é" * 51))
    frames = core.star_frames(staged, places)
    found = {(r.table_name, r.column_name, r.event_date.day, r.row_key % 1_000_000_000, r.rule)
             for r in quality.core_violations(frames).collect()}
    assert found == {
        ("dim_magnitude", "mag_type", 1, 1, "null"),
        ("dim_magnitude", "mag_type", 2, 1, "length"),
        ("fact_earthquakes", "id", 2, 1, "length"),
        ("dim_location", "region", 1, 1, "length"),
        ("dim_location", "region", 1, 2, "length"),
        ("dim_location", "region", 2, 1, "length"),
    }


def test_an_event_has_one_location_however_often_its_id_occurs(spark):
    staged = _staged(spark, [(1, "a"), (1, "a"), (2, "b")])
    rows = core.star_frames(staged, _places(spark))["dim_location"].collect()
    assert sorted((r.event_date.day, r.id % 1_000_000_000) for r in rows) == [(1, 1), (1, 2), (2, 1)]
