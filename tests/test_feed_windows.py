"""The feed followed window by window: stops, late successes and failures lose and repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seismart.streaming import feed_windows
from tests.conftest import data_root


def report(spark, root):
    return sorted(tuple(r) for r in feed_windows.window_report(spark, root).collect())


def test_order_batches_and_stops_do_not_matter(spark, scratch_dir, monkeypatch):
    source = f"{data_root()}/sf0.001"
    requests, lines = (spark.read.parquet(f"{source}/{n}.parquet") for n in ("feed_requests", "feed_lines"))
    feed_windows.land_batch(requests, lines, f"{scratch_dir}/once", 0)
    # The log arrives in three files, the latest requests first.
    for n in range(3):
        requests.where(F.pmod("fetch_id", F.lit(3)) == n).coalesce(1).orderBy(F.col("requested_at").desc()).write.mode("append").parquet(f"{scratch_dir}/log")
    real, calls = feed_windows.land_files, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(feed_windows, "land_files", stopping)

    def follow():
        stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/log")
        feed_windows.follow_requests(stream, lines, f"{scratch_dir}/stream")

    with pytest.raises(Exception, match="stopped"):
        follow()
    follow()
    assert len(calls) == 4
    assert report(spark, f"{scratch_dir}/stream") == report(spark, f"{scratch_dir}/once")


def test_a_stream_lands_files_in_a_session_that_never_landed_any(spark, scratch_dir):
    """Made-up request and file."""
    new = spark.newSession()
    new.conf.set("spark.sql.session.timeZone", "UTC")
    new.createDataFrame(
        [(1, "a.csv", "2026-04-01", "2026-04-01", "2026-04-02", "2026-04-02", 200)],
        "fetch_id long, object_key string, feed_date string, starttime string, endtime string, requested_at string, http_status int",
    ).write.parquet(f"{scratch_dir}/log")
    lines = new.createDataFrame([(1, 0, "id"), (1, 1, "x")], "fetch_id long, line_no int, line string")
    stream = new.readStream.schema(new.read.parquet(f"{scratch_dir}/log").schema).parquet(f"{scratch_dir}/log")
    feed_windows.follow_requests(stream, lines, f"{scratch_dir}/root")
    assert report(new, f"{scratch_dir}/root") == [("2026-04-01", "2026-04-02", 1, 1, 0)]


def test_a_failed_window_is_requested_again(spark, scratch_dir):
    """Made-up files, one per day, served through file:// URLs; the second day is missing at first."""
    feed, root = f"{scratch_dir}/feed", f"{scratch_dir}/root"
    os.makedirs(feed)

    def publish(day, rows):
        with open(f"{feed}/{day}.csv", "w", encoding="utf-8") as file:
            file.write("id\n" + "x\n" * rows)

    publish("2026-04-01", 3)
    options = {"url": f"file://{feed}/{{start}}.csv", "start": "2026-04-01"}
    feed_windows.follow_feed(spark, root, end="2026-04-01", **options)
    with pytest.raises(Exception, match="failed with status"):
        feed_windows.follow_feed(spark, root, end="2026-04-02", **options)
    publish("2026-04-01", 9)  # landed already, so not requested again
    publish("2026-04-02", 0)
    feed_windows.follow_feed(spark, root, end="2026-04-02", **options)
    assert report(spark, root) == [("2026-04-01", "2026-04-02", 1, 3, 0), ("2026-04-02", "2026-04-03", 1, 0, 0)]
