"""Days of many tables change together, and a stop changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seismart import queries
from seismart.plans import core
from seismart.plans.restate import restate
from seismart.plans.warehouse import CORE_TABLES, MART_TABLES, Warehouse
from tests.conftest import data_root

TABLES = ("raw_earthquakes", *CORE_TABLES, *MART_TABLES)


@pytest.fixture(scope="module")
def tables(spark):
    names = ("feed_requests", "feed_lines", "staged_quakes", "places")
    found = {n: spark.read.parquet(f"{data_root()}/sf0.001/{n}.parquet") for n in names}
    days = sorted(r[0] for r in found["feed_requests"].select("feed_date").distinct().collect())[:6]
    return found | {"feed_requests": found["feed_requests"].where(F.col("feed_date").isin(days))}


def contents(warehouse):
    return {t: sorted(map(str, warehouse.read(t).collect())) for t in TABLES}


def test_a_reader_sees_old_or_new_days_only(spark, tables, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/wh"
    writer = Warehouse(spark, root, seed_staging=tables["staged_quakes"])
    core.build_star(writer, tables["places"])
    core.publish_marts(writer)
    old = contents(Warehouse(spark, root))
    begun = writer.read("country_count")
    rows_begun = sorted(map(str, begun.collect()))
    real, seen = core.publish_marts, []

    def watched(warehouse, days):
        published = real(warehouse, days)
        seen.append(contents(Warehouse(spark, root)))
        if len(seen) == 1:
            raise RuntimeError("stopped")
        return published

    monkeypatch.setattr(core, "publish_marts", watched)
    with pytest.raises(RuntimeError, match="stopped"):
        restate(writer, tables["feed_requests"], tables["feed_lines"], tables["places"])
    assert seen[0] == old == contents(writer)

    days = restate(writer, tables["feed_requests"], tables["feed_lines"], tables["places"])
    new = contents(Warehouse(spark, root))
    assert seen[1] == old and days
    assert all(new[t] != old[t] for t in ("raw_earthquakes", "fact_earthquakes", "all_count"))
    assert {r[0] for r in writer.days("dim_time").collect()} == {r[0] for r in writer.days("all_count").collect()} >= set(days)
    # What was read before the change can still be read to its end.
    assert sorted(map(str, begun.collect())) == rows_begun


def test_a_second_writer_is_refused(spark, scratch_dir):
    first, second = Warehouse(spark, scratch_dir), Warehouse(spark, scratch_dir)
    day = dt.date(2026, 4, 1)
    rows = spark.createDataFrame([("2026-04-01", 5, day)], first.schema("all_count"))
    with pytest.raises(RuntimeError, match="another process"), first.one_step():
        second.write_days(rows, "all_count")
        first.write_days(rows, "all_count")
    assert first.read("all_count").count() == 1
    first.clear_days([day])
    assert second.read("all_count").count() == second.days("all_count").count() == 0


def test_changed_figures_are_those_that_differ(spark):
    """The report equals the difference of the marts before and after, and its parts add up."""
    root = f"{data_root()}/sf0.001"
    report = {tuple(r)[:4]: tuple(r)[4:] for r in queries.report_restated_figures(spark, root).collect()}
    old = {tuple(r)[:4]: r[4] for r in queries.publish_daily_marts(spark, root).collect()}
    staged = queries.restate_feed_days(spark, root)
    wh = Warehouse(spark, queries.fresh_dir(spark, "after"), seed_staging=staged.drop("event_date"))
    core.build_star(wh, queries.Tables(spark, root).places)
    core.publish_marts(wh)
    new = {tuple(r)[:4]: r[4] for r in core.read_marts(wh).collect()}
    assert report == {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)} != {}
    for date in {k[1] for k in report}:
        change = {m: sum((n or 0) - (o or 0) for k, (o, n) in report.items() if k[:2] == (m, date)) for m in ("all_count", "country_count")}
        assert change["all_count"] == change["country_count"]
