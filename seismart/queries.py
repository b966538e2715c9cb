"""Every named query of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as Parquet:
``feed_requests``, ``feed_lines``, ``staged_quakes`` and ``places``. Queries
that write (landing, staging, star schema, marts, streams) work in a new
folder under the session's shared scratch folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.timestamps import day_key
from seismart.operators import days as day_ops
from seismart.operators import aftershocks, feed_audit, geo, marts, proximity, quality, star
from seismart.plans import core
from seismart.plans.restate import restate
from seismart.plans.warehouse import Warehouse
from seismart.schemas import STAGING_COLUMNS
from seismart.session import configure, fresh_dir, materialize, spread
from seismart.sources import feed


class Tables:
    """The input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        configure(spark)
        self.spark = spark
        self.root = tables_dir.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def requests(self) -> DataFrame:
        return self.read("feed_requests")

    @property
    def lines(self) -> DataFrame:
        return spread(self.read("feed_lines"))

    @property
    def lines_path(self) -> str:
        """The line table for a stream: a pattern, since a stream takes a single file only by pattern."""
        return f"{self.root}/feed_lines.parque[t]"

    @property
    def staged(self) -> DataFrame:
        return spread(self.read("staged_quakes"))

    @property
    def places(self) -> DataFrame:
        return self.read("places")

    def warehouse(self, purpose: str) -> Warehouse:
        return Warehouse(self.spark, fresh_dir(self.spark, purpose), seed_staging=self.staged)


# ---------------------------------------------------------------- landing


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.parse_feed_lines(t.requests, t.lines).select("fetch_id", "line_no", *STAGING_COLUMNS)


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (
        feed.landed_headers(t.requests, t.lines)
        .where(~F.col("header_complete"))
        .select("object_key", "feed_date", "fetch_id", "missing_columns")
    )


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.fetch_failures(Tables(spark, tables_dir).requests)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_audit.late_arrivals(t.requests, t.lines)


def duplicate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_audit.duplicate_feed_lines(t.requests, t.lines)


def boundary_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_audit.boundary_events(t.requests, t.lines)


def feed_window_scan(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Typed events of a window; by default the whole requested window of the feed."""
    t = Tables(spark, tables_dir)
    if start is None or end is None:
        lo, hi = t.requests.agg(F.min("starttime"), F.max("endtime")).first()
        start = lo if start is None else start
        end = hi if end is None else end
    return feed.feed_window_scan(t.requests, t.lines, start, end)


# ---------------------------------------------------------------- checks

def _parsed(t: Tables) -> DataFrame:
    return feed.parse_feed_lines(t.requests, t.lines)


def timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.timestamp_failures(_parsed(Tables(spark, tables_dir)))


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_violations(_parsed(Tables(spark, tables_dir)))


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.length_violations(_parsed(Tables(spark, tables_dir)))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    # Stored, as the ids are read more than once and parsing the lines is the expensive step.
    batches = materialize(quality.day_batches(_parsed(t)).select("feed_date", "id"))
    return quality.key_violations(batches, t.staged)


def gazetteer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places with unusable coordinates; only a gazetteer without any row is an error."""
    t = Tables(spark, tables_dir)
    if t.places.isEmpty():
        raise ValueError("the gazetteer has no rows")
    return geo.gazetteer_problems(t.places)


# ---------------------------------------------------------------- days

def day_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return day_ops.day_presence(t.requests, t.lines, t.staged)


def skip_loaded_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return day_ops.skip_loaded_days(t.requests, t.staged)


def staging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_ops.staging_gaps(Tables(spark, tables_dir).staged)


def pending_days(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per layer, the days still to load; no core or mart table exists for the input tables."""
    t = Tables(spark, tables_dir)
    staged_days = day_ops.held_days(day_ops.with_event_date(t.staged))
    none = staged_days.limit(0)
    return day_ops.pending_days(t.requests, staged_days, none, none, start, end)


def staged_day_scan(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Staged rows of whole UTC days; by default every staged day."""
    t = Tables(spark, tables_dir)
    if days is not None:
        days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
        if not days:
            return day_ops.with_event_date(t.staged).limit(0).select(*STAGING_COLUMNS, "event_date")
    return t.warehouse("scan").staging(days).select(*STAGING_COLUMNS, "event_date")


def landing_vs_staging_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_audit.landing_vs_staging_by_day(t.requests, t.lines, t.staged)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_audit.load_audit(t.requests, t.lines, t.staged)


def ignored_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed_audit.ignored_revisions(t.requests, t.lines, t.staged)


def event_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every event that any fetch returned, with the span in which it held."""
    t = Tables(spark, tables_dir)
    return feed_audit.event_revision_history(t.requests, t.lines)


# ---------------------------------------------------------------- star schema

def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.surrogate_keys(Tables(spark, tables_dir).staged)


def dim_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_time(star.keyed_events(Tables(spark, tables_dir).staged, ()))


def dim_magnitude_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_magnitude(star.keyed_events(Tables(spark, tables_dir).staged, ("mag", "mag_type", "mag_error", "mag_source")))


def nearest_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo.nearest_place(t.staged, t.places)


def _located_staging(t: Tables) -> DataFrame:
    """id, date, region, country, event_date, time of every staged event."""
    staged = day_ops.with_event_date(t.staged)
    located = core.locate(staged, t.places)
    return staged.select("id", "time", "event_date").join(located, "id", "left").select(
        "id",
        day_key(F.col("time")).alias("date"),
        F.coalesce("region", F.lit("unknown")).alias("region"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
    )


def dim_location_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    keyed = star.keyed_events(t.staged, ("latitude", "longitude", "place"))
    return star.dim_location(keyed, core.locate_keys(keyed, t.places))


def located_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts dated and placed through the star join of a freshly built star schema."""
    t = Tables(spark, tables_dir)
    frames = core.star_frames(day_ops.with_event_date(t.staged), t.places)
    return star.located_events(frames["fact_earthquakes"], frames["dim_location"], frames["dim_time"])


def core_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of a freshly built star schema that its declared tables would refuse."""
    t = Tables(spark, tables_dir)
    return quality.core_violations(core.star_frames(day_ops.with_event_date(t.staged), t.places))


def quakes_near_places(spark: SparkSession, tables_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Per gazetteer place the earthquakes within ``radius_km``: how many, the strongest, the latest."""
    t = Tables(spark, tables_dir)
    return proximity.events_near_places(t.staged, t.places, radius_km)


def aftershock_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged event with its mainshock; a mainshock names itself."""
    return aftershocks.mainshocks(Tables(spark, tables_dir).staged)


# ---------------------------------------------------------------- marts

def daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = Tables(spark, tables_dir).staged
    return (
        staged.groupBy(F.col("time").cast("date").alias("_day"))
        .agg(F.count("*").cast("long").alias("earthquakes_count"))
        .select(day_key(F.col("_day")).alias("date"), "earthquakes_count")
    )


def _counts(t: Tables) -> DataFrame:
    return marts.place_day_counts(_located_staging(t))


def country_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.country_daily_count(_counts(Tables(spark, tables_dir)))


def region_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.region_daily_count(_counts(Tables(spark, tables_dir)))


def top_region_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_region_daily(marts.region_daily_count(_counts(Tables(spark, tables_dir))))


def region_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.region_window_count(_located_staging(Tables(spark, tables_dir)))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place marts against the count of staged events, so that an event lost in geocoding shows."""
    counts = materialize(_counts(Tables(spark, tables_dir)))
    regions = marts.region_daily_count(counts)
    return marts.mart_reconciliation(
        daily_count(spark, tables_dir), marts.country_daily_count(counts), regions, marts.top_region_daily(regions)
    )


def mart_history_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily marts in a new warehouse and roll them up to weeks and months."""
    t = Tables(spark, tables_dir)
    wh = t.warehouse("history")
    core.build_star(wh, t.places)
    core.publish_marts(wh)
    core.publish_history(wh)
    return wh.history()


# ---------------------------------------------------------------- jobs


def restate_feed_days(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Load feed days anew (by default all) over what is staged, in every layer; returns the whole staging table."""
    t = Tables(spark, tables_dir)
    wh = t.warehouse("restate")
    restate(wh, t.requests, t.lines, t.places, days)
    return wh.staging().select(*STAGING_COLUMNS, "event_date")


def report_restated_figures(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Publish the marts of what is staged, restate feed days (by default all), and return every figure that changed."""
    t = Tables(spark, tables_dir)
    wh = t.warehouse("restated-figures")
    core.build_star(wh, t.places)
    core.publish_marts(wh)
    # These rows stay readable: a restatement replaces days, not files.
    before = core.read_marts(wh)
    restate(wh, t.requests, t.lines, t.places, days)
    return marts.changed_figures(before, core.read_marts(wh))


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema of all staged days in a new warehouse; returns the fact table."""
    t = Tables(spark, tables_dir)
    wh = t.warehouse("star")
    core.build_star(wh, t.places)
    return wh.read("fact_earthquakes")


def publish_daily_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema and publish the three marts in a new warehouse; returns the mart rows."""
    t = Tables(spark, tables_dir)
    wh = t.warehouse("marts")
    core.build_star(wh, t.places)
    core.publish_marts(wh)
    return core.read_marts(wh)


class _Stop(RuntimeError):
    pass


def publish_days_atomic(spark: SparkSession, tables_dir: str, stop_after: str = "fact_earthquakes") -> DataFrame:
    """Build the star, stop it after one table write, rerun it, and report the core tables per day.

    The stop leaves every day unmarked (dim_time is written last), so the
    rerun rebuilds all days and the result equals an uninterrupted run.
    """
    t = Tables(spark, tables_dir)
    wh = t.warehouse("atomic")

    def stop(table: str) -> None:
        if table == stop_after:
            raise _Stop(table)

    try:
        core.build_star(wh, t.places, after_write=stop)
    except _Stop:
        pass
    core.build_star(wh, t.places)
    return core.core_table_stats(wh)


# ---------------------------------------------------------------- streams and databases


def follow_feed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the fetch log as a stream, land each request window's files, and report what every window brought."""
    from seismart.streaming.feed_windows import follow_requests, window_report

    t = Tables(spark, tables_dir)
    root = fresh_dir(spark, "windows")
    # A stream takes a single file only by pattern.
    requests = spark.readStream.schema(t.requests.schema).parquet(f"{t.root}/feed_requests.parque[t]")
    follow_requests(requests, t.lines, root)
    return window_report(spark, root)
