"""Reports on the feed and its landing: failures, reruns, repeats, revisions and volumes.

These replace the per-run log lines of a daily loader with tables that cover
every day at once. All are aggregates or joins over the fetch log and the
parsed lines; none gathers a group's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismart.functions.timestamps import parse_iso_timestamp, utc_date
from seismart.operators.days import staged_day_counts, with_event_date
from seismart.schemas import STAGING_COLUMNS
from seismart.sources.feed import (
    HTTP_OK,
    landed_fetches,
    parse_feed_lines,
    parse_fetches,
    successful_fetches,
    typed_columns,
)


def fetch_failures(requests: DataFrame) -> DataFrame:
    """object_key, feed_date, failed_fetches, last_status, landed for objects with a failed fetch."""
    ok = F.col("http_status") == HTTP_OK
    last = F.max(F.struct("requested_at", "fetch_id", "http_status"))
    return (
        requests.groupBy("object_key")
        .agg(
            F.max("feed_date").alias("feed_date"),
            F.count(F.when(~ok, 1)).alias("failed_fetches"),
            last.alias("_last"),
            F.max(ok).alias("landed"),
        )
        .where(F.col("failed_fetches") > 0)
        .select(
            "object_key", "feed_date", F.col("failed_fetches").cast("long"),
            F.col("_last.http_status").alias("last_status"), "landed",
        )
    )


def late_arrivals(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """object_key, feed_date, id, first_fetch_id, first_seen_at for ids missing from an object's first file."""
    fetches = successful_fetches(requests)
    first = fetches.groupBy("object_key").agg(
        F.min(F.struct("requested_at", "fetch_id")).getField("fetch_id").alias("_first_fetch")
    )
    sightings = (
        parse_fetches(fetches, lines)
        .where(F.col("id").isNotNull())
        .groupBy("object_key", "feed_date", "id")
        .agg(F.min(F.struct("requested_at", "fetch_id")).alias("_seen"))
    )
    return (
        sightings.join(first, "object_key")
        .where(F.col("_seen.fetch_id") != F.col("_first_fetch"))
        .select(
            "object_key", "feed_date", "id",
            F.col("_seen.fetch_id").alias("first_fetch_id"),
            F.col("_seen.requested_at").alias("first_seen_at"),
        )
    )


def duplicate_feed_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """object_key, id, copies, identical for ids on two or more data lines of one landed file.

    identical compares the 22 staging columns: all copies are equal exactly
    when the smallest and largest row (as structs) are equal.
    """
    parsed = parse_feed_lines(requests, lines).where(F.col("id").isNotNull())
    row = F.struct(*STAGING_COLUMNS)
    return (
        parsed.groupBy("object_key", "id")
        .agg(F.count("*").alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") >= 2)
        .select(
            "object_key", "id", F.col("copies").cast("long"),
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def boundary_events(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """id, feed_dates: ids landed under two or more feed days, with those days ascending.

    Days are de-duplicated per (id, day) before they are collected, so each
    list holds at most one entry per feed day.
    """
    per_day = (
        parse_feed_lines(requests, lines)
        .where(F.col("id").isNotNull())
        .select("id", "feed_date")
        .distinct()
    )
    return (
        per_day.groupBy("id")
        .agg(F.array_sort(F.collect_list("feed_date")).alias("feed_dates"))
        .where(F.size("feed_dates") >= 2)
    )


def ignored_revisions(requests: DataFrame, lines: DataFrame, staging: DataFrame) -> DataFrame:
    """id, event_date, changed_columns: staged events whose landed lines differ in any value.

    Landed lines are typed as staging types them (invalid times become NULL).
    Doubles compare by value, timestamps by instant, text exactly, and NULL
    equals only NULL. Differing column names are de-duplicated per (id,
    column) before they are collected, so a list holds at most 21 names.
    """
    compared = [c for c in STAGING_COLUMNS if c != "id"]
    parsed = parse_feed_lines(requests, lines).where(F.col("id").isNotNull())
    landed = parsed.select(*typed_columns(parsed))
    staged = with_event_date(staging).select(
        "id", "event_date", *[F.col(c).alias(f"_s_{c}") for c in compared]
    )
    pairs = staged.join(landed, "id")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    changed = (
        pairs.select("id", "event_date", F.explode(diffs).alias("column_name"))
        .distinct()
    )
    return changed.groupBy("id", "event_date").agg(
        F.array_sort(F.collect_list("column_name")).alias("changed_columns")
    )


def landing_vs_staging_by_day(requests: DataFrame, lines: DataFrame, staging: DataFrame) -> DataFrame:
    """feed_date, landed_rows, other_day_rows, bad_time_rows, staged_rows per feed day with a landed file."""
    parsed = parse_feed_lines(requests, lines)
    ts = parse_iso_timestamp(F.col("time"))
    per_day = parsed.groupBy("feed_date").agg(
        F.count("*").alias("landed_rows"),
        F.count(F.when(ts.isNotNull() & (utc_date(ts) != F.col("feed_date")), 1)).alias("other_day_rows"),
        F.count(F.when(ts.isNull(), 1)).alias("bad_time_rows"),
    )
    landed_days = landed_fetches(requests).select("feed_date").distinct()
    staged = staged_day_counts(staging).withColumnRenamed("day", "feed_date")
    return (
        landed_days.join(per_day, "feed_date", "left")
        .join(staged, "feed_date", "left")
        .select(
            "feed_date",
            F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
            F.coalesce("other_day_rows", F.lit(0)).cast("long").alias("other_day_rows"),
            F.coalesce("bad_time_rows", F.lit(0)).cast("long").alias("bad_time_rows"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("staged_rows"),
        )
    )


def load_audit(requests: DataFrame, lines: DataFrame, staging: DataFrame) -> DataFrame:
    """layer, day, row_count, bytes: landed lines and bytes per feed day, staged rows per UTC day."""
    landed = landed_fetches(requests).select("fetch_id", "feed_date")
    landing = (
        lines.join(landed, "fetch_id")
        .groupBy(F.col("feed_date").alias("day"))
        .agg(
            F.count(F.when(F.col("line_no") >= 1, 1)).cast("long").alias("row_count"),
            F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
        )
        .select(F.lit("landing").alias("layer"), "day", "row_count", "bytes")
    )
    staged = staged_day_counts(staging).select(
        F.lit("staging").alias("layer"), "day", F.col("rows").cast("long").alias("row_count"),
        F.lit(None).cast("long").alias("bytes"),
    )
    return landing.unionByName(staged)


def event_revision_history(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per event id and ``updated``: the version and the span of time in which it held.

    Reads every successful fetch, replaced files too, except files whose header
    lacks a required column. Lines without an id or a valid ``updated`` are left
    out. Of several lines of one version the one fetched last counts (then the
    larger fetch_id, then line_no). ``valid_to`` is the next version's
    ``updated``, NULL for the newest. Refetches of unchanged events are folded
    in a partial aggregate, so only real versions are numbered.
    """
    parsed = parse_fetches(successful_fetches(requests), lines).where("header_complete")
    typed = parsed.select("requested_at", "fetch_id", "line_no", *typed_columns(parsed))
    values = [c for c in STAGING_COLUMNS if c not in ("id", "updated")]
    latest = F.max_by(F.struct(*values), F.struct("requested_at", "fetch_id", "line_no"))
    versions = (
        typed.where(F.col("id").isNotNull() & F.col("updated").isNotNull())
        .groupBy("id", "updated")
        .agg(latest.alias("_values"))
    )
    in_order = Window.partitionBy("id").orderBy("updated")
    return versions.select(
        "id", "updated",
        F.row_number().over(in_order).alias("version"),
        F.lead("updated").over(in_order).alias("valid_to"),
        "_values.*",
    )
