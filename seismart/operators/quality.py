"""Constraint checks that stand in for the staging table's declared constraints.

Parquet files enforce no NOT NULL, VARCHAR length or primary key, so the
loader checks rows before writing them. Each check reports violations as rows
(one per line and column) instead of failing at the first one, so a rejected
day comes with a full report. All per-line rules run in a single pass: each
line yields an array of violation structs that is exploded once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.numbers import is_decimal
from seismart.functions.timestamps import parse_iso_timestamp, utc_date
from seismart.schemas import (
    CORE_LENGTH_LIMITS,
    CORE_NULLABLE_COLUMNS,
    LENGTH_LIMITS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TIMESTAMP_COLUMNS,
)

LINE_RULES = ("null", "timestamp", "number", "length")


def _violation(rule: str, column: str, when: Column, value: Column) -> Column:
    return F.when(
        when,
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            value.cast("string").alias("value"),
        ),
    )


def _rule_checks(rule: str) -> list[Column]:
    if rule == "null":
        return [_violation("null", c, F.col(c).isNull(), F.lit(None)) for c in REQUIRED_COLUMNS]
    if rule == "timestamp":
        return [
            _violation("timestamp", c, F.col(c).isNotNull() & parse_iso_timestamp(F.col(c)).isNull(), F.col(c))
            for c in TIMESTAMP_COLUMNS
        ]
    if rule == "number":
        return [
            _violation("number", c, F.col(c).isNotNull() & ~is_decimal(F.col(c)), F.col(c))
            for c in NUMERIC_COLUMNS
        ]
    if rule == "length":
        return [
            _violation("length", c, F.char_length(F.col(c)) > limit, F.char_length(F.col(c)))
            for c, limit in LENGTH_LIMITS.items()
        ]
    raise ValueError(f"unknown rule {rule!r}")


def line_violations(parsed: DataFrame, rules=LINE_RULES) -> DataFrame:
    """Per-line violations of parsed feed text, in one pass.

    Input: the text rows of ``parse_feed_lines`` (any extra columns are
    carried). Output: fetch_id, line_no, feed_date, id, rule, column_name,
    value (the offending text, or the length for the length rule).
    """
    checks = [check for rule in rules for check in _rule_checks(rule)]
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (
        parsed.select("fetch_id", "line_no", "feed_date", "id", F.explode(found).alias("v"))
        .select(
            "fetch_id", "line_no", "feed_date", "id",
            F.col("v.rule").alias("rule"),
            F.col("v.column_name").alias("column_name"),
            F.col("v.value").alias("value"),
        )
    )


def null_violations(parsed: DataFrame) -> DataFrame:
    """fetch_id, line_no, id, column_name for each NULL in a required column."""
    return line_violations(parsed, ("null",)).select("fetch_id", "line_no", "id", "column_name")


def length_violations(parsed: DataFrame) -> DataFrame:
    """fetch_id, line_no, id, column_name, length for text over its declared length."""
    return line_violations(parsed, ("length",)).select(
        "fetch_id", "line_no", "id", "column_name", F.col("value").cast("int").alias("length")
    )


def timestamp_failures(parsed: DataFrame) -> DataFrame:
    """fetch_id, line_no, id, column_name, value for non-NULL time/updated text that is not a valid instant."""
    return line_violations(parsed, ("timestamp",)).select(
        "fetch_id", "line_no", "id", "column_name", "value"
    )


def day_batches(parsed: DataFrame) -> DataFrame:
    """The batch of each feed day: its landed lines minus those whose valid time is on another UTC day.

    A file requested for one day can hold an event of the next (the feed's
    window end is inclusive); such a line belongs to its own day. Lines with
    a NULL or invalid time stay, so that the checks report them.
    """
    ts = parse_iso_timestamp(F.col("time"))
    other_day = ts.isNotNull() & (utc_date(ts) != F.col("feed_date"))
    return parsed.where(~other_day)


def key_violations(batches: DataFrame, staging: DataFrame) -> DataFrame:
    """Ids repeated within a feed day's batch, or already staged under another UTC day.

    Columns: feed_date, id, occurrences, staged_elsewhere. The staged history
    is probed with a semi join against the batch's ids first, so only the
    matching staged rows meet the batch; the batch side is the one Spark can
    broadcast when it is small.
    """
    counts = (
        batches.where(F.col("id").isNotNull())
        .groupBy("feed_date", "id")
        .agg(F.count("*").alias("occurrences"))
    )
    batch_ids = counts.select("id").distinct()
    staged = (
        staging.select("id", utc_date(F.col("time")).alias("staged_date"))
        .join(batch_ids, "id", "left_semi")
    )
    joined = counts.join(staged, "id", "left")
    elsewhere = F.coalesce(F.col("staged_date") != F.col("feed_date"), F.lit(False))
    return (
        joined.withColumn("staged_elsewhere", elsewhere)
        .where((F.col("occurrences") >= 2) | F.col("staged_elsewhere"))
        .select("feed_date", "id", F.col("occurrences").cast("long"), "staged_elsewhere")
    )


def header_violations(headers: DataFrame) -> DataFrame:
    """One row per landed file and required feed name missing from its header."""
    return headers.select(
        "feed_date",
        "fetch_id",
        F.lit(0).alias("line_no"),
        F.lit(None).cast("string").alias("id"),
        F.lit("header").alias("rule"),
        F.explode("missing_columns").alias("column_name"),
    )


def core_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of the core tables that their declarations would refuse.

    ``tables`` maps core table names to their rows. Columns: table_name,
    row_key (the row's id, in the fact table its time_id), column_name,
    event_date, rule ('null' or 'length'). A report only: no row is removed.
    Empty text and NaN are values, and lengths count characters untrimmed.
    """
    found = []
    for name, rows in tables.items():
        nulls = [_violation("null", c, F.col(c).isNull(), F.lit(None)) for c in rows.columns if c not in CORE_NULLABLE_COLUMNS]
        lengths = [
            _violation("length", c, F.char_length(c) > limit, F.char_length(c)) for c, limit in CORE_LENGTH_LIMITS[name].items()
        ]
        key = "time_id" if name == "fact_earthquakes" else "id"
        broken = F.filter(F.array(*nulls, *lengths), lambda v: v.isNotNull())
        found.append(
            rows.select(F.col(key).alias("row_key"), "event_date", F.explode(broken).alias("v")).select(
                F.lit(name).alias("table_name"), "row_key", "v.column_name", "event_date", "v.rule"
            )
        )
    return reduce(DataFrame.unionByName, found)
