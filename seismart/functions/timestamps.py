"""Strict ISO 8601 timestamp parsing and calendar parts, as column expressions.

Feed times look like ``2026-04-01T12:00:00.120Z``. A text is valid when it is
``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an optional fraction of 1 to 9
digits and an optional zone (``Z`` or ``+HH:MM``/``-HH:MM``), and names a real
instant. Its value is that instant in UTC, without zone, cut to microseconds.
Everything here stays in the JVM and never raises on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "$" would also match before a line end, so the pattern ends with "\z".
_ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """timestamp_ntz in UTC for valid ISO text, else NULL."""
    date_part = F.regexp_extract(text, _ISO_PATTERN, 1)
    time_part = F.regexp_extract(text, _ISO_PATTERN, 2)
    fraction = F.regexp_extract(text, _ISO_PATTERN, 3)
    zone = F.regexp_extract(text, _ISO_PATTERN, 4)
    normalized = F.concat(
        date_part, F.lit(" "), time_part, F.lit("."), F.rpad(F.substring(fraction, 1, 6), 6, "0")
    )
    wall_clock = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    offset_hours = F.substring(zone, 2, 2).cast("int")
    offset_minutes = F.substring(zone, 5, 2).cast("int")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_micros = F.when(
        (F.length(zone) == 6) & (offset_hours <= 23) & (offset_minutes <= 59),
        sign * (offset_hours * 3600 + offset_minutes * 60) * F.lit(1_000_000).cast("long"),
    ).when(F.length(zone) <= 1, F.lit(0).cast("long"))
    utc_micros = F.unix_micros(wall_clock) - offset_micros
    return F.when(
        text.rlike(_ISO_PATTERN),
        F.timestamp_micros(utc_micros).cast("timestamp_ntz"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a zone-less UTC timestamp."""
    return ts.cast("date")


def day_key(ts_or_date: Column) -> Column:
    """'yyyy-MM-dd' text of the day."""
    return F.date_format(ts_or_date, "yyyy-MM-dd")


def microsecond(ts: Column) -> Column:
    """Fraction of the second in microseconds, 0 to 999999."""
    return F.date_format(ts, "SSSSSS").cast("int")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, such as 'Saturday'."""
    return F.date_format(ts, "EEEE")


def day_window(day: Column) -> tuple[Column, Column]:
    """The feed request window of a day: the day and the next day, as 'yyyy-MM-dd' text."""
    return F.date_format(day, "yyyy-MM-dd"), F.date_format(F.date_add(day, 1), "yyyy-MM-dd")
