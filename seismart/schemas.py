"""Column lists, types and limits of the earthquake warehouse.

One place for every name the pipeline binds on: the feed's CSV header names,
the staging column names they map to, which staging columns are required,
which are numeric, and the declared text lengths.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Feed CSV header names, in the feed's documented order.
FEED_COLUMNS = (
    "time", "latitude", "longitude", "depth", "mag", "magType", "nst", "gap",
    "dmin", "rms", "net", "id", "updated", "place", "type", "horizontalError",
    "depthError", "magError", "magNst", "status", "locationSource", "magSource",
)

# Feed header names that staging stores under another name.
FEED_RENAMES = {
    "magType": "mag_type",
    "horizontalError": "horizontal_error",
    "depthError": "depth_error",
    "magError": "mag_error",
    "magNst": "mag_nst",
    "locationSource": "location_source",
    "magSource": "mag_source",
}

# Staging columns in table order.
STAGING_COLUMNS = (
    "id", "time", "latitude", "longitude", "depth", "mag", "mag_type", "nst",
    "gap", "dmin", "rms", "net", "updated", "place", "type", "horizontal_error",
    "depth_error", "mag_error", "mag_nst", "status", "location_source",
    "mag_source",
)

# Staging columns declared NOT NULL.
REQUIRED_COLUMNS = (
    "id", "time", "latitude", "longitude", "depth", "mag", "mag_type", "net",
    "updated", "place", "type", "status", "location_source", "mag_source",
)

# Staging columns stored as double and parsed from decimal text.
NUMERIC_COLUMNS = (
    "latitude", "longitude", "depth", "mag", "nst", "gap", "dmin", "rms",
    "horizontal_error", "depth_error", "mag_error", "mag_nst",
)

TIMESTAMP_COLUMNS = ("time", "updated")

# Declared VARCHAR lengths of staging text columns, in characters.
LENGTH_LIMITS = {
    "id": 50,
    "mag_type": 10,
    "net": 10,
    "place": 100,
    "type": 50,
    "status": 40,
    "location_source": 10,
    "mag_source": 10,
}

# Field texts that the feed's CSV reader treats as missing values
# (the pandas default NA tokens), besides the empty field.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def staging_name(feed_name: str) -> str:
    """Staging column name for a feed header name."""
    return FEED_RENAMES.get(feed_name, feed_name)


def feed_name(staging_col: str) -> str:
    """Feed header name for a staging column name."""
    for feed, staged in FEED_RENAMES.items():
        if staged == staging_col:
            return feed
    return staging_col


def _staging_type(name: str):
    if name in TIMESTAMP_COLUMNS:
        return TimestampNTZType()
    if name in NUMERIC_COLUMNS:
        return DoubleType()
    return StringType()


STAGING_SCHEMA = StructType(
    [StructField(c, _staging_type(c), c not in REQUIRED_COLUMNS) for c in STAGING_COLUMNS]
)

STAGING_TABLE_SCHEMA = StructType(
    STAGING_SCHEMA.fields + [StructField("event_date", DateType(), False)]
)

FEED_LINES_SCHEMA = StructType([
    StructField("fetch_id", LongType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("line", StringType(), False),
])


def _fields(spec):
    return StructType([StructField(n, t, nullable) for n, t, nullable in spec])


_S, _D, _I, _L, _T, _DT = (
    StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType(), DateType()
)

# Core layer (star schema). Every table is partitioned on disk by event_date.
DIM_TIME_SCHEMA = _fields([
    ("id", _L, False), ("time", _T, False), ("year", _I, False), ("month", _I, False),
    ("hour", _I, False), ("minute", _I, False), ("second", _I, False),
    ("microsecond", _I, False), ("day_of_week", _S, False), ("event_date", _DT, False),
])
DIM_LOCATION_SCHEMA = _fields([
    ("id", _L, False), ("latitude", _D, False), ("longitude", _D, False),
    ("place", _S, False), ("region", _S, False), ("country", _S, False),
    ("event_date", _DT, False),
])
DIM_MAGNITUDE_SCHEMA = _fields([
    ("id", _L, False), ("mag", _D, False), ("mag_type", _S, False),
    ("mag_error", _D, True), ("mag_source", _S, True), ("event_date", _DT, False),
])
FACT_SCHEMA = _fields([
    ("id", _S, False), ("depth", _D, False), ("nst", _D, True), ("gap", _D, True),
    ("dmin", _D, True), ("rms", _D, True), ("status", _S, False),
    ("time_id", _L, False), ("location_id", _L, False), ("magnitude_id", _L, False),
    ("event_date", _DT, False),
])

# Mart layer. date is 'yyyy-MM-dd' text.
ALL_COUNT_SCHEMA = _fields([("date", _S, False), ("earthquakes_count", _L, False)])
COUNTRY_COUNT_SCHEMA = _fields([
    ("date", _S, False), ("country", _S, False), ("earthquakes_count", _L, False),
])
REGION_COUNT_SCHEMA = _fields([
    ("date", _S, False), ("region", _S, False), ("earthquakes_count", _L, False),
])

# Core columns that may be NULL.
CORE_NULLABLE_COLUMNS = ("mag_error", "mag_source", "nst", "gap", "dmin", "rms")

# Declared text lengths of the core and mart tables, by table.
CORE_LENGTH_LIMITS = {
    "dim_time": {"day_of_week": 10},
    "dim_location": {"place": 100, "region": 50, "country": 50},
    "dim_magnitude": {"mag_type": 10, "mag_source": 10},
    "fact_earthquakes": {"id": 50, "status": 40},
    "all_count": {"date": 10},
    "country_count": {"date": 10, "country": 50},
    "region_count": {"date": 10, "region": 50},
}
