"""The three warehouse layers as partitioned Parquet tables under one root.

Layout: ``<root>/pdl/raw_earthquakes`` (staging), ``<root>/cl/dim_time``,
``dim_location``, ``dim_magnitude``, ``fact_earthquakes`` (core star schema)
and ``<root>/dm/all_count``, ``country_count``, ``region_count`` (marts).
Every table is partitioned by ``event_date``, so day reads prune to their
directories. Each write makes a new version folder, and the manifest says which
version holds which day (see ``seismart.plans.manifest``). Writes within
``one_step`` become visible together; any other write does by itself. Files of
replaced days stay for readers that have already begun.

A warehouse can sit on top of an existing staging table (``seed_staging``),
such as the history loaded before this warehouse existed; staging then reads
as the seed plus the days loaded here; a day loaded here replaces the seed's.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.errors import AnalysisException

from seismart.operators.days import with_event_date
from seismart.plans.manifest import Entries, Manifest
from seismart.session import materialize
from seismart.sources.committed_files import open_folder
from seismart.schemas import (
    ALL_COUNT_SCHEMA,
    CORE_LENGTH_LIMITS,
    COUNTRY_COUNT_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_MAGNITUDE_SCHEMA,
    DIM_TIME_SCHEMA,
    FACT_SCHEMA,
    LENGTH_LIMITS,
    REGION_COUNT_SCHEMA,
    STAGING_TABLE_SCHEMA,
)


def _with_day(schema: StructType) -> StructType:
    if "event_date" in schema.fieldNames():
        return schema
    return StructType(schema.fields + [StructField("event_date", DateType(), False)])


# layer, table -> on-disk schema (partition column last).
TABLES = {
    "raw_earthquakes": ("pdl", STAGING_TABLE_SCHEMA),
    "dim_time": ("cl", DIM_TIME_SCHEMA),
    "dim_location": ("cl", DIM_LOCATION_SCHEMA),
    "dim_magnitude": ("cl", DIM_MAGNITUDE_SCHEMA),
    "fact_earthquakes": ("cl", FACT_SCHEMA),
    "all_count": ("dm", _with_day(ALL_COUNT_SCHEMA)),
    "country_count": ("dm", _with_day(COUNTRY_COUNT_SCHEMA)),
    "region_count": ("dm", _with_day(REGION_COUNT_SCHEMA)),
}

REJECTED_SCHEMA = "fetch_id long, line_no int, id string, rule string, column_name string, feed_date date"

QUARANTINE_SCHEMA = "object_key string, fetch_id long, line_no int, line string, faults array<string>, feed_date date"
HISTORY_SCHEMA = "mart string, country string, region string, earthquakes_count long, period string, date string"

#: Bloom filters of ids, so exact that a thousand unknown ids hardly ever cause a read.
ID_FILTER = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.fpp#id": "0.00001",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}

LOADS_SCHEMA = "table_name string, version string, row_count long, days array<date>"

CORE_TABLES = ("dim_location", "dim_magnitude", "fact_earthquakes", "dim_time")
MART_TABLES = ("country_count", "region_count", "all_count")
# A day counts as built while dim_time holds it and as published while all_count does.
DONE_MARKS = ("all_count", "dim_time")


def _overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


class Warehouse:
    """Paths, reads and day-partition writes of the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed_staging: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_staging = seed_staging
        self.manifest = Manifest(self.root)
        #: The entries of a step that is not visible to others yet.
        self._pending: Entries | None = None

    @contextmanager
    def one_step(self) -> Iterator[None]:
        """Make all writes of the block visible at once when it ends; if it fails, none of them.

        Within the block this object already reads what it wrote.
        """
        if self._pending is not None:
            raise RuntimeError("one step cannot begin within another")
        number = self.manifest.number()
        self._pending = self.manifest.entries()
        try:
            yield
            self.manifest.replace(self._pending, number)
        finally:
            self._pending = None

    def entries(self) -> Entries:
        """For each table the version folder of each day it holds."""
        return self.manifest.entries() if self._pending is None else self._pending

    def _change(self, table: str, days: dict[dt.date, str | None]) -> None:
        """Let ``table`` hold the days in the given versions, and no longer those without one."""
        number = self.manifest.number()
        entries = self.entries()
        held = entries.get(table, {}) | days
        entries[table] = {day: version for day, version in held.items() if version is not None}
        if self._pending is None:
            self.manifest.replace(entries, number)

    def path(self, table: str) -> str:
        layer, _ = TABLES[table]
        return f"{self.root}/{layer}/{table}"

    def schema(self, table: str) -> StructType:
        return TABLES[table][1]

    def read(self, table: str) -> DataFrame:
        """The table's rows as of now; an empty frame of the right schema if it holds no day."""
        schema = self.schema(table)
        held = self.entries().get(table, {})
        if not held:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path(table)}/version={version}/event_date={day}" for day, version in sorted(held.items())]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders).select(*schema.fieldNames())

    def _read_or_empty(self, path: str, schema: StructType | str, form: str = "parquet") -> DataFrame:
        try:
            return self.spark.read.schema(schema).format(form).load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def staging(self, days: list | None = None) -> DataFrame:
        """Staging as seen by every layer: the seed table plus the days loaded here.

        With ``days``, only those UTC days: the loaded table prunes to their
        partitions, and the seed table gets a time range it can push into its
        scan besides the exact day test.
        """
        loaded = self.read("raw_earthquakes")
        if days is not None:
            loaded = loaded.where(F.col("event_date").isin(days))
        if self.seed_staging is None:
            return loaded
        seed = self.seed_staging
        if days is not None:
            lo, hi = min(days), max(days) + dt.timedelta(days=1)
            seed = seed.where(
                (F.col("time") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("time") < F.lit(hi).cast("timestamp_ntz"))
            )
        seed = with_event_date(seed)
        if days is not None:
            seed = seed.where(F.col("event_date").isin(days))
        replaced = F.broadcast(self.days("raw_earthquakes").withColumnRenamed("day", "event_date"))
        seed = seed.join(replaced, "event_date", "left_anti")
        return seed.select(*STAGING_TABLE_SCHEMA.fieldNames()).unionByName(loaded)

    def write_days(self, df: DataFrame, table: str) -> None:
        """Replace the days present in ``df``; other days stay untouched.

        A small day becomes one file and a huge one several. Rows are counted while
        they are written; ``loads`` lists the counts.
        """
        version = uuid.uuid4().hex
        folder = f"{self.path(table)}/version={version}"
        written = Observation()
        # Counted after the shuffle: a task there counts once, however often it runs.
        rows = df.select(*self.schema(table).fieldNames()).hint("rebalance", F.col("event_date")).observe(written, F.count("*").alias("rows"))
        writer = rows.write.partitionBy("event_date")
        if table == "raw_earthquakes":
            writer = writer.options(**ID_FILTER)
        writer.parquet(folder)
        files = self.spark.read.schema(self.schema(table)).parquet(folder).inputFiles()
        days = {match[1] for file in files if (match := re.search(r"/event_date=(\d+-\d\d-\d\d)/", file))}
        self._log_load({"table_name": table, "version": version, "row_count": written.get.get("rows", 0), "days": sorted(days)})
        self._change(table, {dt.date.fromisoformat(day): version for day in days})

    def _log_load(self, load: dict) -> None:
        system, folder = open_folder(f"{self.root}/loads")
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{load['version']}.json") as file:
            file.write(json.dumps(load).encode())

    def loads(self) -> DataFrame:
        """table_name, row_count, days, days_held: every load, with the rows it wrote and their days.

        ``days_held`` counts the days that the table still takes from this load:
        fewer once later loads replaced some, none if the load never became visible.
        """
        versions = [(table, version) for table, days in self.entries().items() for version in days.values()]
        held = self.spark.createDataFrame(versions, "table_name string, version string").groupBy("table_name", "version").agg(F.count("*").alias("days_held"))
        rows = self._read_or_empty(f"{self.root}/loads", LOADS_SCHEMA, "json").join(held, ["table_name", "version"], "left")
        return rows.select("table_name", "row_count", "days", F.coalesce("days_held", F.lit(0)).alias("days_held"))

    def write_rejected(self, violations: DataFrame) -> None:
        """Replace the report of the feed days present in ``violations``."""
        _overwrite_partitions(violations, f"{self.root}/pdl/rejected_days", "feed_date")

    def rejected(self) -> DataFrame:
        """fetch_id, line_no, id, rule, column_name, feed_date: why days did not load, as of their last attempt."""
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(f"{self.root}/pdl/rejected_days")

    def write_quarantine(self, lines: DataFrame, days: list) -> None:
        """Replace the quarantine of ``days`` with ``lines``; days without lines leave it."""
        path = f"{self.root}/pdl/quarantined_lines"
        held = {r[0] for r in self.quarantine().where(F.col("feed_date").isin(days)).select("feed_date").distinct().collect()}
        lines = materialize(lines)
        _overwrite_partitions(lines, path, "feed_date")
        gone = held - {r[0] for r in lines.select("feed_date").distinct().collect()}
        for day in sorted(gone):
            lines.drop("feed_date").limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/feed_date={day}")

    def quarantine(self) -> DataFrame:
        """feed_date, object_key, fetch_id, line_no, line, faults: raw lines of the rejected days."""
        rows = self._read_or_empty(f"{self.root}/pdl/quarantined_lines", QUARANTINE_SCHEMA)
        return rows.select("feed_date", "object_key", "fetch_id", "line_no", "line", "faults")

    def write_history(self, rows: DataFrame) -> None:
        """Replace the periods present in ``rows``; other weeks and months stay untouched."""
        _overwrite_partitions(rows, f"{self.root}/dm/mart_history", "period", "date")

    def history_days(self) -> tuple[dict[dt.date, str], dict[dt.date, str]]:
        """(shown, current): the versions of each published day's locations that the history was made from, and those held now."""
        entries = self.entries()
        located = entries.get("dim_location", {})
        return entries.get("mart_history", {}), {day: located[day] for day in entries.get("all_count", {}) if day in located}

    def mark_history(self, days: dict[dt.date, str | None]) -> None:
        """Note that the history now shows the given versions of ``days``."""
        self._change("mart_history", days)

    def history(self) -> DataFrame:
        """period, date, mart, country, region, earthquakes_count: the marts by week and month."""
        rows = self._read_or_empty(f"{self.root}/dm/mart_history", HISTORY_SCHEMA)
        return rows.select("period", "date", "mart", "country", "region", "earthquakes_count")

    def clear_days(self, days: list, tables: tuple[str, ...] | None = None) -> None:
        """Take the given days out of ``tables``, by default of all: first those that mark a day as done, staging last."""
        others = [t for t in (*CORE_TABLES, *MART_TABLES) if t not in DONE_MARKS]
        for table in tables or (*DONE_MARKS, *others, "raw_earthquakes"):
            self._change(table, dict.fromkeys(days))

    def declare(self, database_prefix: str = "") -> DataFrame:
        """Register the eight tables in the catalog under databases pdl, cl and dm, with the days they hold.

        Declares types, NOT NULL and text lengths. Returns one row per column:
        layer, table_name, column_name, data_type, nullable, max_length, and of
        the rows held row_count, null_count and longest (characters of the
        longest text). A table already declared for another warehouse is an
        error; give each warehouse its own prefix.
        """
        found = []
        for table, (layer, schema) in TABLES.items():
            limits = LENGTH_LIMITS if table == "raw_earthquakes" else CORE_LENGTH_LIMITS[table]
            types = {f.name: f"varchar({limits[f.name]})" if f.name in limits else f.dataType.simpleString() for f in schema}
            columns = ", ".join(f"`{f.name}` {types[f.name]}{'' if f.nullable else ' NOT NULL'}" for f in schema)
            name = f"`{database_prefix}{layer}`.{table}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database_prefix}{layer}`")
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (event_date) LOCATION '{self.path(table)}'")
            places = " ".join(
                f"PARTITION (event_date = '{day}') LOCATION '{self.path(table)}/version={version}/event_date={day}'"
                for day, version in sorted(self.entries().get(table, {}).items())
            )
            if places:
                self.spark.sql(f"ALTER TABLE {name} ADD {places}")

            # One pass over the table; its single row of measures is then turned into a row per column.
            measures = [
                F.struct(
                    F.lit(f.name).alias("column_name"), F.lit(types[f.name]).alias("data_type"), F.lit(f.nullable).alias("nullable"),
                    F.lit(limits.get(f.name)).cast("int").alias("max_length"), F.count("*").alias("row_count"),
                    F.count(F.when(F.col(f.name).isNull(), 1)).alias("null_count"),
                    (F.max(F.char_length(f.name)) if f.name in limits else F.lit(None).cast("int")).alias("longest"),
                )
                for f in schema
            ]
            rows = self.spark.table(name).agg(F.array(*measures).alias("columns"))
            found.append(rows.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline("columns")))
        return reduce(DataFrame.unionByName, found)

    def days(self, table: str) -> DataFrame:
        """day: the days the table holds, from the manifest."""
        return self.spark.createDataFrame([(day,) for day in sorted(self.entries().get(table, {}))], "day date")
