"""Mainshocks and their aftershocks, by windows in time and distance.

The larger an earthquake, the longer and farther its window reaches. An event
inside the window of a higher-ranking mainshock is an aftershock, and windows
of aftershocks do not count, so each answer depends on those of larger events.

Strong events are rare but reach far, so they are settled first, by levels of
magnitude. The mainshocks of a level take their aftershocks out of all weaker
events, and only what is left meets the next level. An event's first link is
the one that counts, as its level outranks the later ones.

Rounds settle a level without going through its events one by one. In each round
every open event that no open, higher-ranking event reaches is a mainshock, and
the open events in the new mainshocks' windows are aftershocks. The rest stay
open. The highest-ranking open event is always settled, so the rounds end.

Events meet over cells in space and time, sized by class of magnitude. Most
events of a swarm are reached by the highest-ranking event of their cell, which
is one row a cell; only the others are compared with the cell's other events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.operators.geo import valid_coordinates
from seismart.operators.sphere import AXES, cell, cells_within, great_circle_km, position, straight_km
from seismart.session import broadcast_if_at_most, materialize

DAY_MICROS = 86_400_000_000.0
#: Half magnitudes; events beyond either end share the end's cell size.
LOWEST_CLASS, HIGHEST_CLASS = -6, 19
KEY = ["_class", "_cx", "_cy", "_cz", "_ct"]
#: Each level holds the strongest events up to one in so many.
LEVELS = (512, 64, 8, 2, 1)
#: Largest number of mainshocks whose windows are broadcast, some ten cells each.
MAX_BROADCAST_MAINSHOCKS = 50_000


def window_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), mag * 0.1238 + 0.983)


def window_days(mag: Column) -> Column:
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, mag * 0.032 + 2.7389).otherwise(mag * 0.5409 - 0.547))


def _sides(mag_class: Column) -> tuple[Column, Column]:
    """Side of a class's cells in km and in microseconds: twice its largest window."""
    top = (mag_class + 1) / 2
    return window_km(top) * 2, F.pow(F.lit(10.0), F.least(top, F.lit(6.5)) * 0.5409 - 0.547) * (2 * DAY_MICROS)


def _levels(sizes: dict[int, int]) -> list[list[int]]:
    """The classes of magnitude by level, strongest first; ``sizes`` has the number of events of each class."""
    levels: dict[int, list[int]] = {}
    total, stronger = sum(sizes.values()), 0
    for mag_class in sorted(sizes, reverse=True):
        stronger += sizes[mag_class]
        levels.setdefault(next(one_in for one_in in LEVELS if stronger * one_in <= total), []).append(mag_class)
    return list(levels.values())


def _reach(events: DataFrame, last_micros: int) -> DataFrame:
    """The events as ``by``, once for every cell of their class that their window touches."""
    km_side, time_side = _sides(F.col("mag_class"))
    mag = -F.col("order")
    out = events.select("*", window_km(mag).alias("km"), (window_days(mag) * DAY_MICROS).alias("span"))
    until = F.least(F.col("micros") + F.col("span"), F.lit(float(last_micros)))
    out = out.select(
        F.struct("order", "micros", "id", "latitude", "longitude", "km", "span").alias("by"),
        *position(F.col("latitude"), F.col("longitude")), "km", km_side.alias("_side"), F.col("mag_class").alias("_class"),
        F.explode(F.sequence(cell(F.col("micros"), time_side), cell(until, time_side))).alias("_ct"),
    )
    for axis in AXES:
        out = out.withColumn(f"_c{axis}", F.explode(cells_within(F.col(axis), straight_km(F.col("km")), F.col("_side"))))
    return out.select("by", *KEY)


def _probes(events: DataFrame, classes: list[int]) -> DataFrame:
    """The events, once for each class that can outrank them, with their cell in it."""
    higher = F.filter(F.array(*[F.lit(c) for c in classes]), lambda c: c >= F.col("mag_class"))
    km_side, time_side = _sides(F.col("_class"))
    placed = events.select("*", *position(F.col("latitude"), F.col("longitude")))
    return placed.withColumn("_class", F.explode(higher)).select(
        "id", "order", "micros", "latitude", "longitude", "_class",
        *[cell(F.col(a), km_side).alias(f"_c{a}") for a in AXES],
        cell(F.col("micros"), time_side).alias("_ct"),
    )


def _reached(probes: DataFrame, by: DataFrame) -> DataFrame:
    """Pairs of an event and a higher-ranking one whose window holds it."""
    outranks = F.struct("by.order", "by.micros", "by.id") < F.struct("order", "micros", "id")
    waited = F.col("micros") - F.col("by.micros")
    km = great_circle_km(F.col("by.latitude"), F.col("by.longitude"), F.col("latitude"), F.col("longitude"))
    return probes.join(by, KEY).where(outranks & (waited >= 0) & (waited <= F.col("by.span")) & (km <= F.col("by.km")))


def _mainshocks_among(events: DataFrame, classes: list[int], last_micros: int) -> DataFrame:
    """The mainshocks of one level, of whose events no mainshock of a stronger level reaches any."""
    still_open, found = events, []
    while not still_open.isEmpty():
        reach, probes = _reach(still_open, last_micros), _probes(still_open, classes)
        leaders = reach.groupBy(*KEY).agg(F.min("by").alias("by"))
        free = materialize(still_open.join(_reached(probes, leaders).select("id").distinct(), "id", "left_anti"))
        blocked = _reached(_probes(free, classes), reach).select("id").distinct()
        new = materialize(free.join(blocked, "id", "left_anti"))
        found.append(new)
        settled = _reached(probes, _reach(new, last_micros)).select("id").unionByName(new.select("id")).distinct()
        still_open = materialize(still_open.join(settled, "id", "left_anti"))
    return reduce(DataFrame.unionByName, found, events.limit(0))


def mainshocks(events: DataFrame) -> DataFrame:
    """id, mainshock_id: for an aftershock its highest-ranking mainshock, for a mainshock its own id.

    Rank goes by magnitude, then earlier time, then lower id. Events without a
    finite magnitude, a time or usable coordinates are mainshocks without a
    window.
    """
    mag = F.col("mag")
    usable = F.coalesce(
        valid_coordinates(F.col("latitude"), F.col("longitude")) & (F.abs(mag) < float("inf")) & F.col("time").isNotNull(),
        F.lit(False),
    )
    still_open = materialize(
        events.where(usable).select(
            "id", (-mag).alias("order"), F.unix_micros(F.col("time").cast("timestamp")).alias("micros"), "latitude", "longitude",
            F.greatest(F.least(F.floor(mag * 2), F.lit(HIGHEST_CLASS)), F.lit(LOWEST_CLASS)).cast("int").alias("mag_class"),
        )
    )
    classes = still_open.groupBy("mag_class").agg(F.count("*").alias("n"), F.max("micros").alias("last")).collect()
    last_micros = max((c.last for c in classes), default=0)
    settled = [events.where(~usable).select("id", F.col("id").alias("mainshock_id"))]
    for level in _levels({c.mag_class: c.n for c in classes}):
        in_level = F.col("mag_class").isin(level)
        main = materialize(_mainshocks_among(still_open.where(in_level), level, last_micros))
        reach = broadcast_if_at_most(_reach(main, last_micros), main.count(), MAX_BROADCAST_MAINSHOCKS)
        after = _reached(_probes(still_open, level), reach).groupBy("id").agg(F.min("by").getField("id").alias("mainshock_id"))
        after = materialize(after)
        settled += [main.select("id", F.col("id").alias("mainshock_id")), after]
        still_open = materialize(still_open.where(~in_level).join(after.select("id"), "id", "left_anti"))
    return reduce(DataFrame.unionByName, settled)
