"""Which earthquakes struck near each place.

Events are first summed up in small cells, so a swarm of any size is one row a
cell. A place takes the summary of every cell that lies wholly within its
radius; only the events of cells on the rim are measured one by one.

Events are numbered from the strongest on, so that a place's strongest event is
the lowest number. Spark sums up numbers in place, while it would have to sort
all pairs of a place and an event to find the least of a longer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.operators.geo import valid_coordinates
from seismart.operators.sphere import AXES, cell, cells_within, great_circle_km, position, straight_km
from seismart.operators.star import ordinal_within

#: Small cells per radius, along one axis.
CELLS_PER_RADIUS = 6


def events_near_places(events: DataFrame, places: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """place_id, earthquakes_count, strongest_id, strongest_mag, last_time of every usable place.

    Events count when at most ``radius_km`` away along the great circle, for
    each place they are near. The strongest has the largest magnitude, then the
    latest time, then the lowest id; NaN magnitudes count but never lead.
    Events with unusable coordinates count nowhere. A place without events gets
    a count of 0 and NULLs.
    """
    reach = straight_km(F.lit(float(radius_km)))
    side = reach / CELLS_PER_RADIUS
    block = reach * 2
    small, large = [f"_{a}" for a in AXES], [f"_block_{a}" for a in AXES]

    has_mag = F.col("mag").isNotNull() & ~F.isnan("mag")
    usable = events.where(valid_coordinates(F.col("latitude"), F.col("longitude"))).select(
        "id", "mag", "latitude", "longitude", "time", F.lit(0).alias("_all"),
        (-F.when(has_mag, F.col("mag"))).alias("_order"), (-F.unix_micros(F.col("time").cast("timestamp"))).alias("_age"),
    )
    ranked = ordinal_within(usable, "_all", ["_order", "_age", "id"], "_rank")
    points = (
        ranked.select("latitude", "longitude", "time", F.when(has_mag, F.col("_rank")).alias("best"), *position(F.col("latitude"), F.col("longitude")))
        .select("latitude", "longitude", "time", "best", *[cell(F.col(a), side).alias(c) for a, c in zip(AXES, small)])
    )
    centre = {a: (F.col(c) + 0.5) * side for a, c in zip(AXES, small)}
    summaries = (
        points.groupBy(*small)
        .agg(F.count("*").alias("n"), F.min("best").alias("best"), F.max("time").alias("last"))
        .select("*", *[cell(centre[a], block).alias(c) for a, c in zip(AXES, large)])
    )

    spots = places.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("place_id", "lat", "lon")
    # From a cell's centre to its corner.
    corner = side * (3 ** 0.5 / 2)
    around = spots.select("*", *position(F.col("lat"), F.col("lon")))
    for axis, column in zip(AXES, large):
        around = around.withColumn(column, F.explode(cells_within(F.col(axis), reach + corner, block)))
    distance = F.sqrt(sum((F.col(a) - centre[a]) * (F.col(a) - centre[a]) for a in AXES))
    near = around.join(summaries, large).withColumn("_km", distance)
    # The reach has a metre of room, which a cell wholly inside must not use.
    inside = F.col("_km") + corner <= reach - 0.002
    whole = near.where(inside).select("place_id", "n", "best", "last")
    measured = (
        near.where(~inside & (F.col("_km") <= reach + corner)).select("place_id", "lat", "lon", *small)
        .join(points, small)
        .where(great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= radius_km)
        .select("place_id", F.lit(1).cast("long").alias("n"), "best", F.col("time").alias("last"))
    )
    found = whole.unionByName(measured).groupBy("place_id").agg(
        F.sum("n").alias("n"), F.min("best").alias("best"), F.max("last").alias("last_time")
    )
    strongest = ranked.select(F.col("_rank").alias("best"), F.col("id").alias("strongest_id"), F.col("mag").alias("strongest_mag"))
    return spots.join(found, "place_id", "left").join(strongest, "best", "left").select(
        "place_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("earthquakes_count"),
        "strongest_id",
        "strongest_mag",
        "last_time",
    )
