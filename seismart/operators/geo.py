"""Reverse geocoding: the single nearest gazetteer place of each event.

Distance is planar in degrees, ``(lat - plat)^2 + (lon - plon)^2``, with no
wrap at 180 degrees and no distance limit; ties go to the lowest place_id.

Spark has no spatial join, and pairing every event with every place grows
with both tables. Instead the map is cut into tiles that hold about equally
many places each, however dense they are:

1. Events are dealt out by tile and packed, up to some thousand events of one
   tile in a row. Each pack joins one row with the places of its tile and is
   measured against them at once. A tile that holds most events makes many
   packs, which can be split over many tasks.
2. A place of another tile is at least as far away as the tile's nearest edge,
   so a match nearer than that edge is final. The other events are measured
   again, now in every tile that may hold a nearer place. The distance already
   found and the bounds of the tiles' places leave only a few.

The work for an event does not depend on how many places there are. Places are
broadcast only when their number, known before the join, is within a limit;
otherwise both sides shuffle on the tile and adaptive execution splits hot tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from seismart.session import broadcast_or_stored, materialize

# Largest number of places broadcast to every task.
MAX_BROADCAST_PLACE_CELLS = 2_000_000
# Places in a tile, on average.
TILE_PLACES = 512
# Distances held at once while a task measures; so many fit into a core's cache.
DISTANCES = 1 << 16
BEST = StructType([StructField("d2", DoubleType()), StructField("place_id", LongType())])


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True for non-NULL, non-NaN coordinates on the map."""
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def gazetteer_problems(places: DataFrame) -> DataFrame:
    """place_id, problem ('null', 'nan' or 'range') for places with unusable coordinates."""
    lat, lon = F.col("lat"), F.col("lon")
    problem = (
        F.when(lat.isNull() | lon.isNull(), "null")
        .when(F.isnan(lat) | F.isnan(lon), "nan")
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), "range")
    )
    return places.select("place_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def candidate_places(places: DataFrame) -> DataFrame:
    """place_id, lat, lon of usable places; places on the same spot collapse to the lowest id."""
    return (
        places.where(valid_coordinates(F.col("lat"), F.col("lon")))
        .groupBy("lat", "lon")
        .agg(F.min("place_id").alias("place_id"))
    )


def require_places(places: DataFrame) -> int:
    """Number of usable places; an empty gazetteer is an error."""
    n = places.where(valid_coordinates(F.col("lat"), F.col("lon"))).count()
    if n == 0:
        raise ValueError("the gazetteer has no place with usable coordinates")
    return n


class Tiles:
    """The map in bands of latitude, each cut by longitude, with about equally many places in each tile.

    ``souths`` are the latitudes at which a band begins, after the first band, and
    ``wests`` for each band the longitudes at which a tile begins, after its first.
    """

    def __init__(self, souths: np.ndarray, wests: list[np.ndarray]):
        self.souths, self.wests = souths, wests
        self.first = np.cumsum([0, *(len(w) + 1 for w in wests)])
        ends = np.array([-np.inf, *souths, np.inf])
        sizes = np.diff(self.first)
        self.south, self.north = np.repeat(ends[:-1], sizes), np.repeat(ends[1:], sizes)
        self.west = np.concatenate([[-np.inf, *w] for w in wests])
        self.east = np.concatenate([[*w, np.inf] for w in wests])

    def of(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """The tile of each point."""
        band = np.searchsorted(self.souths, lat, "right")
        tile = self.first[band]
        for b in np.unique(band):
            here = band == b
            tile[here] += np.searchsorted(self.wests[b], lon[here], "right")
        return tile

    def edge(self, tile: int, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """Squared distance of points in ``tile`` to its nearest edge."""
        to_lat = np.minimum(lat - self.south[tile], self.north[tile] - lat)
        return np.square(np.minimum(to_lat, np.minimum(lon - self.west[tile], self.east[tile] - lon)))

    def within(self, lat: np.ndarray, lon: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, tile) for every tile that a square around a point touches; ``reach`` is half its side."""
        points, tiles = [], []
        lowest, highest = (np.searchsorted(self.souths, edge, "right") for edge in (lat - reach, lat + reach))
        for band in range(lowest.min(), highest.max() + 1):
            here = np.flatnonzero((lowest <= band) & (band <= highest))
            start, end = (np.searchsorted(self.wests[band], edge[here], "right") for edge in (lon - reach, lon + reach))
            n = end - start + 1
            points.append(np.repeat(here, n))
            tiles.append(np.arange(n.sum()) + np.repeat(self.first[band] + start - (np.cumsum(n) - n), n))
        return np.concatenate(points), np.concatenate(tiles)


def _tile_column(tiles: Tiles, lat: str, lon: str) -> Column:
    @F.arrow_udf("long")
    def tile(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return pa.array(tiles.of(lat.to_numpy(), lon.to_numpy()), pa.int64())

    return tile(lat, lon)


def _cut(candidates: DataFrame, n_spots: int) -> Tiles:
    """Tiles of about ``TILE_PLACES`` places, none of them empty."""
    def starts(column: str, parts: int) -> Column:
        shares = [n / parts for n in range(1, parts)] or [0.0]
        return F.struct(F.min(column).alias("least"), F.percentile_approx(column, shares).alias("starts")).alias("found")

    def distinct(found) -> np.ndarray:
        return np.unique([x for x in found.starts if x > found.least])

    # Degrees of longitude are twice as many, so half as many bands give about square tiles.
    bands = math.ceil(math.sqrt(n_spots / TILE_PLACES / 2))
    souths = distinct(candidates.agg(starts("lat", bands)).first().found)
    band = _tile_column(Tiles(souths, [np.array([])] * (len(souths) + 1)), "lat", "lon")
    found = candidates.groupBy(band.alias("band")).agg(starts("lon", math.ceil(n_spots / TILE_PLACES / bands))).collect()
    return Tiles(souths, [distinct(row.found) for row in sorted(found, key=lambda row: row.band)])


def _packed(points: DataFrame) -> DataFrame:
    """One row for up to a batch of points of the same ``_tile``, each column a list."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile = batch.column("_tile").to_numpy()
            if len(tile):
                start = np.flatnonzero(np.diff(tile, prepend=tile[0] - 1))
                ends = pa.array([*start, len(tile)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, batch.column(name)) for name in others]
                yield pa.RecordBatch.from_arrays([pa.array(tile[start]), *lists], ["_tile", *others])

    others = [name for name in points.columns if name != "_tile"]
    schema = ", ".join(["_tile long", *(f"`{name}` array<{points.schema[name].dataType.simpleString()}>" for name in others)])
    # Rebalanced, so that a tile with most points spreads over many tasks. Dealing by range would compute the points twice, once for its sample.
    dealt = points.hint("rebalance", F.col("_tile")).sortWithinPartitions("_tile")
    return dealt.mapInArrow(pack, schema)


def _nearest_in_tile(points: DataFrame, held: DataFrame, tiles: Tiles) -> DataFrame:
    """The points with ``_best``, the nearest place of their ``_tile``, and ``_final``, whether no other tile can have a nearer one."""
    names = [name for name in points.columns if name != "_tile"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                place = one["_places"].values
                ids, plat, plon = (place.field(name).to_numpy() for name in ("place_id", "lat", "lon"))
                lat, lon = one["_lat"].values.to_numpy(), one["_lon"].values.to_numpy()
                nearest, d2 = np.empty(len(lat), np.int64), np.empty(len(lat))
                step = max(1, DISTANCES // len(ids))
                for start in range(0, len(lat), step):
                    part = slice(start, start + step)
                    dy, dx = lat[part, None] - plat, lon[part, None] - plon
                    dy *= dy
                    dx *= dx
                    dy += dx
                    nearest[part] = dy.argmin(axis=1)  # the first, so of equally near ones the lowest id
                    d2[part] = dy[np.arange(len(dy)), nearest[part]]
                best = pa.StructArray.from_arrays([pa.array(d2), pa.array(ids[nearest])], ["d2", "place_id"])
                final = pa.array(d2 < tiles.edge(one["_tile"].as_py(), lat, lon))
                yield pa.RecordBatch.from_arrays([*(one[name].values for name in names), best, final], [*names, "_best", "_final"])

    schema = points.drop("_tile").schema.add("_best", BEST).add("_final", "boolean")
    return _packed(points).join(held, "_tile").mapInArrow(measure, schema)


def _tiles_in_reach(points: DataFrame, candidates: DataFrame, tiles: Tiles) -> DataFrame:
    """The points, once for every tile that may hold their nearest place; ``_known`` is the distance of a place already found."""
    bounds = candidates.groupBy("_tile").agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).toPandas().sort_values("_tile")
    south, north, west, east = bounds.to_numpy()[:, 1:].T

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, (1 << 20) // len(south))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                lat, lon, known = (part.column(name).to_numpy() for name in ("_lat", "_lon", "_known"))
                # A little more than the distance, as a root is rounded.
                point, tile = tiles.within(lat, lon, np.sqrt(known) * 1.000001)
                to_south, to_north = lat[point] - south[tile], north[tile] - lat[point]
                to_west, to_east = lon[point] - west[tile], east[tile] - lon[point]
                dy, dx = np.maximum(0, -np.minimum(to_south, to_north)), np.maximum(0, -np.minimum(to_west, to_east))
                # A tile has a place on each of its four sides, at the latest at the far end of the nearer one.
                to_south, to_north, to_west, to_east = (np.square(d) for d in (to_south, to_north, to_west, to_east))
                side = np.minimum(
                    np.minimum(to_south, to_north) + np.maximum(to_west, to_east), np.maximum(to_south, to_north) + np.minimum(to_west, to_east)
                )
                most = known.copy()
                np.minimum.at(most, point, side)
                near = dy * dy + dx * dx <= most[point]
                asked = part.select(["_row", "id", "_lat", "_lon"]).take(pa.array(point[near]))
                yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(tile[near], pa.int64())], [*asked.schema.names, "_tile"])

    return points.mapInArrow(reach, points.drop("_known").schema.add("_tile", "long"))


def nearest_place(
    points: DataFrame,
    places: DataFrame,
    id_col: str = "id",
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """id, place_id, dist2: the nearest usable place of every point.

    Points with NULL, NaN or off-map coordinates get NULL place_id and dist2.
    """
    spark = points.sparkSession
    candidates = materialize(candidate_places(places))
    n_spots = candidates.count()
    if n_spots == 0:
        raise ValueError("the gazetteer has no place with usable coordinates")
    tiles = _cut(candidates, n_spots)
    candidates = candidates.withColumn("_tile", _tile_column(tiles, "lat", "lon"))
    held = candidates.groupBy("_tile").agg(F.array_sort(F.collect_list(F.struct("place_id", "lat", "lon"))).alias("_places"))
    held = broadcast_or_stored(held, n_spots, MAX_BROADCAST_PLACE_CELLS)

    pts = points.select(
        F.col(id_col).alias("id"), F.col(lat_col).alias("_lat"), F.col(lon_col).alias("_lon")
    )
    ok = valid_coordinates(F.col("_lat"), F.col("_lon"))
    unplaceable = pts.where(~ok).select(
        "id", F.lit(None).cast("long").alias("place_id"), F.lit(None).cast("double").alias("dist2")
    )
    found = [F.col("_best.place_id").alias("place_id"), F.col("_best.d2").alias("dist2")]
    placeable = pts.where(ok).withColumn("_tile", _tile_column(tiles, "_lat", "_lon"))
    outcome = materialize(_nearest_in_tile(placeable, held, tiles))
    # Ids may repeat, so points are told apart by their row.
    far = outcome.where(~F.col("_final")).select(F.monotonically_increasing_id().alias("_row"), "id", "_lat", "_lon", F.col("_best.d2").alias("_known"))
    again = _nearest_in_tile(_tiles_in_reach(far, candidates, tiles), held, tiles)
    settled = again.groupBy("_row", "id").agg(F.min("_best").alias("_best")).select("id", *found)
    # Stored, since callers may read the result more than once.
    return unplaceable.unionByName(outcome.where("_final").select("id", *found)).unionByName(materialize(settled))


def place_attributes(nearest: DataFrame, places: DataFrame) -> DataFrame:
    """id, place_id, dist2, region, country: admin1 and cc of each point's place, 'unknown' only for NULL."""
    attrs = places.select("place_id", "admin1", "cc")
    return nearest.join(attrs, "place_id", "left").select(
        "id",
        "place_id",
        "dist2",
        F.coalesce(F.col("admin1"), F.lit("unknown")).alias("region"),
        F.coalesce(F.col("cc"), F.lit("unknown")).alias("country"),
    )
