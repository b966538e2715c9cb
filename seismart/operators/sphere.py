"""Distances and grid cells on a spherical Earth, as column expressions.

Cells are cubes in space, in kilometres from the Earth's centre, so they need
no special case at the poles or at 180 degrees of longitude: points close to
each other on the sphere are close in space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface by the haversine formula."""
    half_lat = F.sin(F.radians(lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def position(lat: Column, lon: Column) -> list[Column]:
    """The point's coordinates in space, named x, y and z."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [
        (F.cos(phi) * F.cos(lam) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(phi) * F.sin(lam) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(phi) * EARTH_RADIUS_KM).alias("z"),
    ]


def straight_km(surface_km: Column) -> Column:
    """Straight-line distance through the Earth for one along the surface, with a metre of room for rounding."""
    half_turn = F.least(surface_km / (2 * EARTH_RADIUS_KM), F.lit(1.5707963267948966))
    return F.sin(half_turn) * (2 * EARTH_RADIUS_KM) + 0.001


def cell(value: Column, side: Column) -> Column:
    """Number of the cell that holds ``value`` along one axis."""
    return F.floor(value / side).cast("long")


def cells_within(value: Column, reach: Column, side: Column) -> Column:
    """Numbers of all cells that lie within ``reach`` of ``value`` along one axis."""
    return F.sequence(cell(value - reach, side), cell(value + reach, side))
