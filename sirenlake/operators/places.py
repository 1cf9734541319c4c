"""Places on the map: parsed locations, distances, and cells that find everything near a point."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
# "(lat, lon)": two decimal numbers.
LOCATION = r"^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)\z"
_MOST_COLUMNS = 2**31


def latitude(location: str = "Location") -> Column:
    """The first number of a text that reads ``(lat, lon)``, else NULL."""
    return F.regexp_extract(location, LOCATION, 1).try_cast("double")


def longitude(location: str = "Location") -> Column:
    """The second number of a text that reads ``(lat, lon)``, else NULL."""
    return F.regexp_extract(location, LOCATION, 2).try_cast("double")


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * across
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _columns(row: Column, height: float) -> Column:
    """How many cells a row of cells has around the globe.

    A circle as wide as a row is high reaches furthest in longitude near the
    poles, so the row's latitude closest to a pole sets the width of its cells.
    """
    furthest = F.greatest(F.abs(row * height), F.abs((row + 1) * height))
    reach = F.lit(math.sin(min(height, math.pi / 2))) / F.cos(furthest)
    narrow = (furthest < math.pi / 2) & (reach < 1)
    return F.when(narrow, F.floor(2 * math.pi / F.asin(reach))).otherwise(F.lit(1)).cast("long")


def _cell(row: Column, lon: str, height: float, shift: int = 0) -> Column:
    columns = _columns(row, height)
    turn = F.pmod(F.col(lon) / 360, F.lit(1.0))
    column = F.least(F.floor(turn * columns), columns - 1)
    return row * _MOST_COLUMNS + F.pmod(column + shift, columns)


def map_cell(lat: str, lon: str, metres: float) -> Column:
    """The number of the map cell that holds a point; cells are at least ``metres`` wide and high."""
    height = metres * 1.001 / EARTH_RADIUS_M
    return _cell(F.floor(F.radians(lat) / height), lon, height)


def cells_around(lat: str, lon: str, metres: float) -> Column:
    """The cells that hold every point within ``metres`` of this one: its own and up to eight neighbours."""
    height = metres * 1.001 / EARTH_RADIUS_M
    row = F.floor(F.radians(lat) / height)
    return F.array_distinct(F.array(*[_cell(row + i, lon, height, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
