"""Geospatial column expressions. Latitudes and longitudes are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, floor, least, lit, pmod, radians, sin


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether both latitude and longitude are in range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def cell_row(latitude: Column) -> Column:
    """Return the southern edge of a point's one-degree cell. The north pole maps to the top row."""
    return least(floor(latitude), lit(89)).try_cast("int")


def cell_column(longitude: Column) -> Column:
    """Return the western edge of a point's one-degree cell, wrapping at the antimeridian."""
    return (pmod(floor(longitude) % 360 + 180, lit(360)) - 180).cast("int")


def cell_number(row: Column, column: Column) -> Column:
    """Return the grid cell ID, from 0 in the south-west to 64,799 in the north-east."""
    return (row + 90) * 360 + column + 180


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
