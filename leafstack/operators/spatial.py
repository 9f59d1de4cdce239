"""Spatial joins by great-circle distance."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from leafstack.operators.joins import lookup_join

EARTH_RADIUS_KM = 6371.0
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the haversine distance between two points given in degrees."""
    haversine = f"""
        pow(sin(radians({other_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({other_latitude}))
            * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"""
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def _cube(cell_size_km: float, offset: str = "array(0, 0, 0)") -> Column:
    """Return a point's cell in an Earth-centred 3D grid, which needs no special cases at the poles or date line."""
    axes = (
        "cos(radians(latitude)) * cos(radians(longitude))",
        "cos(radians(latitude)) * sin(radians(longitude))",
        "sin(radians(latitude))",
    )
    cell_indices = (
        f"floor({axis} * {EARTH_RADIUS_KM} / {cell_size_km}) + {offset}[{i}]"
        for i, axis in enumerate(axes)
    )
    return expr(f"array({', '.join(cell_indices)})")


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the sites at most ``radius_km`` away, and add ``distance_km``.

    Both sides have ``latitude`` and ``longitude``; the result keeps those of the site. A point is only compared with
    sites in the same or a neighbouring grid cell that also match the additional join keys in ``on``.
    """
    neighbour_offsets = ", ".join(
        f"array{offset}" for offset in itertools.product((-1, 0, 1), repeat=3)
    )
    exploded_sites = sites.selectExpr(
        "*", f"explode(array({neighbour_offsets})) AS _shift"
    )
    site_cells = exploded_sites.withColumn("_cube", _cube(radius_km, "_shift"))
    point_cells = points.withColumn("_cube", _cube(radius_km)).withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"}
    )
    return (
        lookup_join(point_cells, site_cells.drop("_shift"), ["_cube", *on], how="inner")
        .withColumn(
            "distance_km",
            distance_km("_latitude", "_longitude", "latitude", "longitude"),
        )
        .filter(col("distance_km") <= radius_km)
        .drop("_cube", "_latitude", "_longitude")
    )
