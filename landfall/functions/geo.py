"""Distances and grid cells on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in km between two points given in degrees; exactly 0 for identical points."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) "
        f"+ cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def to_grid_cell(lon: str, lat: str, cell_size_km: float) -> Column:
    """Return the ``struct<x, y, z>`` index of the cell containing a point in an Earth-centred cubic grid.

    A 3D grid has no discontinuity at the antimeridian, and its cells do not shrink near the poles.
    """
    axes = {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
    indices = ", ".join(
        f"floor({EARTH_RADIUS_KM / cell_size_km}D * {axis}) AS {name}"
        for name, axis in axes.items()
    )
    return F.expr(f"struct({indices})")
