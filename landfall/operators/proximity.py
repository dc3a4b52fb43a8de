"""Spatial join on great-circle distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.geo import arc_to_chord_km, great_circle_km, to_grid_cell

# Pad the cell size so that two points exactly at the distance limit are never two cells apart.
_TOLERANCE_KM = 1e-6


def join_within_distance(
    locations: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join each location to the targets within ``radius_km``. Both inputs need ``longitude`` and ``latitude``.

    Target columns are prefixed with ``near_``, and the ``km`` column holds the great-circle distance. An equi-join
    on grid cell limits comparisons to targets in the location's own cell and its 26 neighbours.
    """
    cell = to_grid_cell(
        "longitude", "latitude", arc_to_chord_km(radius_km) + _TOLERANCE_KM
    )
    neighbours = targets.withColumn("cell", cell)
    for axis in "xyz":
        neighbours = neighbours.withColumn(
            axis, F.expr(f"explode(sequence(cell.{axis} - 1, cell.{axis} + 1))")
        )
    neighbours = neighbours.selectExpr(
        *(f"`{name}` AS `near_{name}`" for name in targets.columns), *"xyz"
    )
    return (
        locations.withColumn("cell", cell)
        .select(*locations.columns, "cell.*")
        .join(neighbours, list("xyz"))
        .drop(*"xyz")
        .withColumn(
            "km",
            great_circle_km("longitude", "latitude", "near_longitude", "near_latitude"),
        )
        .filter(F.col("km") <= radius_km)
    )
