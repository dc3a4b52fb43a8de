"""Clustering of nearby airports into metropolitan areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.components import connected_components
from landfall.operators.grouping import count_by
from landfall.operators.proximity import join_within_distance
from landfall.session import with_small_splits
from landfall.sources.scratch import materialize


def assign_metro_areas(
    facts: DataFrame, locations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Assign each airport to a metro area and add that area's airport and arrival counts.

    An area is a connected component of the graph that links airports at most ``radius_km`` apart.
    Airports with identical coordinates share one node, so a placeholder location used by thousands generates no pairs
    among them. There are at most 26 ** 3 locations, which bounds the window partitions per node and per area.
    """
    node_expr = "min(bigint(conv(iata_code, 36, 10))) OVER (PARTITION BY longitude, latitude) AS node"
    airports = materialize(
        locations.selectExpr("iata_code", "longitude", "latitude", node_expr),
        "airports",
    )
    nodes = airports.drop("iata_code").distinct()
    edges = (
        join_within_distance(nodes, nodes, radius_km)
        .selectExpr("node AS a", "near_node AS b")
        .filter("a < b")
    )
    with with_small_splits(facts.sparkSession):
        arrival_counts = materialize(count_by(facts, "iata_code"), "arrivals")
    area_window = "OVER (PARTITION BY coalesce(component, node))"
    return (
        airports.join(connected_components(edges), "node", "left")
        .join(arrival_counts, "iata_code", "left")
        .select(
            "iata_code",
            F.expr(f"min(iata_code) {area_window} AS area_code"),
            F.expr(f"count(*) {area_window} AS area_airports"),
            F.expr(f"coalesce(sum(arrivals) {area_window}, 0) AS area_arrivals"),
        )
    )
