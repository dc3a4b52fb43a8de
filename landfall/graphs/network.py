"""Directed travel graph with edges from origin country to port, port to state, and state back to origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.grouping import count_by
from landfall.operators.pagerank import pagerank
from landfall.star.facts import MISSING_VALUE


def build_travel_edges(facts: DataFrame) -> DataFrame:
    """Build edges weighted by arrival count from the facts that have a port. Node ids look like ``origin:103``."""
    routes = count_by(
        facts.filter("iata_code IS NOT NULL"), "country_code", "iata_code", "State"
    ).selectExpr(
        "'origin:' || country_code AS origin",
        "'port:' || iata_code AS port",
        f"'state:' || nullif(State, '{MISSING_VALUE}') AS state",
        "arrivals",
    )
    edges = routes.selectExpr(
        "stack(3, origin, port, port, state, state, origin) AS (source, target)",
        "arrivals",
    )
    return (
        edges.dropna()
        .groupBy("source", "target")
        .agg(F.expr("sum(arrivals) AS weight"))
    )


def rank_network(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank of every origin, port and state. Scores sum to 1."""
    return pagerank(build_travel_edges(facts), damping).selectExpr(
        "split(node, ':', 2)[0] AS node_type", "split(node, ':', 2)[1] AS node", "score"
    )
