"""Cluster ports by their distribution of visa purposes and travel modes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.learning.clustering import assign_clusters
from landfall.session import with_small_splits
from landfall.sources.scratch import materialize
from landfall.star.facts import TRAVEL_MODES, VISA_PURPOSES

SHARE_CONDITIONS = {
    **{purpose.lower(): f"visa = {code}" for code, purpose in VISA_PURPOSES.items()},
    **{mode: f"i94model = {code}" for code, mode in TRAVEL_MODES.items()},
}


def cluster_ports(facts: DataFrame, k: int = 5, min_arrivals: int = 20) -> DataFrame:
    """Return the six ``SHARE_CONDITIONS`` shares and ``cluster_id`` for each port with at least ``min_arrivals``.

    All ports are weighted equally.
    """
    shares = (
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in SHARE_CONDITIONS.items()
    )
    profiles = (
        facts.filter("iata_code IS NOT NULL")
        .groupBy("iata_code")
        .agg(F.expr("count(*) AS arrivals"), *shares)
        .filter(f"arrivals >= {min_arrivals}")
    )
    with with_small_splits(facts.sparkSession):
        points = materialize(profiles, "profiles").withColumn("weight", F.lit(1))
    return assign_clusters(points, list(SHARE_CONDITIONS), k, restarts=3).drop("weight")
