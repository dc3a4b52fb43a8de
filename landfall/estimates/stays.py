"""Approximate percentiles of stay length, computed from mergeable per-task quantile summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.star.facts import get_completed_stays

PERCENTS = (25, 50, 75, 90, 99)


def estimate_stay_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTS, rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``stay_days`` for each port and percentile, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "stay_days",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return (
        get_completed_stays(facts)
        .groupBy("iata_code")
        .agg(
            F.expr("count(*) AS stays"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("iata_code", "stays", "explode(estimates) AS (percent, stay_days)")
        .select("iata_code", "percent", "stays", "stay_days")
    )
