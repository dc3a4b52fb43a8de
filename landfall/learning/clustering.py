"""Weighted k-means with restarts."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import run_concurrently

_POINTS_PER_TASK = 100_000


def assign_clusters(
    points: DataFrame,
    feature_exprs: Sequence[str],
    k: int,
    restarts: int = 1,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``cluster_id`` (0 to ``k - 1``) to points with a ``weight`` column. The input should be materialized.

    Restarts run concurrently, and the model with the most non-empty clusters is selected, with ties broken by lowest
    training cost. A ``tolerance`` of 0 iterates until assignments stop changing. The result is deterministic.
    """
    position = F.expr(
        f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"
    )
    positions = points.groupBy(position.alias("position")).agg(
        F.expr("sum(weight) AS weight")
    )
    num_positions = positions.count()
    if num_positions <= k:
        centroids = F.lit(sorted(row.position for row in positions.collect())).cast(
            "array<array<double>>"
        )
        return points.withColumn(
            "cluster_id", (F.array_position(centroids, position) - 1).cast("int")
        )

    # Initialization depends on partitioning and row order, so derive both from the positions to keep it deterministic.
    vectors = (
        positions.repartition(math.ceil(num_positions / _POINTS_PER_TASK), "position")
        .sortWithinPartitions("position")
        .select(array_to_vector(F.col("position")).alias("features"), "weight")
    )

    def fit(seed: int, init_steps: int = 2) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            seed=seed,
            initSteps=init_steps,
            tol=tolerance,
            maxIter=200,
        )
        return kmeans.fit(vectors)

    best_model = min(
        run_concurrently(points.sparkSession, fit, range(restarts)), key=_model_sort_key
    )
    if _count_nonempty_clusters(best_model) < k:
        # Initialization favours distant points and can miss nearby ones. At least one step per cluster covers them too.
        best_model = min(
            best_model, fit(restarts, init_steps=2 * k), key=_model_sort_key
        )
    predictions = best_model.transform(
        points.withColumn("features", array_to_vector(position))
    )
    return predictions.selectExpr(*points.columns, "prediction AS cluster_id")


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    return -_count_nonempty_clusters(model), model.summary.trainingCost
