"""Cosine similarity between the rows of a sparse matrix."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import join_summary
from landfall.sources.scratch import materialize

# Pickle the tile multiplication function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_SIDE = 1024


def pairwise_cosine_similarity(
    entries: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Compute cosine similarity for item pairs sharing a feature, given one positive ``weight`` per ``item`` and ``feature``.

    Returns ``item_a`` < ``item_b``, the ``shared`` feature count and the ``similarity``. A self-join would emit one
    row per item pair and feature. Multiplying the matrix by its transpose in tiles of about ``tile_side`` items by
    ``tile_side`` features emits one row per pair and tile instead, and keeps task sizes balanced.
    """
    entries = materialize(entries.select("item", "feature", "weight"), "entries")
    cardinalities = entries.agg(
        F.approx_count_distinct("item"), F.approx_count_distinct("feature")
    ).first()
    num_item_blocks, num_feature_blocks = (
        max(math.ceil(count / tile_side), 1) for count in cardinalities
    )

    norms = entries.groupBy("item").agg(
        F.expr("sqrt(sum(double(weight) * weight)) AS length")
    )
    tiled = (
        join_summary(entries, norms, ["item"])
        .selectExpr(
            "item",
            "feature",
            "weight / length AS weight",
            f"pmod(hash(item), {num_item_blocks}) AS block",
            f"pmod(hash(feature), {num_feature_blocks}) AS stripe",
            f"explode(sequence(0, {num_item_blocks - 1})) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    item_type = entries.schema["item"].dataType.simpleString()
    return (
        tiled.groupBy("low", "high", "stripe")
        .applyInPandas(
            _multiply_tile,
            f"item_a {item_type}, item_b {item_type}, shared bigint, similarity double",
        )
        .groupBy("item_a", "item_b")
        .agg(
            F.expr("sum(shared) AS shared"),
            F.expr("least(sum(similarity), 1D) AS similarity"),
        )
    )


def _multiply_tile(tile: pd.DataFrame) -> pd.DataFrame:
    row_indices, items = pd.factorize(tile["item"], sort=True)
    col_indices, features = pd.factorize(tile["feature"])
    weights = np.zeros((len(items), len(features)))
    weights[row_indices, col_indices] = tile["weight"]
    feature_mask = np.sign(weights)

    low_rows, high_rows = (
        np.unique(row_indices[tile["block"] == tile[side]]) for side in ("low", "high")
    )
    shared_counts = feature_mask[low_rows] @ feature_mask[high_rows].T
    if tile["low"].iat[0] == tile["high"].iat[0]:
        shared_counts = np.triu(shared_counts, 1)
    left, right = shared_counts.nonzero()
    return pd.DataFrame(
        {
            "item_a": items[np.minimum(low_rows[left], high_rows[right])],
            "item_b": items[np.maximum(low_rows[left], high_rows[right])],
            "shared": shared_counts[left, right].astype("int64"),
            "similarity": (weights[low_rows] @ weights[high_rows].T)[left, right],
        }
    )
