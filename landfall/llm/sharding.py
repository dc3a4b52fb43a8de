"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to its highest-scoring shard. A score depends only on the key, the shard index and the shard's
weight, so adding a shard or raising its weight only moves records into it, and lowering its weight only moves them out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.ordering import uniform, with_running_total


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for the key. Shards receive keys in proportion to their weight; weight 0 disables a shard.

    Keys are hashed as strings, so an id keeps its shard when its type is widened. Null is treated as a regular key, and
    ties are broken by the lowest shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )
    hashes = F.array_repeat(F.xxhash64(key.cast("string")), len(weights))
    exp_samples = F.transform(
        hashes, lambda key_hash, shard: -F.log(uniform(key_hash, shard))
    )
    scores = F.zip_with(
        F.lit([float(weight) for weight in weights]),
        exp_samples,
        lambda weight, sample: weight / sample,
    )
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def assign_shards(
    df: DataFrame, weights: Sequence[float], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` within that shard.

    ``seed`` sets the pseudorandom slot order but does not affect shard assignment. Rows with the same key, including
    duplicate rows, share a shard and get distinct slots. Empty input returns no rows.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key_col), weights))
    return with_running_total(sharded_df, "slot", ["shard"], F.lit(1), seed)


def find_reassigned_rows(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key_col: str = "doc_id",
) -> DataFrame:
    """Return the rows that move from ``shard`` to a different ``new_shard`` when the weights change."""
    shard_cols = {
        "shard": shard_for_key(F.col(key_col), old_weights),
        "new_shard": shard_for_key(F.col(key_col), new_weights),
    }
    return df.withColumns(shard_cols).filter("shard <> new_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to a new path as Parquet, partitioned by shard. Each shard is written by multiple tasks."""
    file_idx = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_idx).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )
