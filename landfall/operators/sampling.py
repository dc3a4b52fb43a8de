"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.distinct import deduplicate_rows
from landfall.operators.joins import join_summary
from landfall.operators.quantiles import build_histogram
from landfall.sources.scratch import materialize

_HASH_BUCKETS = 4096


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` distinct rows in each stratum.

    The rows with the lowest hashes are selected, so the result is independent of input order. Sorting a stratum by
    hash would put all of it in one task. Instead, a first pass counts rows per hash bucket to find each stratum's
    cutoff bucket. The second pass filters out buckets above the cutoff before any shuffle.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # Buckets span twice the sampling fraction. Higher hashes go to an overflow bucket that only small strata need.
    bucket_width = max(2**64 // (one_in * _HASH_BUCKETS), 1)

    def with_hash_bucket(input_df: DataFrame) -> DataFrame:
        row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)
        return input_df.withColumn("ticket", row_hash).withColumn(
            "lot", F.expr(f"least(ticket DIV {bucket_width}, {_HASH_BUCKETS})")
        )

    cutoffs = (
        build_histogram(with_hash_bucket(deduplicate_rows(df)), strata, "lot")
        .withColumn(
            "wanted",
            F.expr(f"(total + {one_in - 1}) DIV {one_in} - (so_far - frequency)"),
        )
        .filter("wanted BETWEEN 1 AND frequency")
        .selectExpr(*strata, "lot AS last_lot", "wanted")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata, "lot").orderBy("ticket", *df.columns)
    )
    return (
        join_summary(with_hash_bucket(df), materialize(cutoffs, "cuts"), strata)
        .filter("lot <= last_lot")
        .distinct()
        .withColumn("place", rank_in_bucket)
        .filter("lot < last_lot OR place <= wanted")
        .select(df.columns)
    )
