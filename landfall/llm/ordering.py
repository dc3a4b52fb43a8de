"""Running totals, order statistics and sampling without sorting a whole group in one task. DataFrame API only."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from landfall.llm.heaps import with_salt

SKEW_THRESHOLD_ROWS = 100_000

_CELLS_PER_TASK = 2
_BINS = 4096


def with_running_total(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    amount: Column,
    seed: int = 0,
    heap_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each group. Group keys must not be null.

    Row order is pseudorandom and depends only on the seed and the atomic, non-variant columns. Each group is
    range-partitioned on that order, so it is spread across all tasks regardless of size. Rows with more than
    ``heap_rows`` duplicates are salted into buckets of at most that size. Reads the input three times and shuffles it once.
    """
    df = df.drop(output_col)
    atomic_cols = [
        f"row.`{field.name.replace('`', '``')}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    group_keys = [f"group_{i}" for i in range(len(group_cols))]
    bucket_keys = [*group_keys, "cell"]
    bucketed_df = df.select(F.struct("*"), amount.cast("bigint"), *group_cols).toDF(
        "row", "amount", *group_keys
    )
    bucketed_df = bucketed_df.withColumn("order", F.xxhash64(F.lit(seed), *atomic_cols))
    bucketed_df = bucketed_df.withColumn(
        "cell",
        F.shiftright(
            "order", 64 - (_CELLS_PER_TASK * get_shuffle_partitions(df)).bit_length()
        ),
    )
    skewed_keys_df = (
        bucketed_df.groupBy("order")
        .count()
        .filter(F.col("count") > heap_rows)
        .select("order")
    )
    if skewed_keys_df.count():
        # A skewed key's buckets sort consecutively, so the totals do not depend on which duplicate gets which salt.
        salted_bucket = F.expr(
            f"struct(cell, if(salt IS NULL, NULL, `order`) AS heap, salt DIV {heap_rows} AS part)"
        )
        bucketed_df = with_salt(bucketed_df, F.col("order"), skewed_keys_df).withColumn(
            "cell", salted_bucket
        )

    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("amount").alias("amount"))
    offsets_df = totals_df.select(
        *bucket_keys, _sum_preceding(group_keys, ["cell"]).alias("before")
    )
    running_total = F.col("before") + _sum_preceding(
        bucket_keys, ["order", *atomic_cols]
    )
    return bucketed_df.join(offsets_df.hint("shuffle_hash"), bucket_keys).select(
        "row.*", running_total.alias(output_col)
    )


def kth_largest(df: DataFrame, k: int) -> float:
    """Return the exact ``k``-th largest value in a single column of finite doubles, for 1 <= ``k`` <= row count.

    Each pass narrows the search to one histogram bin, so the input should be cheap to rescan.
    """
    df = df.toDF("value")
    low, high = df.agg(F.min("value"), F.max("value")).first()
    while low < high:
        bin_idx = F.floor((F.col("value") - low) / (high - low) * _BINS)
        bins = df.filter(F.col("value").between(low, high)).groupBy(bin_idx)
        for _, low, high, count in sorted(
            bins.agg(F.min("value"), F.max("value"), F.count("*")).collect()
        )[::-1]:
            if k <= count:
                break
            k -= count
    return high


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash of the unique ``key_col``. A pre-filter keeps the sort near that size."""
    random_value = uniform(F.lit(seed), F.col(key_col))
    fraction = (max_rows + 10 * math.sqrt(max_rows) + 30) / max(df.count(), 1)
    return (
        df.filter(random_value < fraction)
        .orderBy(random_value, key_col)
        .limit(max_rows)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(*cols: Column) -> Column:
    """Hash the columns to a deterministic pseudorandom double in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def _sum_preceding(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("amount").over(window) - F.col("amount")
