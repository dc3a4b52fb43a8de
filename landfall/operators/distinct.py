"""Deduplication with minimal shuffling, in tasks whose size stays bounded as the table grows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.dealing import ROWS_PER_TASK, TASK_COLUMN, PartitionPlan
from landfall.operators.joins import with_join_hint

_SAMPLES_PER_TASK = 128
# Sentinel hash for all rows that are not hot (heavily duplicated).
_OTHER_ROWS_KEY = 0


def deduplicate_rows(
    df: DataFrame, rows_per_task: int = ROWS_PER_TASK, *, streamed: bool = False
) -> DataFrame:
    """Deduplicate a batch, which may be ``streamed``, in a single shuffle. The rows are counted eagerly."""
    return merge_duplicates(df, {}, rows_per_task=rows_per_task, streamed=streamed)


def deduplicate_clustered_by(
    df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate rows in a single shuffle, clustering each ``key`` into as few tasks as its row count allows.

    This layout suits a write partitioned by the same key.
    """
    return merge_duplicates(df, {}, key, rows_per_task)


def merge_duplicates(
    df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    key: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    *,
    counts: DataFrame | None = None,
    streamed: bool = False,
) -> DataFrame:
    """Merge rows that differ only in the ``agg_funcs`` columns, applying each column's aggregate, such as min or sum.

    Rows are counted and hash-partitioned before aggregation, since Spark would otherwise hold all distinct rows of an
    input split in memory. Only rows with too many duplicates for one task are pre-aggregated on the map side.

    Pass each key's ``row_count`` as ``counts`` to skip the counting scan. Even counting a ``streamed`` batch computes
    all of its columns, so counting and hot-row detection share a single pass.
    """
    row_hash = F.xxhash64(*df.drop(*agg_funcs).columns)
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(input_df.drop(*agg_funcs).columns).agg(*aggregates)
            if agg_funcs
            else input_df.distinct()
        )

    hash_counts = (
        _find_hot_hashes(df, row_hash, rows_per_task, count_rest=True)
        if streamed
        else None
    )
    plan = PartitionPlan(
        df,
        key,
        rows_per_task,
        counts=counts,
        size=sum(hash_counts.values()) if streamed else None,
    )
    if not key and not plan.splits_a_key:
        return deduplicate(df)
    if plan.splits_a_key and (
        hot_hashes := set(hash_counts or _find_hot_hashes(df, row_hash, rows_per_task))
        - {_OTHER_ROWS_KEY}
    ):
        df = df.filter(~row_hash.isin(hot_hashes)).unionByName(
            deduplicate(df.filter(row_hash.isin(hot_hashes)))
        )
    return deduplicate(plan.apply(df, row_hash)).drop(TASK_COLUMN)


def _find_hot_hashes(
    df: DataFrame, row_hash: Column, max_copies: int, *, count_rest: bool = False
) -> dict[int, int]:
    """Find row hashes that occur about ``max_copies / 2`` times or more. The estimate affects balance, never results.

    Returns the sampled count of each hash. With ``count_rest``, all other rows are counted under ``_OTHER_ROWS_KEY``.
    """
    fraction = min(_SAMPLES_PER_TASK / max_copies, 1.0)
    is_hot = F.col("count") > fraction * max_copies / 2
    if not count_rest:
        return dict(
            df.sample(fraction, seed=0)
            .groupBy(row_hash)
            .count()
            .filter(is_hot)
            .collect()
        )
    hashes = df.select(
        F.when(F.rand(seed=0) < fraction, row_hash)
        .otherwise(_OTHER_ROWS_KEY)
        .alias("hash")
    )
    group_key = F.when(is_hot, F.col("hash")).otherwise(_OTHER_ROWS_KEY)
    return dict(
        hashes.groupBy("hash").count().groupBy(group_key).sum("count").collect()
    )


def find_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, *, distinct_count: int | None = None
) -> DataFrame:
    """Return the distinct incoming rows not in ``existing_df``. Materialize ``incoming_df`` so it is cheap to count.

    Existing rows are first semi-joined to the incoming row hashes. If the hashes are few enough to broadcast, the size
    of any later shuffle depends only on the incoming rows, however large ``existing_df`` is.

    If ``incoming_df`` is already deduplicated, pass its row count as ``distinct_count`` to skip a scan and a shuffle.
    """
    incoming_df, row_hash = incoming_df.select(existing_df.columns), F.xxhash64(
        *existing_df.columns
    ).alias("_hash")
    hashes = with_join_hint(incoming_df.select(row_hash), distinct_count)
    candidates_df = (
        existing_df.select("*", row_hash)
        .join(hashes, "_hash", "left_semi")
        .drop("_hash")
    )
    if distinct_count is None:
        return incoming_df.subtract(candidates_df)
    # Alias the tables rather than their columns: each renamed hashed column doubles Spark's planning work.
    join_condition = F.expr(
        " AND ".join(f"new.`{name}` <=> old.`{name}`" for name in incoming_df.columns)
    )
    return incoming_df.alias("new").join(
        candidates_df.alias("old"), join_condition, "left_anti"
    )
