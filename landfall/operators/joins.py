"""Joins between a large DataFrame and a per-key summary of it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The driver needs about 50 bytes per key to build a broadcast, however well the keys compress.
MAX_BROADCAST_KEYS = 500_000

_BITS_PER_WORD = 64


def with_join_hint(keys_df: DataFrame, key_count: int | None = None) -> DataFrame:
    """Add a shuffle hash hint to the right side of a semi or anti join if it has too many keys to broadcast.

    Spark estimates a column's size from its share of the compressed files, so ten million ids can look like a few
    megabytes. The keys are therefore counted, unless ``key_count`` is given.
    """
    key_count = keys_df.count() if key_count is None else key_count
    return keys_df if key_count <= MAX_BROADCAST_KEYS else keys_df.hint("shuffle_hash")


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key ``summary_df`` to ``df`` using null-safe equality.

    A small summary is broadcast once Spark knows its size. Otherwise both sides are shuffled and Spark splits skewed
    keys, unless the step before or after the join groups by the same key and so shares its shuffle. A null-safe join
    shuffles on derived keys, so only an adjacent null-safe join on the same keys would share that shuffle.
    """
    key_aliases = {key: f"summary_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def semi_join_distinct(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows that match a key in ``keys_df``.

    If the keys are few enough to broadcast, Spark filters first and deduplicates only the matches. Otherwise it
    deduplicates first, so that no task is overloaded with duplicates, which compress too well to be detected as skew.
    """
    return join_summary(df.distinct(), keys_df, keys_df.columns, "left_semi")


def semi_join(
    df: DataFrame, keys_df: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows that match a key, using the same strategy as :func:`anti_join`. Duplicates are preserved."""
    join_keys = keys_df.columns
    if keys_df.count() <= broadcast_keys:
        return df.join(keys_df, join_keys, "left_semi")
    if keys_df.dtypes == df.select(join_keys).dtypes:
        _, df = _split_by_bitmap(df, keys_df, broadcast_keys)
    return df.join(keys_df.hint("shuffle_hash"), join_keys, "left_semi")


def anti_join(
    df: DataFrame, keys_df: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows that match no key in ``keys_df``. Null keys never match.

    If there are too many keys to broadcast, a bitmap of bounded size is broadcast instead. Rows whose bit is unset
    cannot match, so only the remaining rows are shuffled and compared.
    """
    join_keys = keys_df.columns
    if keys_df.count() <= broadcast_keys:
        return df.join(keys_df, join_keys, "left_anti")
    if keys_df.dtypes != df.select(join_keys).dtypes:
        # Skip the bitmap: equal values of different types have different hashes.
        return df.join(keys_df.hint("shuffle_hash"), join_keys, "left_anti")
    unmatched_df, candidates_df = _split_by_bitmap(df, keys_df, broadcast_keys)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df.hint("shuffle_hash"), join_keys, "left_anti")
    )


def _split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches, using a bitmap of ``n_words`` 64-bit words."""
    join_keys = keys_df.columns
    word_idx = F.pmod(F.xxhash64(*join_keys), F.lit(n_words)).alias("_word")
    bit_idx = F.pmod(F.hash(*join_keys), F.lit(_BITS_PER_WORD))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx)
    bitmap = keys_df.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_idx).join(F.broadcast(bitmap), "_word", "left")
    is_unset = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) == 0
    return joined_df.filter(is_unset).select(df.columns), joined_df.filter(
        ~is_unset
    ).select(df.columns)
