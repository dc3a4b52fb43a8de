"""Grouped counts and common transformations on them.

The window operators here are meant for aggregated counts, not raw rows: aggregation reduces a hot key to a single row.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str, name: str = "arrivals") -> DataFrame:
    """Count the rows for each key combination present, treating null as a value."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {name}"))


def combine_counts(count_dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine the count columns of several DataFrames by key, using 0 for missing keys. Null keys match each other."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in union_df.columns
        if name not in keys
    )
    return union_df.groupBy(*keys).agg(*sums)


def with_share(counts: DataFrame, *keys: str, of: str = "arrivals") -> DataFrame:
    """Add ``share``: each count as a fraction of its group's total."""
    return counts.withColumn(
        "share", F.expr(f"{of} / sum({of}) OVER (PARTITION BY {', '.join(keys)})")
    )


def top_n_per_group(
    counts: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return counts.withColumn("place", row_number).filter(F.col("place") <= n)


def cumulative_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a window from the first row of each group through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_series(
    counts: DataFrame, keys: Sequence[str], step_col: str, steps: Column
) -> DataFrame:
    """Return one row per group and element of the ``steps`` array, filling missing measures with 0.

    ``counts`` has one row per group and step, and must be filtered to roughly the requested steps: each group is
    collected into a single row, whose size is then bounded by the length of the series.
    """
    measures = [name for name in counts.columns if name not in (*keys, step_col)]
    measures_by_step = F.map_from_entries(
        F.collect_list(F.struct(step_col, F.struct(*measures)))
    )
    return (
        counts.groupBy(*keys)
        .agg(measures_by_step.alias("known"))
        .withColumn(step_col, F.explode(steps))
        .selectExpr(
            *keys,
            step_col,
            *(
                f"coalesce(try_element_at(known, {step_col}).{name}, 0) AS {name}"
                for name in measures
            ),
        )
    )


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark keeps only each task's first row per key before the shuffle, so this is safe on raw rows and hot keys.
    """
    return top_n_per_group(df, key, order_by, 1).drop("place")
