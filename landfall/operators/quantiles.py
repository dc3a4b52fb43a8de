"""Exact percentiles for low-cardinality columns, such as a duration in days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.grouping import count_by, cumulative_window


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each value's ``frequency`` per group, with the cumulative count ``so_far`` and the group ``total``.

    Counts accumulate in ascending value order. Only distinct values are sorted, regardless of group size.
    """
    return count_by(df, *keys, value_col, name="frequency").withColumns(
        {
            "so_far": F.sum("frequency").over(cumulative_window(keys, value_col)),
            "total": F.sum("frequency").over(Window.partitionBy(*keys)),
        }
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`build_histogram` output to the smallest value whose cumulative share reaches ``percent``."""
    return F.expr(f"min({value_col}) FILTER (WHERE 100 * so_far >= {percent} * total)")
