"""Frequent pattern mining over column values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import is_in_values
from landfall.operators.grouping import count_by
from landfall.sources.scratch import materialize


def find_frequent_patterns(
    df: DataFrame, columns: Sequence[str], support_denominator: int
) -> DataFrame:
    """Find all combinations of non-null column values with a support of at least ``1 / support_denominator``.

    Returns the columns, with null as a wildcard, followed by ``pattern_size``, ``matches`` and ``support``. An
    infrequent value cannot be part of a frequent pattern, so such values are set to null before subsets are counted.
    That leaves at most ``support_denominator`` values per column, regardless of the input's cardinality.
    """
    counts = materialize(count_by(df, *columns, name="matches"), "cells")
    total = counts.agg(F.sum("matches")).first()[0] or 1
    support_filter = f"matches * {support_denominator} >= {total}"
    patterns = _sum_matches(
        _explode_subsets(
            _sum_matches(_nullify_rare_values(counts, columns, support_filter)), columns
        )
    )
    return patterns.filter(support_filter).withColumn(
        "support", F.expr(f"matches / {total}")
    )


def _sum_matches(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("matches").columns).agg(
        F.expr("sum(matches) AS matches")
    )


def _nullify_rare_values(
    counts: DataFrame, columns: Sequence[str], support_filter: str
) -> DataFrame:
    string_exprs = [f"string(`{name}`)" for name in columns]
    unpivoted = counts.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (position, value)", "matches"
    )
    frequent_values = [[] for _ in columns]
    for position, value, _ in _sum_matches(unpivoted).filter(support_filter).collect():
        frequent_values[position].append(value)
    return counts.withColumns(
        {
            name: F.when(is_in_values(expr, values), counts[name])
            for name, expr, values in zip(columns, string_exprs, frequent_values)
        }
    )


def _explode_subsets(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into the non-empty subsets of its non-null columns, so that null always means a wildcard."""
    column_bits = {name: 1 << position for position, name in enumerate(columns)}
    non_null_mask = " + ".join(
        f"if(`{name}` IS NULL, 0, {bit})" for name, bit in column_bits.items()
    )
    pattern_exprs = (
        f"if(subset & {bit} > 0, `{name}`, NULL) AS `{name}`"
        for name, bit in column_bits.items()
    )
    return (
        counts.selectExpr(
            "*",
            f"{non_null_mask} AS filled",
            f"explode(sequence(1, {sum(column_bits.values())})) AS subset",
        )
        .filter("subset & filled = subset")
        .selectExpr(*pattern_exprs, "bit_count(subset) AS pattern_size", "matches")
    )
