"""Assertions for comparing Spark results with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.sources.inputs import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a table for each input in the data folder."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float values first, so rows that differ only by floating-point error still line up."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values + [
        (math.inf, 1) if value != value else (value, 0)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        if left.is_integer() and right.is_integer():
            return left == right
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as running ``sql`` on the data folder."""
    with connect(data_dir) as connection:
        expected_schema = connection.execute(
            f"DESCRIBE SELECT * FROM (\n{sql})"
        ).fetchall()
        assert result.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in expected_schema
        ]
        assert_same_rows(result, connection.execute(sql).fetchall())
