"""Row-level cleaning transformations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def project(df: DataFrame, *kept: str, **computed: Column | str) -> DataFrame:
    """Select the ``kept`` columns, then one column per keyword, given as a Column, a name or a SQL expression."""
    columns = (
        F.expr(column) if isinstance(column, str) else column
        for column in computed.values()
    )
    return df.select(*kept, *columns).toDF(*kept, *computed)


def fill_nulls(df: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls, and NaN in numeric columns, with per-column defaults.

    Defaults with an incompatible type, such as a string for a date column, are skipped instead of failing the job.
    Defaults for missing columns are also skipped.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    valid_defaults = {
        name: value
        for name, value in defaults.items()
        if isinstance(
            column_types.get(name),
            StringType if isinstance(value, str) else NumericType,
        )
    }
    return df.fillna(valid_defaults) if valid_defaults else df
