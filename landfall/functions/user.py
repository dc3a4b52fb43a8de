"""Column conversions using caller-supplied Python UDFs."""

import sys
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from landfall.functions.dates import FIRST_DAY_COUNT, LAST_DAY_COUNT, SAS_EPOCH

# Pickle the example UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def convert_columns(
    df: DataFrame,
    func: Callable[[Any], Any],
    return_type: DataType | str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Apply ``func`` as a scalar UDF; ``columns`` maps each output column name to its source column.

    Values are sent to Python in Arrow batches, with nulls as ``None``. Prefer a built-in expression where one exists.
    """
    convert_udf = F.udf(func, return_type, useArrow=True)
    return df.withColumns(
        {name: convert_udf(source) for name, source in columns.items()}
    )


def date_of_day_count(days: float | None) -> date | None:
    """Convert a SAS day count to a date. Example pure-Python equivalent of :func:`landfall.functions.sas_date`."""
    if days is None or not FIRST_DAY_COUNT - 1 < days < LAST_DAY_COUNT + 1:
        return None
    return date.fromordinal(SAS_EPOCH.toordinal() + int(days))
