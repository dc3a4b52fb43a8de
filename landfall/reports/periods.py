"""Date filters and sequences for a reporting year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_YEAR = 2016


def arrival_year_filter(year: int) -> str:
    """Return a SQL predicate for arrivals in ``year``, written as a range to allow Parquet predicate pushdown."""
    return f"arrival_date BETWEEN DATE '{year:04}-01-01' AND DATE '{year:04}-12-31'"


def date_sequence(year: int, unit: str) -> Column:
    """Return an array column with the start date of every ``day`` or ``month`` in the year."""
    return F.expr(
        f"sequence(DATE '{year:04}-01-01', DATE '{year:04}-12-31', INTERVAL 1 {unit})"
    )
