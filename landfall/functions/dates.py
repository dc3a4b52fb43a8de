"""Date parsing for SAS day counts and eight-digit strings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.numbers import integer_text

SAS_EPOCH = date(1960, 1, 1)
FIRST_DAY_COUNT = (date.min - SAS_EPOCH).days
LAST_DAY_COUNT = (date.max - SAS_EPOCH).days


def sas_date(days: str) -> Column:
    """Convert days since 1960-01-01 to a date, truncating toward zero; null for NaN or outside years 1 to 9999."""
    return F.expr(
        f"CASE WHEN ({days}) > {FIRST_DAY_COUNT - 1} AND ({days}) < {LAST_DAY_COUNT + 1} "
        f"THEN date_add(DATE '{SAS_EPOCH}', CAST({days} AS INT)) END"
    )


def parse_day_count(text: str) -> Column:
    """Parse a day count exported as an integer string into a double. The exact string ``null`` maps to day zero."""
    return (
        F.when(F.expr(text) == "null", 0).otherwise(integer_text(text)).cast("double")
    )


def sas_date_from_text(text: str) -> Column:
    """Convert a string accepted by :func:`parse_day_count` to a date; null for anything else, such as ``20545.0``."""
    days = parse_day_count(text)
    return F.when(
        days.between(FIRST_DAY_COUNT, LAST_DAY_COUNT),
        F.date_add(F.lit(SAS_EPOCH), days.cast("int")),
    )


def digits_date(text: str, fmt: str) -> Column:
    """Parse exactly eight digits as a date in a format such as ``YYYYMMDD``; null if the date is invalid."""
    year, month, day = (
        f"substr({text}, {fmt.index(part) + 1}, {len(part)})"
        for part in ("YYYY", "MM", "DD")
    )
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A[0-9]{{8}}\z' AND {year} <> '0000' "
        f"THEN try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE) END"
    )


def month_start(date_expr: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.expr(f"trunc({date_expr}, 'month')")
