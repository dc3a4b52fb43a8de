"""Safe numeric casts for SAS doubles and lookup strings."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of doubles that fit each type after truncation toward zero. NaN sorts above every number, so it fails both.
_RANGE_CHECKS = {
    "int": "({0}) > -2147483649D AND ({0}) < 2147483648D",
    "bigint": "({0}) >= -9223372036854775808D AND ({0}) < 9223372036854775808D",
}


def whole_number(value: str, data_type: Literal["int", "bigint"] = "bigint") -> Column:
    """Cast a double to an integer type, truncating toward zero; null for NaN or overflow.

    A non-ANSI cast would turn NaN into 0, which is a valid country code, and an ANSI cast would fail the job.
    """
    return F.expr(
        f"CASE WHEN {_RANGE_CHECKS[data_type].format(value)} THEN CAST({value} AS {data_type}) END"
    )


def _parse_number(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A\s*{pattern}\s*\z' THEN try_cast({text} AS {data_type}) END"
    )


def integer_text(text: str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint. ``7.0`` and ``12,500`` yield null."""
    return _parse_number(text, "[+-]?[0-9]+", "BIGINT")


def decimal_text(text: str) -> Column:
    """Parse an integer string with an optional fractional part as a double. ``1e3`` and ``NaN`` yield null."""
    return _parse_number(text, r"[+-]?[0-9]+(\.[0-9]+)?", "DOUBLE")


def is_zero_text(text: str) -> Column:
    """Check whether a string parses as the integer 0, such as ``000``."""
    return F.expr(rf"{text} RLIKE r'\A\s*[+-]?0+\s*\z'")
