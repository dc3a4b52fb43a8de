"""Column functions for parsing and converting raw values.

Each takes a column name or SQL expression and returns a Column composed of built-in expressions. Invalid values
yield null instead of raising, regardless of ANSI mode.
"""

from landfall.functions.dates import (
    digits_date,
    month_start,
    sas_date,
    sas_date_from_text,
)
from landfall.functions.geo import great_circle_km
from landfall.functions.numbers import (
    decimal_text,
    integer_text,
    is_zero_text,
    whole_number,
)
from landfall.functions.text import (
    ascii_lower,
    decode,
    names_where,
    split_piece,
    trimmed_or_null,
)

__all__ = [
    "ascii_lower",
    "decimal_text",
    "decode",
    "digits_date",
    "great_circle_km",
    "integer_text",
    "is_zero_text",
    "month_start",
    "names_where",
    "sas_date",
    "sas_date_from_text",
    "split_piece",
    "trimmed_or_null",
    "whole_number",
]
