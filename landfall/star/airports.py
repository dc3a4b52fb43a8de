"""The airport dimension and numeric airport coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import decimal_text, split_piece
from landfall.operators.cleaning import project
from landfall.operators.grouping import first_per_key

# The dimension accepts any code starting with an uppercase letter. A well-formed code is three uppercase letters.
ACCEPTED_CODE_PATTERN = "^[A-Z]"
IATA_CODE_PATTERN = r"\A[A-Z]{3}\z"


def build_airports(
    airports_df: DataFrame, code_pattern: str = ACCEPTED_CODE_PATTERN
) -> DataFrame:
    """Return distinct airports matching ``code_pattern``, with coordinates split into two untrimmed strings."""
    return project(
        airports_df.filter(F.col("iata_code").rlike(code_pattern)),
        airport_name="name",
        region="iso_region",
        muncipality="municipality",
        iata_code="iata_code",
        coordinate_x=split_piece("coordinates", 0),
        coordinate_y=split_piece("coordinates", 1),
    ).distinct()


def build_airport_locations(airports_df: DataFrame) -> DataFrame:
    """Return one name, region and valid coordinate pair per well-formed IATA code (at most 26 ** 3 rows).

    If several airports share a code, keep the one with the smallest identifier.
    """
    valid_df = (
        airports_df.filter(F.col("iata_code").rlike(IATA_CODE_PATTERN))
        .withColumns(
            {"x": split_piece("coordinates", 0), "y": split_piece("coordinates", 1)}
        )
        .withColumns({"longitude": decimal_text("x"), "latitude": decimal_text("y")})
        .filter("abs(longitude) <= 180 AND abs(latitude) <= 90")
    )
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("ident", "name", "iso_region", "longitude", "latitude")
    ]
    return first_per_key(valid_df, "iata_code", sort_order).selectExpr(
        "iata_code",
        "name AS airport_name",
        "iso_region AS region",
        "longitude",
        "latitude",
    )
