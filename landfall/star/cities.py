"""The city dimension: demographics joined to airport codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import decimal_text, integer_text
from landfall.operators.cleaning import project
from landfall.operators.grouping import first_per_key

DEMOGRAPHIC_COLUMNS = ("median_age", "total_population", "foreign_born")


def build_cities(demographics_df: DataFrame, iata_cities_df: DataFrame) -> DataFrame:
    """Build the published city dimension by joining to airports on city name. Metrics remain strings.

    State is not part of the join key, so cities with the same name share airports; :func:`match_cities_by_state`
    avoids that. Both sides are deduplicated first, so the join produces no redundant rows.
    """
    cities_df = project(
        demographics_df.filter("city <> ''"),
        "city",
        "state",
        *DEMOGRAPHIC_COLUMNS,
        state_abbr="state_code"
    )
    airports_df = project(
        iata_cities_df.filter("code IS NOT NULL"),
        "city",
        iata_code="code",
        airport_name="name",
    )
    return (
        cities_df.distinct()
        .join(airports_df.distinct(), "city")
        .select(schemas.CITY.names)
    )


def aggregate_city_demographics(demographics_df: DataFrame) -> DataFrame:
    """Return one row per city and state, with the maximum parseable value of each metric."""
    return (
        demographics_df.dropna(subset=["city", "state_code"])
        .groupBy("city", F.col("state_code").alias("state_abbr"))
        .agg(
            F.max(decimal_text("median_age")).alias("median_age"),
            F.max(integer_text("total_population")).alias("total_population"),
            F.max(integer_text("foreign_born")).alias("foreign_born"),
        )
    )


def match_cities_by_state(
    demographics_df: DataFrame, iata_cities_df: DataFrame
) -> DataFrame:
    """Join on city name and state, returning one row per city and airport code with numeric metrics for analysis."""
    airports_df = project(
        iata_cities_df.filter("code IS NOT NULL"),
        "city",
        state_abbr="state",
        iata_code="code",
    ).distinct()
    matched_df = aggregate_city_demographics(demographics_df).join(
        airports_df, ["city", "state_abbr"]
    )
    return matched_df.select("city", "state_abbr", "iata_code", *DEMOGRAPHIC_COLUMNS)


def get_largest_city_per_port(cities_by_state_df: DataFrame) -> DataFrame:
    """Return the most populous city for each airport code, avoiding fan-out when joined to facts."""
    return first_per_key(
        cities_by_state_df,
        "iata_code",
        [F.desc_nulls_last("total_population"), "city", "state_abbr"],
    )
