"""The traveller dimension: arrivals enriched with country of origin and visa purpose labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import decode, integer_text
from landfall.operators.cleaning import project
from landfall.operators.distinct import deduplicate_rows
from landfall.operators.joins import join_summary
from landfall.star.facts import VISA_PURPOSES


def visa_purpose() -> Column:
    """Map a fact's visa code to its purpose label."""
    return decode("visa", VISA_PURPOSES, "Unknown")


def parse_country_codes(country_codes_df: DataFrame) -> DataFrame:
    """Return ``country_code`` and ``country`` for lookup rows with a parseable code."""
    parsed_df = project(
        country_codes_df, country_code=integer_text("i94cit"), country="country"
    )
    return parsed_df.filter("country_code IS NOT NULL")


def build_country_lookup(country_codes_df: DataFrame) -> DataFrame:
    """Return the first name in sort order for each country code, avoiding fan-out when joined to facts."""
    return (
        parse_country_codes(country_codes_df)
        .groupBy("country_code")
        .agg(F.min("country").alias("country"))
    )


def immigrant_rows(
    records_df: DataFrame, country_codes_df: DataFrame, *, all_origins: bool = False
) -> DataFrame:
    """Join cleaned records or facts to every name for their country code, keeping duplicates.

    Records with a null or unmatched code are dropped unless ``all_origins`` is set, which also adds the
    ``country_code`` and ``origin_listed`` columns.
    """
    origins_df = project(
        parse_country_codes(country_codes_df),
        "country_code",
        country_of_origin="nullif(country, '')",
        listed="true",
    )
    joined_df = join_summary(
        records_df,
        origins_df.distinct(),
        ["country_code"],
        "left" if all_origins else "inner",
    )
    enriched_df = joined_df.withColumnRenamed("iata_code", "port_of_entry").withColumn(
        "visa_for", visa_purpose()
    )
    extra_cols = (
        ["country_code", "listed IS NOT NULL AS origin_listed"] if all_origins else []
    )
    return enriched_df.selectExpr(*schemas.IMMIGRANT.names, *extra_cols)


def build_immigrants(
    records_df: DataFrame, country_codes_df: DataFrame, *, all_origins: bool = False
) -> DataFrame:
    """Deduplicate the output of :func:`immigrant_rows`. The input need not be distinct, which saves a shuffle."""
    return deduplicate_rows(
        immigrant_rows(records_df, country_codes_df, all_origins=all_origins)
    )
