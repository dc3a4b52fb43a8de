"""Referential integrity checks between the fact table and its dimensions.

Facts are aggregated by join key before being joined to a dimension, so every join here is between small tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import ascii_lower
from landfall.operators.cleaning import project
from landfall.operators.grouping import count_by, combine_counts, with_share
from landfall.operators.spelling import join_within_edit_distance


def find_unmatched_codes(
    facts: DataFrame, airports: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return fact table port and country codes that are missing from the airport, city or country tables."""
    dimension_codes = (
        airports.selectExpr("'airport' AS link", "iata_code AS code")
        .union(cities.selectExpr("'city'", "iata_code"))
        .union(countries.selectExpr("'country'", "string(country_code)"))
    )
    fact_codes = facts.selectExpr(
        "stack(3, 'airport', iata_code, 'city', iata_code, 'country', string(country_code)) AS (link, code)"
    )
    shares = with_share(
        count_by(fact_codes, "link", "code", name="facts"), "link", of="facts"
    )
    return shares.join(dimension_codes, ["link", "code"], "left_anti")


def audit_join_fanout(
    facts: DataFrame, airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return ports whose facts would fan out when joined to airports and cities, with the resulting row counts."""
    tables = {"facts": facts, "airport_rows": airports, "city_rows": cities}
    counts = combine_counts(
        (count_by(df, "iata_code", name=name) for name, df in tables.items()),
        ["iata_code"],
    )
    return counts.filter(
        "iata_code IS NOT NULL AND facts > 0 AND greatest(airport_rows, city_rows) > 1"
    ).selectExpr(
        "*",
        "facts * greatest(airport_rows, 1) * greatest(city_rows, 1) AS combined_rows",
    )


def reconcile_row_counts(
    records: DataFrame, facts: DataFrame, immigrants: DataFrame, countries: DataFrame
) -> DataFrame:
    """Reconcile row counts per port across the cleaned records, the fact table and the immigrant dimension."""
    origin_counts = count_by(facts, "iata_code", "country_code", name="facts")
    fact_counts = origin_counts.join(
        countries.selectExpr("country_code", "true AS listed"), "country_code", "left"
    )
    counts = (
        count_by(records, "iata_code", name="raw_rows"),
        fact_counts.selectExpr(
            "iata_code",
            "facts AS fact_rows",
            "if(listed, 0, facts) AS facts_without_origin",
        ),
        count_by(
            immigrants, F.expr("port_of_entry AS iata_code"), name="immigrant_rows"
        ),
    )
    return combine_counts(counts, ["iata_code"]).selectExpr(
        "iata_code",
        "raw_rows",
        "fact_rows",
        "raw_rows - fact_rows AS repeats_removed",
        "facts_without_origin",
        "immigrant_rows",
    )


def suggest_city_names(
    facts: DataFrame,
    demographics: DataFrame,
    iata_cities: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest the closest name in the same state for airport cities missing from the demographics.

    Includes the number of affected arrivals. Edit distance ignores leading and trailing spaces and ASCII case.
    """
    cities = project(
        demographics, suggested_city="city", state_abbr="state_code"
    ).dropna()
    airport_cities = project(
        iata_cities, iata_code="code", listed_city="city", state_abbr="state"
    ).dropna()
    unmatched = airport_cities.join(
        cities.toDF("listed_city", "state_abbr"),
        ["listed_city", "state_abbr"],
        "left_anti",
    )
    unmatched = unmatched.distinct().withColumn(
        "name", ascii_lower("trim(listed_city)")
    )
    candidates = cities.groupBy(
        "state_abbr", ascii_lower("trim(suggested_city)").alias("candidate")
    ).agg(F.expr("min(suggested_city) AS suggested_city"))
    best_matches = (
        join_within_edit_distance(unmatched, candidates, ["state_abbr"], max_edits)
        .join(candidates, ["state_abbr", "candidate"])
        .groupBy("state_abbr", "name")
        .agg(F.expr("min(struct(distance, suggested_city)) AS best"))
    )
    return (
        unmatched.join(best_matches, ["state_abbr", "name"])
        .join(count_by(facts, "iata_code"), "iata_code", "left")
        .selectExpr(
            *airport_cities.columns,
            "best.suggested_city",
            "best.distance",
            "coalesce(arrivals, 0) AS arrivals"
        )
    )
