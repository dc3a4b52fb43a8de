"""Data marts that let consumers avoid repeated joins and scans of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import month_start
from landfall.operators.grouping import count_by
from landfall.operators.joins import join_summary
from landfall.operators.patterns import find_frequent_patterns
from landfall.sources.scratch import materialize
from landfall.star.cities import get_largest_city_per_port
from landfall.star.facts import MISSING_VALUE, TRAVEL_MODES

CUBE_COLUMNS = ("country_of_origin", "port_of_entry", "visa_for", "gender")
PATTERN_COLUMNS = (
    "country_code",
    "iata_code",
    "State",
    "visa_type",
    "airline",
    "gender",
)


def arrival_cube(immigrants: DataFrame) -> DataFrame:
    """Count arrivals for every grouping set of ``CUBE_COLUMNS``; ``summed_over`` is a bitmask of the rolled-up columns.

    The sixteen grouping sets are expanded from pre-aggregated counts rather than from individual arrivals.
    """
    return (
        count_by(immigrants, *CUBE_COLUMNS)
        .cube(*CUBE_COLUMNS)
        .agg(
            F.expr("int(grouping_id()) AS summed_over"),
            F.expr("sum(arrivals) AS arrivals"),
        )
        .select("summed_over", *CUBE_COLUMNS, "arrivals")
    )


def arrival_patterns(facts: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find frequent itemsets of non-missing ``PATTERN_COLUMNS`` values with support >= ``1 / support_denominator``."""
    items_df = facts.select(*PATTERN_COLUMNS).replace(MISSING_VALUE, None)
    return find_frequent_patterns(
        items_df, PATTERN_COLUMNS, support_denominator
    ).withColumnRenamed("matches", "arrivals")


def state_mode_crosstab(facts: DataFrame) -> DataFrame:
    """Count arrivals per destination state and month, with one column per travel mode."""
    known_modes = ", ".join(map(str, TRAVEL_MODES))
    return facts.groupBy(
        F.expr("State AS destination"),
        month_start("arrival_date").alias("arrival_month"),
    ).agg(
        *(
            F.expr(f"count_if(i94model = {code}) AS by_{mode}")
            for code, mode in TRAVEL_MODES.items()
        ),
        F.expr(f"count_if((i94model IN ({known_modes})) IS NOT TRUE) AS by_other"),
        F.expr("count(*) AS arrivals"),
    )


def wide_arrivals(
    facts: DataFrame,
    countries: DataFrame,
    locations: DataFrame,
    cities_by_state: DataFrame,
) -> DataFrame:
    """Denormalize the fact table with country, airport and city attributes, keeping exactly one row per fact.

    Airports and cities are joined and materialized with one row per port. Spark then knows the size of that table
    before scanning the facts and, if it is small, broadcasts it to avoid shuffling the fact table.
    """
    airports = locations.drop("region")
    cities = get_largest_city_per_port(cities_by_state).selectExpr(
        "iata_code",
        "city AS port_city",
        "state_abbr AS port_state",
        "total_population",
        "foreign_born",
    )
    ports = materialize(airports.join(cities, "iata_code", "full"), "ports")
    return (
        join_summary(
            facts,
            countries.withColumnRenamed("country", "country_of_origin"),
            ["country_code"],
            "left",
        )
        .join(ports, "iata_code", "left")
        .select(*facts.columns, "country_of_origin", *ports.columns[1:])
    )
