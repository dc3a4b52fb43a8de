"""Entry points that run the data quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from landfall.quality import keys, links, profiles
from landfall.sources.inputs import read_input
from landfall.sources.scratch import resolve_output_path
from landfall.star import Star


def complete_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with no null or NaN fields."""
    return read_input(spark, data_dir, "arrivals").dropna()


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record IDs shared by multiple distinct facts, along with the columns that conflict."""
    return keys.find_duplicate_keys(Star.in_folder(spark, data_dir).records)


def admission_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct admission numbers that collide on the same value in the fact table's float column."""
    return keys.find_admission_number_collisions(
        read_input(spark, data_dir, "arrivals")
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact table port and country codes that are missing from a dimension or lookup."""
    star = Star.in_folder(spark, data_dir)
    return links.find_unmatched_codes(
        star.facts, star.airports, star.cities, star.countries
    )


def star_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ports whose facts would fan out when joined to the airport and city dimensions."""
    star = Star.in_folder(spark, data_dir)
    return links.audit_join_fanout(star.facts, star.airports, star.cities)


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and published row counts per port, showing rows dropped as duplicates or for lacking a country."""
    star = Star.in_folder(spark, data_dir)
    return links.reconcile_row_counts(
        star.records, star.facts, star.immigrants, star.countries
    )


def city_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for airport cities that fail to match the demographics because of case, padding or spelling."""
    star = Star.in_folder(spark, data_dir)
    return links.suggest_city_names(
        star.facts,
        star.inputs.read("city_demographics"),
        star.inputs.read("iata_cities"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing count, distinct count and numeric range of each raw column per reporting month."""
    return profiles.profile_columns(
        read_input(spark, data_dir, "arrivals"), by="i94mon"
    )


def filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filing lag per port and month, which indicates when a month's data is complete."""
    return profiles.compute_filing_lag(read_input(spark, data_dir, "arrivals"))


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month drift in the distribution of ports, origins, visa types and destinations."""
    return profiles.compute_monthly_drift(Star.in_folder(spark, data_dir).facts)
