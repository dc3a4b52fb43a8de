"""Queries that run individual table-building steps against a data folder.

Use them to debug a table by inspecting the effect of a single transformation on the input data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import integer_text
from landfall.operators.cleaning import fill_nulls, project
from landfall.operators.distinct import deduplicate_rows
from landfall.operators.joins import join_summary
from landfall.sources.inputs import read_input
from landfall.star import Star
from landfall.star.airports import ACCEPTED_CODE_PATTERN
from landfall.star.facts import DEFAULTS, with_port_record_counts
from landfall.star.immigrants import parse_country_codes


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns that pass through to the fact table unconverted, using their published names."""
    return project(
        read_input(spark, data_dir, "arrivals"),
        "cicid",
        i94model="i94mode",
        State="i94addr",
        visa="i94visa",
        visa_type="visatype",
        flight_number="fltno",
        occupation="occup",
        ins_number="insnum",
    )


def records_with_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a non-null port."""
    return read_input(spark, data_dir, "arrivals").filter("i94port IS NOT NULL")


def records_with_accepted_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose uncleaned port code matches the pattern accepted by the airport dimension."""
    return read_input(spark, data_dir, "arrivals").filter(
        F.col("i94port").rlike(ACCEPTED_CODE_PATTERN)
    )


def records_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a null ID."""
    return read_input(spark, data_dir, "arrivals").filter("cicid IS NULL")


def records_with_zero_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose port parses to the integer zero."""
    return read_input(spark, data_dir, "arrivals").filter(integer_text("i94port") == 0)


def records_with_all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that have every star schema join key: ID, country, port and arrival date."""
    return read_input(spark, data_dir, "arrivals").dropna(
        subset=["cicid", "i94cit", "i94port", "arrdate"]
    )


def records_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with missing values filled from the column defaults."""
    return fill_nulls(read_input(spark, data_dir, "arrivals"), DEFAULTS)


def records_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned records to every lookup name for their country code, dropping unmatched records."""
    star = Star.in_folder(spark, data_dir)
    return join_summary(
        star.records,
        parse_country_codes(star.inputs.read("country_codes")).distinct(),
        ["country_code"],
    )


def cities_with_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities joined to airports on name only, with the record count attributed to each pair."""
    star = Star.in_folder(spark, data_dir)
    return with_port_record_counts(star.cities, star.records)


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with exact duplicates removed."""
    return deduplicate_rows(read_input(spark, data_dir, "arrivals"))


def fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count as a single-row DataFrame."""
    return Star.in_folder(spark, data_dir).facts.selectExpr("count(*) AS n")


def records_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort raw records by ascending ID, nulls first. A secondary hash key spreads skewed IDs across partitions."""
    arrivals = read_input(spark, data_dir, "arrivals")
    return arrivals.orderBy(
        "cicid", F.hash("_metadata.file_path", "_metadata.row_index")
    )
