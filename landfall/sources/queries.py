"""Queries that run the source readers against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.sources.delimited import AIRPORT_FILE, DEMOGRAPHICS_FILE, parse_lines
from landfall.sources.inputs import read_input


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw arrival records with their declared schema."""
    return read_input(spark, data_dir, "arrivals")


def read_airport_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comma-separated airport file into twelve string columns."""
    return parse_lines(read_input(spark, data_dir, "airport_csv"), AIRPORT_FILE)


def read_demographics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the semicolon-separated demographics file into twelve string columns."""
    return parse_lines(
        read_input(spark, data_dir, "demographics_csv"), DEMOGRAPHICS_FILE
    )
