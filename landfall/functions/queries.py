"""Queries that show each column function's output alongside the raw values from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import decode, sas_date, split_piece, whole_number
from landfall.functions.user import convert_columns, date_of_day_count
from landfall.operators.cleaning import project
from landfall.sources.inputs import read_input
from landfall.star import Star
from landfall.star.facts import VISA_PURPOSES, with_port_record_counts


def converted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's SAS day counts and the corresponding dates."""
    date_columns = {
        "arrival_date": sas_date("arrdate"),
        "departure_date": sas_date("depdate"),
    }
    return project(
        read_input(spark, data_dir, "arrivals"),
        "cicid",
        "arrdate",
        "depdate",
        **date_columns
    )


def user_function_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert SAS day counts to dates with a Python UDF, as a template for conversions that Spark lacks."""
    day_counts = read_input(spark, data_dir, "arrivals").select(
        "cicid", "arrdate", "depdate"
    )
    return convert_columns(
        day_counts,
        date_of_day_count,
        "date",
        {"arrival_date": "arrdate", "departure_date": "depdate"},
    )


def trimmed_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and trimmed port code."""
    return project(
        read_input(spark, data_dir, "arrivals"),
        "cicid",
        "i94port",
        port="trim(i94port)",
    )


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's coordinates, their first two comma-separated parts and its arrival record count."""
    star = Star.in_folder(spark, data_dir)
    parts = {
        "coordinate_x": split_piece("coordinates", 0),
        "coordinate_y": split_piece("coordinates", 1),
    }
    return with_port_record_counts(
        project(star.inputs.read("airports"), "iata_code", "coordinates", **parts),
        star.records,
    )


def narrowed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw doubles and the downcast values stored in the fact table."""
    return project(
        read_input(spark, data_dir, "arrivals"),
        "cicid",
        "i94cit",
        "biryear",
        "admnum",
        record_id=whole_number("cicid", "int"),
        country_code=whole_number("i94cit", "int"),
        birth_year=whole_number("biryear", "int"),
        admission_number="float(admnum)",
    )


def decoded_purposes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's visa code and its purpose label."""
    arrivals = read_input(spark, data_dir, "arrivals")
    return project(
        arrivals,
        "cicid",
        "i94visa",
        visa_for=decode("i94visa", VISA_PURPOSES, "Unknown"),
    )
