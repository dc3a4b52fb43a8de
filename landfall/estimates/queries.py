"""Approximate aggregation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.estimates.admissions import AdmissionSketches
from landfall.estimates.routes import find_frequent_routes
from landfall.estimates.stays import estimate_stay_quantiles
from landfall.sources.inputs import read_input
from landfall.sources.scratch import resolve_output_path
from landfall.star import Star


def approx_distinct_admissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate monthly and year-to-date distinct admission numbers per port."""
    sketches = AdmissionSketches(
        spark, resolve_output_path(spark, output, "admission_sketches")
    )
    sketches.add_months(read_input(spark, data_dir, "arrivals"))
    return sketches.estimates()


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of stay length per port."""
    return estimate_stay_quantiles(Star.in_folder(spark, data_dir).facts)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of the raw records with a complete route."""
    return find_frequent_routes(read_input(spark, data_dir, "arrivals"))
