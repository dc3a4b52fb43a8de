"""Entry points that train and apply the models on a data directory.

Trained models are saved under ``output``, or in scratch space by default. Every run saves a new version.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from landfall.learning import (
    anomalies,
    city_regression,
    destination,
    forecast,
    port_kinds,
    segments,
    stay_length,
    visa_purpose,
)
from landfall.learning.features import make_version_path
from landfall.sources.parquet import save_table
from landfall.sources.scratch import resolve_output_path
from landfall.star import Star


def predict_visa_purpose(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on arrivals before October and predict visa purpose probabilities for later arrivals."""
    facts = Star.in_folder(spark, data_dir).facts
    return visa_purpose.predict_later(
        facts,
        make_version_path(resolve_output_path(spark, output, "visa_purpose_model")),
    )


def predict_stay_length(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on arrivals before October and predict the length of stay for later arrivals."""
    facts = Star.in_folder(spark, data_dir).facts
    return stay_length.predict_later(
        facts,
        make_version_path(resolve_output_path(spark, output, "stay_length_model")),
    )


def impute_destination_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on arrivals before October and predict the destination state for later arrivals and where it is missing."""
    facts = Star.in_folder(spark, data_dir).facts
    return destination.impute(
        facts,
        make_version_path(resolve_output_path(spark, output, "destination_model")),
    )


def forecast_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each port's daily arrivals for the last four weeks of the year, alongside the actual counts."""
    return forecast.forecast_ports(Star.in_folder(spark, data_dir).facts)


def cluster_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ports into five clusters by their distribution of visa purposes and travel modes."""
    return port_kinds.cluster_ports(Star.in_folder(spark, data_dir).facts)


def city_arrivals_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each city's arrivals with those predicted from its demographics. Print and save the coefficients."""
    star = Star.in_folder(spark, data_dir)
    cities, coefficients = city_regression.fit_city_arrivals(
        star.facts, star.cities_by_state
    )
    print(f"coefficients for ln(arrivals): {coefficients}", file=sys.stderr)
    coefficients_df = spark.createDataFrame(
        list(coefficients.items()), "term string, coefficient double"
    )
    save_table(
        coefficients_df,
        resolve_output_path(spark, output, "city_regression_coefficients"),
    )
    return cities


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every arrival to one of eight named traveller segments."""
    star = Star.in_folder(spark, data_dir)
    return segments.segment_travellers(star.facts, star.countries)


def traveller_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each traveller segment by origin, age, purpose, season and length of stay."""
    star = Star.in_folder(spark, data_dir)
    return segments.profile_segments(star.facts, star.countries)


def unusual_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each fact from the field least consistent with the rest of the record."""
    return anomalies.score_records(Star.in_folder(spark, data_dir).facts)
