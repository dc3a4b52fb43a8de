"""Queries that build the star schema tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from landfall.sources.inputs import Inputs, read_input
from landfall.sources.scratch import create_scratch_folder
from landfall.star import views
from landfall.star.facts import build_facts, stage_arrivals
from landfall.star.immigrants import build_immigrants
from landfall.star.lake import Lake
from landfall.star.model import Star


def staged_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with converted dates, trimmed port codes and default values, for exploration."""
    return stage_arrivals(read_input(spark, data_dir, "arrivals"))


def immigration_fact_exact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with exact 64-bit record ids and admission numbers."""
    return build_facts(read_input(spark, data_dir, "arrivals"), exact_ids=True)


def immigrant_dim_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traveller dimension, including arrivals with a null or unmatched country code."""
    star = Star.in_folder(spark, data_dir)
    return build_immigrants(
        star.records, star.inputs.read("country_codes"), all_origins=True
    )


def city_dim_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities joined to airports on name and state, with numeric demographic metrics."""
    return Star.in_folder(spark, data_dir).cities_by_state


def airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name, region and numeric coordinate pair for each well-formed airport code."""
    return Star.in_folder(spark, data_dir).locations


def query_lake(
    spark: SparkSession, data_dir: str, statement: str = views.VISA_TYPES_BY_REGION_SQL
) -> DataFrame:
    """Run SQL against the four star schema tables. By default, count arrivals by airport region and visa type."""
    return views.run_sql(spark, Star.in_folder(spark, data_dir).table, statement)
