"""Entry points that run batch jobs on a data folder. Each returns the data it wrote to ``output`` or scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.grouping import count_by
from landfall.plans import exports, vintages
from landfall.plans.catalog import catalog_files
from landfall.plans.refreshing import refresh_dimension
from landfall.session import with_small_splits
from landfall.sources.delimited import AIRPORT_FILE, DEMOGRAPHICS_FILE, parse_lines
from landfall.sources.inputs import Inputs, read_input
from landfall.sources.parquet import save_table
from landfall.sources.scratch import (
    materialize,
    resolve_output_path,
    create_scratch_folder,
)
from landfall.star import Star
from landfall.star.airports import build_airports
from landfall.star.cities import build_cities
from landfall.star.facts import with_port_record_counts
from landfall.star.lake import ARRIVAL_TABLES, Lake


def sas_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming SAS files, reporting readability, record counts, schema drift and duplicates."""
    return catalog_files(read_input(spark, data_dir, "sas_files"))


def arrival_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per port as of each month end, accounting for late-arriving records and revisions."""
    inputs = Inputs.in_folder(spark, data_dir)
    return vintages.build_arrival_vintages(
        inputs.read("arrivals"), inputs.read("arrival_revisions")
    )


def sorted_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full fact table in ascending order of record ID."""
    star = Star.in_folder(spark, data_dir)
    exported = exports.export_sorted(
        star.facts,
        resolve_output_path(spark, output, "sorted_facts"),
        sized_like=star.records,
    )
    # Spark does not guarantee file scan order. The hash lets the sort spread tied rows across partitions.
    return exported.orderBy("sort_position", F.hash(*exported.columns))


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 fact rows by record ID."""
    with with_small_splits(spark):
        preview_df = materialize(
            exports.preview(Star.in_folder(spark, data_dir).facts), "preview"
        )
    # Sort again because row order is not guaranteed when reading a materialized table.
    return exports.preview(preview_df)


def development_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% sample of the raw records, stratified by month and port, for development runs."""
    return exports.build_development_sample(read_input(spark, data_dir, "arrivals"))
