"""Landfall: a Spark data lake for border-arrival records.

Monthly SAS deliveries are landed as Parquet, cleaned into a star schema, validated, published and analysed.
Transforms take and return DataFrames. Each package's ``queries`` module exposes them as functions that take a
SparkSession and a data directory.
"""

__version__ = "0.1.0"
