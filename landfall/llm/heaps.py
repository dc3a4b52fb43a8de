"""Salting for skewed keys: rows duplicated so often that any hash partitioning by value would overload a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize


def with_salt(df: DataFrame, key: Column, skewed_keys: DataFrame) -> DataFrame:
    """Add a ``salt`` column: a unique ID if ``key`` is in the single-column ``skewed_keys``, otherwise null.

    Duplicate rows cannot be salted deterministically, so they are materialized to give task retries the same salts.
    """
    skewed_keys = materialize(skewed_keys.toDF("heap"), "heaps")
    join_condition = key == F.col("heap")
    salted = df.join(skewed_keys, join_condition, "left_semi").withColumn(
        "salt", F.monotonically_increasing_id()
    )
    unsalted = df.join(skewed_keys, join_condition, "left_anti")
    return unsalted.unionByName(
        materialize(salted, "heap-rows"), allowMissingColumns=True
    )
