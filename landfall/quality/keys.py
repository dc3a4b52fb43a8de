"""Uniqueness and collision checks for fact table identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import names_where
from landfall.operators.grouping import count_by
from landfall.operators.joins import semi_join_distinct
from landfall.sources.scratch import materialize


def find_duplicate_keys(records: DataFrame, key: str = "cicid") -> DataFrame:
    """Return keys shared by multiple distinct facts, along with the columns that conflict.

    Accepts facts or cleaned records. Most keys are unique, so a first pass over only the key column filters them out.
    For the rest, a column conflicts if its min and max differ or it is null in only some rows. Unlike a distinct
    count, this needs a single aggregation with fixed-size state per key.
    """
    duplicate_keys = (
        count_by(records.dropna(subset=[key]), key, name="records")
        .filter("records > 1")
        .select(key)
    )
    non_key_columns = [name for name in records.columns if name != key]
    conflict_checks = {
        name: F.expr(
            f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in non_key_columns
    }
    return (
        semi_join_distinct(records, materialize(duplicate_keys, "keys"))
        .groupBy(key)
        .agg(
            F.expr("count(*) AS facts"),
            names_where(conflict_checks).alias("differing_columns"),
        )
        .filter("facts > 1")
    )


def find_admission_number_collisions(arrivals: DataFrame) -> DataFrame:
    """Return the values at which distinct admission numbers collide in the fact table's 32-bit float column."""
    admission_numbers = (
        arrivals.filter("admnum >= 1 AND admnum < 1e15")
        .selectExpr("bigint(admnum) AS number")
        .distinct()
    )
    return (
        admission_numbers.groupBy(F.expr("bigint(float(number)) AS stored_number"))
        .agg(
            F.expr("count(*) AS exact_numbers"),
            F.expr("min(number) AS lowest"),
            F.expr("max(number) AS highest"),
        )
        .filter("exact_numbers > 1")
    )
