"""Expose the star schema as temporary views for ad hoc SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.star.lake import TABLES

VISA_TYPES_BY_REGION_SQL = """
    SELECT region, visa_type, sum(arrivals) AS arrivals, count(*) AS ports
    FROM (SELECT iata_code, visa_type, count(*) AS arrivals FROM immigration GROUP BY ALL)
    JOIN (SELECT DISTINCT iata_code, region FROM airport WHERE region IS NOT NULL) USING (iata_code)
    GROUP BY ALL
"""


def register_views(load_table: Callable[[str], DataFrame]) -> None:
    """Register the four tables as temp views. Pass ``Lake.read`` for published data or ``Star.table`` for live data."""
    for name in TABLES:
        load_table(name).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, load_table: Callable[[str], DataFrame], statement: str
) -> DataFrame:
    """Run a SQL statement against the ``immigration``, ``immigrant``, ``airport`` and ``city`` views."""
    register_views(load_table)
    return spark.sql(statement)
