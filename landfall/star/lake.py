"""The published star schema: four partitioned Parquet tables under one root."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators.grouping import count_by
from landfall.operators.joins import with_join_hint
from landfall.session import overriding, run_concurrently, with_small_splits
from landfall.sources.filesystem import Location
from landfall.sources.parquet import ParquetTable, small_partition_settings

TABLES = ("immigration", "immigrant", "airport", "city")
ARRIVAL_TABLES = TABLES[:2]

# Partition column for each table.
PARTITIONING = {
    "immigration": "iata_code",
    "immigrant": "country_of_origin",
    "airport": "iata_code",
    "city": "city",
}

_SCHEMAS = {
    "immigration": schemas.IMMIGRATION,
    "immigrant": schemas.IMMIGRANT,
    "airport": schemas.AIRPORT,
    "city": schemas.CITY,
}

# Each partition of the latest revisions table spans 2 ** 20 record ids, so it holds at most that many rows.
_ID_BLOCK_BITS = 20


def latest_revisions_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table holding the latest revision of each record id, partitioned by id range."""
    return ParquetTable(spark, path, schemas.LATEST_REVISIONS, "id_block")


def with_id_block(revisions_df: DataFrame) -> DataFrame:
    """Add the ``id_block`` partition column of :func:`latest_revisions_table`, derived from ``cicid``."""
    return revisions_df.withColumn("id_block", F.shiftright("cicid", _ID_BLOCK_BITS))


class Lake:
    """Reads and writes the tables at ``<root>/<name>``.

    ``partitioning`` overrides the partition column per table. ``{"airport": None, "city": None}`` stores those two as
    one file each instead of thousands of partitions with only a row or two.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitioning: Mapping[str, str | None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitioning = {**PARTITIONING, **(partitioning or {})}

    def table(self, name: str) -> ParquetTable:
        """Return the named table. Arrival files are sorted by date to enable data skipping on date filters."""
        schema = _SCHEMAS[name]
        sort_by = "arrival_date" if "arrival_date" in schema.names else None
        return ParquetTable(
            self.spark, f"{self.root}/{name}", schema, self.partitioning[name], sort_by
        )

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.table(name).read()

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently, leaving the others unchanged. Arrival tables are deduplicated."""

        def overwrite_table(name: str) -> None:
            table = self.table(name)
            (table.replace_distinct if name in ARRIVAL_TABLES else table.replace)(
                tables[name]
            )

        with overriding(
            self.spark, small_partition_settings(self.spark)
        ), with_small_splits(self.spark):
            run_concurrently(self.spark, overwrite_table, tables)

    def extend(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows that are not already in the given tables."""
        with overriding(
            self.spark, small_partition_settings(self.spark)
        ), with_small_splits(self.spark):
            run_concurrently(
                self.spark,
                lambda name: self.table(name).append_missing(tables[name]),
                tables,
            )

    @property
    def revisions(self) -> ParquetTable:
        """The table holding the latest revision of each revised record in this lake."""
        return latest_revisions_table(self.spark, f"{self.root}/merged_revisions")

    def without_revised(self, records_df: DataFrame) -> DataFrame:
        """Filter out cleaned records that are superseded by a merged revision."""
        if not self.revisions.exists():
            return records_df
        return records_df.join(
            with_join_hint(self.revisions.read().select("cicid")), "cicid", "left_anti"
        )

    def with_revisions(self, records_df: DataFrame) -> DataFrame:
        """Return the cleaned records with merged revisions upserted by ``cicid``."""
        if not self.revisions.exists():
            return records_df
        return self.without_revised(records_df).unionByName(
            self.revisions.read().select(records_df.columns)
        )

    def holds(self, *names: str) -> bool:
        """Return whether all named tables are fully written, based on their ``_SUCCESS`` markers."""
        return all(
            Location(self.spark, f"{self.root}/{name}/_SUCCESS").exists()
            for name in names
        )

    def partition_counts(self, names: Iterable[str] = TABLES) -> DataFrame:
        """Return the published ``row_count`` per ``table_name`` and ``partition_value``."""
        partition_exprs = {
            name: f"string({self.partitioning[name] or 'NULL'})" for name in names
        }
        return self._counts(partition_exprs, "partition_value")

    def monthly_counts(self) -> DataFrame:
        """Return the published ``row_count`` of facts and travellers per ``table_name`` and ``arrival_month``."""
        return self._counts(
            dict.fromkeys(ARRIVAL_TABLES, "trunc(arrival_date, 'month')"),
            "arrival_month",
        )

    def table_sizes(self, names: Iterable[str] = TABLES) -> DataFrame:
        """Return each table's row count, partition count and largest partition size, with zeros for empty tables."""
        names = list(names)
        table_names_df = self.spark.range(1).select(
            F.explode(F.lit(names)).alias("table_name")
        )
        return (
            table_names_df.unionByName(
                self.partition_counts(names), allowMissingColumns=True
            )
            .groupBy("table_name")
            .agg(
                F.expr("coalesce(sum(row_count), 0) AS row_count"),
                F.expr("count(row_count) AS partition_count"),
                F.expr("coalesce(max(row_count), 0) AS largest_partition"),
            )
        )

    def _counts(self, group_exprs: Mapping[str, str], group_col: str) -> DataFrame:
        dfs = (
            self.read(name).selectExpr(f"'{name}'", expr)
            for name, expr in group_exprs.items()
        )
        return count_by(
            reduce(DataFrame.union, dfs).toDF("table_name", group_col),
            "table_name",
            group_col,
            name="row_count",
        )
