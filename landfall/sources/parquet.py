"""Parquet tables with a declared schema and at most one partition column."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from landfall.functions.text import is_in_values
from landfall.operators.dealing import ROWS_PER_TASK, TASK_COLUMN, PartitionPlan
from landfall.operators.distinct import (
    deduplicate_clustered_by,
    deduplicate_rows,
    find_new_rows,
)
from landfall.operators.joins import with_join_hint, semi_join, anti_join
from landfall.session import overriding, with_small_splits
from landfall.sources.filesystem import Location
from landfall.sources.scratch import Workspace, saved_briefly
from landfall.sources.swap import DatasetSwap, list_partition_folders

# Values too long for a folder name go to this placeholder partition, with the original stored in a separate column.
LONG_VALUES = "__LONG_VALUE__"
LONG_VALUE_COLUMN = "long_partition_value"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDER_NAME_BYTES = 255
_BYTES_PER_ESCAPE = 3
# One open writer per partition avoids buffering and sorting a task's rows. Above this limit, Spark sorts the rest.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


def small_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for tables with many small partitions, where file-open overhead dominates.

    By default, Spark would write all partitions from a single task and launch one listing task per partition.
    """
    return {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet dataset at ``path``, optionally partitioned by one column and sorted within files by another.

    Overwrites are written to a staging folder and then swapped in, so they can be derived from the table itself and
    a failure leaves the table intact.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: str | None = None

    def read(self) -> DataFrame:
        """Read all rows with the declared types and column order, including the partition column."""
        swap = self._swap
        partition_col = self.partition_by
        with overriding(self.spark, small_partition_settings(self.spark)):
            if not self._has_text_key or not (
                swap.is_under_way()
                or (self._folder / f"{partition_col}={LONG_VALUES}").exists()
            ):
                return swap.read(self.schema)
            df = swap.read(
                StructType(self.schema.fields[:]).add(LONG_VALUE_COLUMN, StringType())
            )
        # Use two scans instead of one expression to preserve partition pruning.
        is_long = F.col(partition_col).eqNullSafe(LONG_VALUES)
        restored_df = df.filter(is_long).withColumn(
            partition_col, F.col(LONG_VALUE_COLUMN)
        )
        return df.filter(~is_long).union(restored_df).drop(LONG_VALUE_COLUMN)

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self._folder.exists() or self._swap.is_under_way()

    def create(self) -> "ParquetTable":
        """Create the table's folder if it is missing, so that it can be read as an empty table."""
        self._folder.make_folder()
        return self

    def read_partition(self, value: Any) -> DataFrame:
        """Read a single partition, pruning all others."""
        return self.read().filter(F.col(self.partition_by).eqNullSafe(value))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, pruning all others."""
        return self.read().filter(self._in_partitions(self._partitions_of(df)))

    def append(self, df: DataFrame, *, shuffle: bool = True) -> None:
        """Append rows to the table.

        With ``shuffle=False``, each task writes one file per partition value it holds, which suits few partitions.
        """
        self.recover()
        self._write(df, self.path, shuffle=shuffle)

    def append_missing(self, df: DataFrame, *, streamed: bool = False) -> None:
        """Append distinct rows that are not already in the table. Idempotent, even after an interrupted run.

        The metrics needed for the write are observed while the batch is materialized. Computing them from the new rows
        would repeat the comparison against the table. Set ``streamed`` for a micro-batch to save a pass over it.
        """
        self.recover()
        existing_df = self.read()
        observation = Observation()
        is_long = self._is_long() if self._has_text_key else F.lit(False)
        batch_df = deduplicate_rows(df.select(self.schema.names), streamed=streamed)
        batch_df = batch_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(is_long).alias("long_rows"),
        )
        with saved_briefly(batch_df, "additions") as saved_df, with_small_splits(
            saved_df.sparkSession
        ):
            if self._folder.is_empty():
                # Otherwise Spark reads and shuffles the batch's hashes before detecting that the table is empty.
                existing_df = existing_df.limit(0)
            elif self.sort_by:
                existing_df = existing_df.filter(
                    build_pruning_filter(saved_df, self.sort_by)
                )
            new_df = find_new_rows(
                existing_df, saved_df, distinct_count=observation.get["rows"]
            )
            self._write(new_df, self.path, has_long=observation.get["long_rows"] > 0)

    def replace(self, df: DataFrame, *, shuffle: bool = True) -> None:
        """Overwrite the entire table, including stale partitions."""
        with self._swap.whole() as staging_path:
            self._write(df, staging_path, shuffle=shuffle)

    def replace_distinct(
        self, df: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> None:
        """Overwrite the entire table with the distinct rows. Deduplication and the write share one shuffle."""
        partition_col = self.partition_by
        with self._swap.whole() as staging_path:
            for part_df in self._as_filed(df):
                self._save(
                    (
                        deduplicate_clustered_by(part_df, partition_col, rows_per_task)
                        if partition_col
                        else part_df.distinct()
                    ),
                    staging_path,
                )

    def replace_partitions(
        self,
        df: DataFrame,
        vacated: Collection[str | None] = (),
        *,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others whose string values are in ``vacated``."""
        folders = (
            [
                name
                for name in list_partition_folders(self._folder)
                if _parse_partition_value(name) in vacated
            ]
            if vacated
            else []
        )
        with self._swap.partitions(folders) as staging_path:
            self._write(df, staging_path, shuffle=shuffle)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> None:
        """Delete rows matching the non-null keys in ``keys_df`` from all partitions, and insert ``df``.

        Only partitions with deleted or inserted rows are rewritten. The operation is idempotent.
        """
        self.recover()
        existing_df = self.read()
        df = df.select(self.schema.names)
        partition_col = self.partition_by
        with with_small_splits(self.spark):
            matched_df = semi_join(
                existing_df.select(partition_col, *keys_df.columns), keys_df
            ).select(partition_col)
            affected_partitions = self._partitions_of(
                matched_df.union(df.select(partition_col))
            )
            existing_df = existing_df.filter(self._in_partitions(affected_partitions))
            # A rebalance cannot split the output of a single map task, which is often an entire partition here.
            plan = PartitionPlan(
                existing_df.unionByName(df), partition_col, rows_per_task
            )
            repartitioned_df = plan.apply(
                anti_join(existing_df, keys_df).unionByName(df), F.xxhash64(*df.columns)
            )
            self.replace_partitions(
                repartitioned_df.drop(TASK_COLUMN),
                vacated=affected_partitions,
                shuffle=False,
            )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert changes into the table, using ``combine`` to reduce rows to one per key.

        Keys must be non-null and determine the partition. Rows with new keys are appended, and a partition is
        rewritten only if one of its existing rows changes. Idempotent, even after an interrupted run.
        """
        self.recover()
        keys, columns = list(keys), self.schema.names
        with Workspace("merge") as workspace:
            changes_df = workspace.save(combine(changes_df.select(columns)))
            existing_df = self.read_partitions_of(changes_df)
            matched_df = workspace.save(
                existing_df.join(
                    with_join_hint(changes_df.select(keys)), keys, "left_semi"
                ).select(columns)
            )
            matched_keys_df = with_join_hint(matched_df.select(keys))
            merged_df = combine(matched_df.unionByName(changes_df)).select(columns)
            stale_partitions = self._partitions_of(matched_df.subtract(merged_df))
            needs_rewrite = F.coalesce(
                self._in_partitions(stale_partitions), F.lit(False)
            )
            self.append(
                changes_df.filter(~needs_rewrite).join(
                    matched_keys_df, keys, "left_anti"
                )
            )
            if stale_partitions:
                self.replace_partitions(
                    existing_df.join(matched_keys_df, keys, "left_anti")
                    .unionByName(merged_df)
                    .filter(needs_rewrite)
                )

    def merge_small_files(
        self, min_files: int = 16, small_file_bytes: int = 16 << 20
    ) -> None:
        """Compact partitions that have at least ``min_files`` files averaging less than ``small_file_bytes``.

        Larger partitions need more small files to trigger compaction, so the amortized cost per file stays constant.
        """
        sizes = {
            name: (self._folder / name).size()
            for name in list_partition_folders(self._folder)
        }
        to_compact = {
            _parse_partition_value(name)
            for name, (num_files, size) in sizes.items()
            if num_files >= min_files and size < num_files * small_file_bytes
        }
        if to_compact:
            self.replace_partitions(self.read().filter(self._in_partitions(to_compact)))

    def recover(self) -> None:
        """Complete any swap that was interrupted while renaming folders."""
        self._swap.recover()

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _swap(self) -> DatasetSwap:
        return DatasetSwap(self.spark, self.path)

    @property
    def _has_text_key(self) -> bool:
        return (
            bool(self.partition_by)
            and self.schema[self.partition_by].dataType == StringType()
        )

    def _is_long(self) -> Column:
        partition_col = F.col(self.partition_by)
        max_bytes = (
            _MAX_FOLDER_NAME_BYTES - len(self.partition_by) - 1
        ) // _BYTES_PER_ESCAPE
        return partition_col.isNotNull() & (
            (F.octet_length(partition_col) > max_bytes)
            | partition_col.isin(LONG_VALUES, _HIVE_DEFAULT_PARTITION)
        )

    def _partitions_of(self, df: DataFrame) -> set[str | None]:
        """Collect the on-disk partition values of ``df`` as strings. The driver tracks all partitions anyway."""
        partition_col = F.col(self.partition_by)
        value_expr = (
            F.when(self._is_long(), LONG_VALUES).otherwise(partition_col)
            if self._has_text_key
            else partition_col.cast("string")
        )
        return {value for (value,) in df.select(value_expr).distinct().collect()}

    def _in_partitions(self, values: Collection[str | None]) -> Column:
        predicate = is_in_values(
            f"`{self.partition_by}`",
            values,
            self.schema[self.partition_by].dataType.simpleString(),
        )
        return predicate | self._is_long() if LONG_VALUES in values else predicate

    def _as_filed(self, df: DataFrame, has_long: bool | None = None) -> list[DataFrame]:
        """Convert rows to their storage layout, splitting those with long partition values into a second DataFrame.

        If ``has_long`` is ``None``, the partition column is scanned to check for long values.
        """
        df = df.select(self.schema.names)
        partition_col = self.partition_by
        if not self._has_text_key:
            return [df]
        long_df = df.filter(self._is_long())
        if not (long_df.count() if has_long is None else has_long):
            return [df]
        encoded_df = long_df.withColumn(
            LONG_VALUE_COLUMN, F.col(partition_col)
        ).withColumn(partition_col, F.lit(LONG_VALUES))
        return [df.filter(~self._is_long()), encoded_df]

    def _write(
        self,
        df: DataFrame,
        path: str,
        *,
        shuffle: bool = True,
        has_long: bool | None = None,
    ) -> None:
        partition_col = self.partition_by
        for part_df in self._as_filed(df, has_long):
            # Rebalancing clusters rows by partition to limit the file count, but splits skewed partitions across tasks.
            self._save(
                (
                    part_df.hint("rebalance", partition_col)
                    if partition_col and shuffle
                    else part_df
                ),
                path,
                few_partitions=not shuffle,
            )

    def _save(self, df: DataFrame, path: str, *, few_partitions: bool = False) -> None:
        partition_col = self.partition_by
        if not partition_col:
            df.write.parquet(path, "append")
            return
        settings = small_partition_settings(self.spark)
        if self.sort_by:
            df = df.sortWithinPartitions(partition_col, self.sort_by)
        elif few_partitions:
            settings |= _CONCURRENT_WRITER_SETTINGS
        with overriding(df.sparkSession, settings):
            df.write.parquet(path, "append", partition_col)


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and read it back."""
    table = ParquetTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def build_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown filter from the distinct values of a low-cardinality column in ``df``, such as a date."""
    values = [
        value
        for (value,) in df.select(column)
        .distinct()
        .selectExpr(f"string(`{column}`)")
        .collect()
    ]
    return is_in_values(
        f"`{column}`", values, df.schema[column].dataType.simpleString()
    )


def _parse_partition_value(folder_name: str) -> str | None:
    value = unquote(folder_name.partition("=")[2])
    return None if value == _HIVE_DEFAULT_PARTITION else value
