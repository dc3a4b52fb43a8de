"""Overwrite a Parquet dataset, or some of its partitions, by swapping in staged folders.

New rows are written once, in their final layout, and renamed into place only when the write is complete. A failure
before that leaves the dataset unchanged. If a run is interrupted between renames, readers load the remaining data from
the staging folder, and the next writer completes the swap.

Replaced data is never deleted. It is archived to ``_history/<name>/retired-<time>`` next to the dataset.
"""

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.sources.filesystem import Location
from landfall.sources.journal import READY_MARKER, Journal

_WHOLE, _PARTITIONS = "whole", "partitions"


class DatasetSwap:
    """Manages staged overwrites of the dataset at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._live = Location(spark, path)
        self._history = self._live.parent / "_history" / self._live.name
        self._journal = Journal(spark, self._history.path, "swap")

    @contextmanager
    def whole(self) -> Iterator[str]:
        """Yield a staging path whose contents replace the entire dataset on success."""
        with self._entry() as entry:
            yield (entry / _WHOLE).path

    @contextmanager
    def partitions(self, folders_to_drop: Iterable[str] = ()) -> Iterator[str]:
        """Yield a staging path, then swap in its partitions and drop any others listed in ``folders_to_drop``."""
        with self._entry() as entry:
            yield (entry / _PARTITIONS).path
            for name in set(folders_to_drop) - set(
                list_partition_folders(entry / _PARTITIONS)
            ):
                (entry / _PARTITIONS / name).make_folder()

    def is_under_way(self) -> bool:
        """Return whether a swap is fully staged but not yet fully applied."""
        return self._ready() is not None

    def read(self, schema: StructType) -> DataFrame:
        """Read the dataset as if any pending swap had already been applied."""
        entry = self._ready()
        if entry and (entry / _PARTITIONS).exists():
            staged_partitions = list_partition_folders(entry / _PARTITIONS)
            live_df = _read_partitions(
                self._live,
                set(list_partition_folders(self._live)) - set(staged_partitions),
                schema,
            )
            return live_df.union(
                _read_partitions(entry / _PARTITIONS, staged_partitions, schema)
            )
        source = entry / _WHOLE if entry and (entry / _WHOLE).exists() else self._live
        return _reorder_columns(
            source.spark.read.schema(schema).parquet(source.path), schema
        )

    def recover(self) -> None:
        """Apply fully staged swaps left by interrupted runs, and abandon partially staged ones."""
        for entry in self._journal.unfinished():
            if (entry / READY_MARKER).exists():
                self._apply(entry)
            self._journal.settle(entry)

    @contextmanager
    def _entry(self) -> Iterator[Location]:
        with self._journal.entry() as entry:
            yield entry
            if pending_entry := self._ready():
                self._apply(pending_entry)
                self._journal.settle(pending_entry)
            (entry / READY_MARKER).touch()
            self._apply(entry)

    def _ready(self) -> Location | None:
        return next(
            (
                entry
                for entry in self._journal.unfinished()
                if (entry / READY_MARKER).exists()
            ),
            None,
        )

    def _apply(self, entry: Location) -> None:
        archive = self._history / f"retired-{time.time_ns()}"
        staged = entry / _PARTITIONS
        if (entry / _WHOLE).exists():
            _swap_folders(entry / _WHOLE, self._live, archive)
        elif staged.exists():
            self._live.make_folder()
            archive.make_folder()
            for name in list_partition_folders(staged):
                _swap_folders(staged / name, self._live / name, archive / name)


def list_partition_folders(dataset: Location) -> list[str]:
    """Return the names of a dataset's partition folders."""
    return [name for name in dataset.child_names() if "=" in name]


def _read_partitions(
    dataset: Location, folder_names: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders of a dataset."""
    paths = [f"{dataset.path}/{name}" for name in folder_names]
    if not paths:
        return dataset.spark.createDataFrame([], schema)
    return _reorder_columns(
        dataset.spark.read.schema(schema)
        .option("basePath", dataset.path)
        .parquet(*paths),
        schema,
    )


def _reorder_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the schema's column order, since Spark puts partition columns last."""
    return df if df.columns == schema.names else df.select(schema.names)


def _swap_folders(staged: Location, live: Location, archive: Location) -> None:
    if live.exists():
        live.move_to(archive)
    if not staged.is_empty():
        staged.move_to(live)
