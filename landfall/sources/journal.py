"""Journal of in-progress operations, used by later runs to recover from interrupted ones."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from landfall.sources.filesystem import Location, UniqueFolder

# Marks an entry that is fully written and must be applied.
READY_MARKER = "_READY"
_SETTLED = "_SETTLED"


class Journal:
    """Tracks pending operations of one kind on a dataset. Only one run may write to a dataset at a time.

    Entries are folders under ``<dataset>/_journal``, which Spark's readers skip because of the underscore.
    """

    def __init__(self, spark: SparkSession, dataset_path: str, kind: str):
        self._folder = Location(spark, f"{dataset_path}/_journal")
        self._kind = kind

    @contextmanager
    def entry(self) -> Iterator[Location]:
        """Yield a new entry that is removed if the block succeeds and kept if it fails."""
        entry = UniqueFolder(self._folder.spark, self._folder.path, self._kind)
        yield entry
        entry.remove()

    def unfinished(self) -> list[Location]:
        """Return the unresolved entries left by interrupted runs, oldest first."""
        entries = (
            entry
            for entry in self._folder.children()
            if entry.name.startswith(f"{self._kind}-")
        )
        return [entry for entry in entries if not (entry / _SETTLED).exists()]

    @staticmethod
    def settle(entry: Location) -> None:
        """Mark another run's entry as resolved. Its files are kept for an operator to inspect and clean up."""
        (entry / _SETTLED).touch()
