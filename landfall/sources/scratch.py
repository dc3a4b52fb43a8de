"""Scratch space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.filesystem import UniqueFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode, set a temporary one if none is configured."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is removed when the application exits."""
    folder = _new_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of a named result under ``output_dir``, falling back to scratch space.

    Each result gets its own subfolder, so overwriting it never affects other contents of ``output_dir``.
    """
    return f"{output_dir or create_scratch_folder(spark, name)}/{name}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics
    for choosing broadcast joins.
    """
    return _save(rows, create_scratch_folder(rows.sparkSession, label))


class Workspace:
    """Context manager for a job's intermediate tables. Each is deleted on release or when the context exits."""

    def __init__(self, label: str):
        self._label = label
        self._tables: dict[DataFrame, UniqueFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._tables)

    def save(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table belongs to this workspace."""
        folder = _new_folder(rows.sparkSession, self._label)
        try:
            table = _save(rows, folder.path)
        except Exception:
            folder.remove()
            raise
        self._tables[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize rows derived from a saved table, then release that table."""
        new_table = self.save(rows)
        self.release(table)
        return new_table

    def release(self, *tables: DataFrame) -> None:
        """Delete saved tables that are no longer needed."""
        for table in tables:
            self._tables.pop(table).remove()


@contextmanager
def saved_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on context exit so long-running streams do not leak files."""
    with Workspace(label) as workspace:
        yield workspace.save(rows)


def _new_folder(spark: SparkSession, label: str) -> UniqueFolder:
    return UniqueFolder(
        spark, f"{get_checkpoint_folder(spark).rstrip('/')}/landfall", label
    )


def _save(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
