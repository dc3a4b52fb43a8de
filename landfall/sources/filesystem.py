"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so they work with the same URIs and credentials as Spark.
"""

import re
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = Location.__new__(Location)
        vars(child).update(
            vars(self),
            path=f"{self.path}/{name}",
            _path=self._as_path(f"{self.path}/{name}"),
        )
        return child

    @property
    def parent(self) -> "Location":
        """The parent directory. The file system root is its own parent."""
        return Location(
            self.spark,
            (
                self._store.makeQualified(self._path).getParent() or self._path
            ).toString(),
        )

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._store.isFile(self._path)

    def is_empty(self) -> bool:
        """Return whether this directory is empty."""
        return len(self._store.listStatus(self._path)) == 0

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this directory."""
        summary = self._store.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def text_columns(self, column_names: Iterable[str]) -> list[str]:
        """Return the given columns that this Parquet file stores as strings. Reads only the footer (no Spark job)."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self.spark._jsc.hadoopConfiguration(), self._path)
        schema = footer.getFileMetaData().getSchema().toString().lower()
        return [name for name in column_names if f" binary {name} " in schema]

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        entries = self._store.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def children(self) -> list["Location"]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        return [self / name for name in self.child_names()]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._store.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory without overwriting. The target must not exist."""
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def move_data_files_into(self, target: "Location") -> None:
        """Move all Spark part files from this directory to ``target`` in one call, without overwriting any files."""
        part_glob = f"{_escape_glob(self.path)}/part-*"
        if not self._store.globStatus(self._as_path(part_glob)):
            return
        target.make_folder()
        args = self.spark.sparkContext._gateway.new_array(
            getattr(self.spark._jvm, "java.lang.String"), 3
        )
        args[0], args[1], args[2] = "-mv", part_glob, _escape_glob(target.path)
        shell = getattr(self.spark._jvm, "org.apache.hadoop.fs.FsShell")(
            self.spark._jsc.hadoopConfiguration()
        )
        if shell.run(args):
            raise OSError(f"cannot move the files of {self.path} to {target.path}")


class UniqueFolder(Location):
    """A uniquely named directory created by this run. These are the only directories the library deletes.

    Names with the same label sort by creation time.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark,
            f"{parent.rstrip('/')}/{label}-{time.time_ns()}-{uuid.uuid4().hex[:12]}",
        )
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._store.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._store.deleteOnExit(self._path)


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
