"""Apply NumPy and Arrow functions to a DataFrame's text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from landfall.llm.arrays import lengths_to_offsets, mark_run_starts

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19


def digest(column: Column | str) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash, treating null as the empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(column, F.lit("")), 256), 1, 32))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` bytes of ``text`` each. Individual texts are never split."""
    for batch in batches:
        start_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [
                *np.flatnonzero(mark_run_starts(start_offsets // target_bytes)),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold on to Arrow buffers while other stages run.
    pa.default_memory_pool().release_unused()


def with_positional_names(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns by position to avoid collisions with internal columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


class SchemaExtension:
    """The document schema extended with the columns in ``added_schema``, following ``withColumns`` semantics."""

    def __init__(self, docs: DataFrame, added_schema: str):
        added = {field.name: field for field in StructType.fromDDL(added_schema)}
        existing = zip(docs.columns, with_positional_names(docs).schema)
        fields = [
            (
                name.lower() if name.lower() in added else name,
                added.pop(name.lower(), old),
            )
            for name, old in existing
        ]
        fields += added.items()
        self.names = [name for name, _ in fields]
        self.schema = StructType(
            [StructField(field.name, field.dataType) for _, field in fields]
        )
        self._arrow_schema = to_arrow_schema(self.schema)

    def table(
        self, batch: pa.RecordBatch | pa.Table, added_columns: Columns
    ) -> pa.Table:
        """Build an Arrow table with this schema from a batch with positional column names and the added columns."""
        return pa.table(
            dict(zip(batch.column_names, batch.columns)) | dict(added_columns),
            schema=self._arrow_schema,
        )


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from the document texts, without a shuffle."""
    extension = SchemaExtension(docs, added_schema)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from extension.table(batch, func(batch["text"])).to_batches()

    return (
        with_positional_names(docs)
        .mapInArrow(annotate_batches, extension.schema)
        .toDF(*extension.names)
    )
