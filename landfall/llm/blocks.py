"""Partition a corpus into blocks of bounded size, for multi-pass jobs that apply corpus-wide results to each document.

Deduplication needs a corpus-wide lookup for every word, and shuffling one row per word would cost many times the size
of the text. Instead, the texts are shuffled once, every pass within an action reuses that shuffle, and blocks exchange
fingerprints in packed rows, at about four bytes per fingerprint.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.arrays import (
    mark_run_starts,
    from_binary,
    combine_chunks,
    sum_segments,
    to_binary,
)
from landfall.llm.batches import Columns, SchemaExtension, digest, with_positional_names
from landfall.llm.heaps import with_salt

# A task needs about twenty times this much memory. Larger blocks pack more fingerprints into a shuffled row.
BLOCK_BYTES = 4 << 20

_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 2
_PACKED_SCHEMA = "block int, bucket int, keys binary, counts binary"


class Block:
    """The documents of one block, sorted by digest so that the texts have the same order in every pass.

    Among all rows in the corpus with the same text, exactly one is marked as the *original*. ``copies`` holds the size
    of that duplicate group for the original and 0 for the other rows.
    """

    def __init__(self, table: pa.Table):
        self.number = table["block"][0].as_py()
        is_doc = table["copies"].is_null()
        copy_counts = table.select(["digest", "copies"]).filter(pc.invert(is_doc))
        order = pc.sort_indices(table["digest"])
        self.rows = table.take(order.filter(combine_chunks(is_doc.take(order))))
        self.copies = np.zeros(len(self.rows), np.int64)
        original_indices = pc.index_in(
            copy_counts["digest"], combine_chunks(self.rows["digest"])
        )
        self.copies[original_indices.to_numpy()] = copy_counts["copies"].to_numpy()
        self.original = self.copies > 0


class FingerprintCounts:
    """Corpus-wide counts of the fingerprints emitted by one block.

    Fingerprints are identified by their bucket plus 32 more bits. Bucket size does not grow with the corpus, so hash
    collisions inflate about one count in 3,000 at any scale. Counts are never too low and are consistent across blocks.
    """

    def __init__(self, global_counts: pa.Table, num_buckets: int):
        keys, offsets = from_binary(global_counts["keys"], np.uint32)
        bucket_ids = np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        self._addresses = pa.array(bucket_ids << 32 | keys)
        self._counts = np.append(
            from_binary(global_counts["counts"], np.uint32)[0], 0
        ).astype(np.int64)
        self._buckets = num_buckets

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the count of each fingerprint, or 0 if it is below the requested minimum count."""
        indices = pc.index_in(
            pa.array(_addresses(fingerprints, self._buckets)), self._addresses
        )
        return self._counts[indices.fill_null(-1).to_numpy()]


class BlockedCorpus:
    """Documents hash-partitioned by ID and text, so that even a large duplicate group is spread across all blocks.

    Rows that share both ID and text and would overflow a block form a skewed key, and are salted individually.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._docs = docs
        df = with_positional_names(docs)
        row_key = F.xxhash64("doc_id", "text")
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        key_sizes = df.groupBy(row_key.alias("identity")).agg(
            F.sum(row_bytes).alias("bytes"),
            (F.sum(row_bytes) - F.max(row_bytes) > block_bytes).alias("is_heap"),
        )
        total_bytes, has_skew = key_sizes.agg(
            F.sum("bytes"), F.bool_or("is_heap")
        ).first()
        self._count = max(
            (total_bytes or 0) // block_bytes + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        skewed_keys = key_sizes.where("is_heap").select("identity")
        df = (
            with_salt(df, row_key, skewed_keys)
            if has_skew
            else df.withColumn("salt", F.lit(None))
        )
        block_id = F.pmod(
            F.xxhash64("doc_id", "digest", "salt"), F.lit(self._count)
        ).cast("int")
        df = (
            df.withColumn("digest", digest("text"))
            .withColumn("block", block_id)
            .drop("salt")
        )
        copy_counts = df.groupBy("digest").agg(
            F.min("block").alias("block"), F.count("*").alias("copies")
        )
        self._groups = df.unionByName(copy_counts, allowMissingColumns=True).groupBy(
            "block"
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_input`` on the ``block`` column and apply ``func`` to each group."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def map_block(table: pa.Table, side_table: pa.Table) -> pa.Table:
            return pa.table(func(Block(table), side_table), schema=arrow_schema)

        return self._groups.cogroup(side_input.groupBy("block")).applyInArrow(
            map_block, schema
        )

    def annotate(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        added_schema: str,
    ) -> DataFrame:
        """Return the documents with the columns that ``func`` computes from each block and its ``side_input`` rows."""
        extension = SchemaExtension(self._docs, added_schema)

        def annotate_block(table: pa.Table, side_table: pa.Table) -> pa.Table:
            block = Block(table)
            return extension.table(block.rows, func(block, side_table))

        grouped = self._groups.cogroup(side_input.groupBy("block"))
        return grouped.applyInArrow(annotate_block, extension.schema).toDF(
            *extension.names
        )

    def map_with_counts(
        self,
        get_fingerprints: Callable[[Block], np.ndarray],
        min_count: int,
        func: Callable[[Block, FingerprintCounts], Columns],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit fingerprints globally, then apply ``func`` to each block and its counts of at least ``min_count``.

        Counts are pre-aggregated within each block, so a hot fingerprint shuffles at most one entry per block.
        """
        num_buckets = -(-self._count // _BLOCKS_PER_BUCKET)

        def count_fingerprints(table: pa.Table) -> pa.Table:
            block = Block(table)
            return _pack_counts(
                block.number, _addresses(get_fingerprints(block), num_buckets)
            )

        partial_counts = self._groups.applyInArrow(count_fingerprints, _PACKED_SCHEMA)
        global_counts = partial_counts.groupBy("bucket").applyInArrow(
            lambda table: _aggregate_bucket_counts(table, min_count), _PACKED_SCHEMA
        )
        return self.map_with(
            global_counts,
            lambda block, table: func(block, FingerprintCounts(table, num_buckets)),
            schema,
        )


def _addresses(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Scale the upper 32 bits of each fingerprint down to a bucket ID, keeping the lower 32 bits."""
    return ((fingerprints >> 32) * np.uint64(num_buckets)) & np.uint64(
        0xFFFFFFFF00000000
    ) | fingerprints & 0xFFFFFFFF


def _pack_counts(block: int, addresses: np.ndarray) -> pa.Table:
    addresses, counts = np.unique(addresses, return_counts=True)
    bucket_ids = (addresses >> 32).astype(np.int32)
    starts = np.flatnonzero(mark_run_starts(bucket_ids))
    offsets = np.append(starts, len(bucket_ids))
    return pa.table(
        {
            "block": np.full(len(starts), block, np.int32),
            "bucket": bucket_ids[starts],
            "keys": _pack_uint32(addresses, offsets),
            "counts": _pack_uint32(counts, offsets),
        }
    )


def _aggregate_bucket_counts(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Replace one bucket's partial counts with global totals, dropping keys whose total is below ``min_count``."""
    keys, offsets = from_binary(partial_counts["keys"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (indexed_keys & 0xFFFFFFFF).view(np.int64)
    run_offsets = np.append(
        np.flatnonzero(mark_run_starts(indexed_keys >> 32)), len(keys)
    )
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        sum_segments(
            from_binary(partial_counts["counts"], np.uint32)[0][order], run_offsets
        ),
        np.diff(run_offsets),
    )
    frequent_indices = np.flatnonzero(totals >= min_count)
    offsets = np.searchsorted(frequent_indices, offsets)
    result = partial_counts.select(["block", "bucket"]).append_column(
        "keys", _pack_uint32(keys[frequent_indices], offsets)
    )
    result = result.append_column(
        "counts",
        _pack_uint32(np.minimum(totals[frequent_indices], 0xFFFFFFFF), offsets),
    )
    return result.filter(np.diff(offsets) > 0)


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(values.astype(np.uint32), offsets).cast(pa.binary())
