"""Pack document chunks into as few fixed-length training sequences as possible."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.ordering import with_running_total
from landfall.llm.packing_plan import PackingPattern, plan_sequences
from landfall.sources.scratch import materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def pack(chunks_df: DataFrame, capacity: int = 1024, seed: int = 0) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both 0-based with no gaps.

    One global plan is built from the ``length`` histogram, which has at most ``capacity`` rows. Chunks of equal length,
    including duplicate rows, are assigned to the planned slots in pseudorandom order. Empty input returns no rows.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"), "pieces")
    patterns = plan_sequences(
        dict(chunks_df.groupBy("length").count().collect()), capacity
    )
    # Safe to broadcast: the number of placements grows with the capacity, not with the data volume.
    placements_df = F.broadcast(
        chunks_df.sparkSession.createDataFrame(_build_placements(patterns))
    )
    ranked_df = with_running_total(chunks_df, "offset", ["length"], F.lit(1), seed)
    ranked_df = ranked_df.select(
        F.struct("*").dropFields("offset").alias("row"),
        "length",
        F.col("offset").alias("rank"),
    )
    return (
        ranked_df.join(placements_df, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _build_placements(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with the rank range of its chunks and their count per sequence (``times``)."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in lengths.items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * repeats
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            assigned_counts[length],
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        placements, pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )
