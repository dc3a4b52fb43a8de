"""Substring deduplication by compacting the corpus's De Bruijn graph.

Every window of ``k`` words is an *edge* from the *node* for its first ``k - 1`` words to the node for its last. A text
is a walk through this graph, and a repeated span is a path whose edges are traversed more than once.

1. Count all edges by fingerprint and drop those that occur only once.
2. Find the *junctions*: nodes whose walks do not all use the same incoming edge and the same outgoing edge.
3. Join the junctions to the walks to split them into nonbranching paths. Every walk follows such a path from end to
   end, so a single join compacts paths of any length without iteration (as in Minkin, Pham and Medvedev, 2017).
4. Compute a digest of the words at each path's source coordinates, and keep paths whose digest is duplicated. This
   filters out false positives from fingerprint collisions.

A source coordinate is a block number and a word index within that block.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    combine_hashes,
    find_segment_indices,
    sum_segments,
    hash_windows,
)
from landfall.llm.batches import Columns
from landfall.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, FingerprintCounts
from landfall.llm.texts import TextBuffer
from landfall.operators.joins import join_summary

_ADDED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, length: bigint>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, even within one document. Whitespace in the remaining ``text`` is preserved. Adds
    ``n_words``, ``n_removed`` and ``removed``, which lists the removed word spans by ``start`` (0-based) and ``length``.

    Every row is returned regardless of its id, and a duplicate row counts as another occurrence of its text. A text
    with fewer words than the window is unchanged; a null text stays null and has no words.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    corpus = BlockedCorpus(docs, block_bytes)
    visits = corpus.map_with_counts(
        lambda block: _GraphWalks(block, window).edges,
        2,
        lambda block, counts: _find_node_visits(block, counts, window),
        "node bigint, turn bigint, block int, word int, goes_on boolean",
    )
    candidates = corpus.map_with(
        _compact_paths(visits, window),
        _paths_to_spans,
        "digest binary, block int, start int, end int",
    )
    duplicate_digests = candidates.groupBy("digest").count().filter("count > 1")
    verified = join_summary(
        candidates, duplicate_digests, ["digest"], "left_semi"
    ).drop("digest")
    return corpus.annotate(
        verified,
        lambda block, spans: _remove_spans(block, spans, window),
        _ADDED_SCHEMA,
    )


def _compact_paths(visits: DataFrame, window: int) -> DataFrame:
    """Return the word range ``[start, end)`` of every traversal of a nonbranching path."""
    junctions = (
        visits.groupBy("node")
        .agg((F.min("turn") != F.max("turn")).alias("branches"))
        .filter("branches")
    )
    splits = join_summary(visits, junctions, ["node"], "left_semi")
    next_split = F.lead("word").over(Window.partitionBy("block").orderBy("word"))
    paths = splits.select(
        "block",
        F.col("word").alias("start"),
        (next_split + window - 1).alias("end"),
        "goes_on",
    )
    return paths.filter("goes_on AND end IS NOT NULL").drop("goes_on")


class _GraphWalks:
    """The node hash at each word of a block, plus the edge hashes of its original texts and their start indices."""

    def __init__(self, block: Block, window: int):
        words = TextBuffer(block.rows["text"]).words()
        self.nodes = hash_windows(words.hashes(), window - 1)
        self.starts = np.flatnonzero(
            words.window_starts(window) & np.repeat(block.original, words.counts)
        )
        self.edges = combine_hashes(self.nodes[:-1], self.nodes[1:])[self.starts]


def _find_node_visits(block: Block, counts: FingerprintCounts, window: int) -> Columns:
    """Return every node visit along a repeated edge. ``turn`` identifies the visit's incoming and outgoing edges."""
    walks = _GraphWalks(block, window)
    is_repeated = counts.of(walks.edges) > 0
    out_edges = np.zeros(len(walks.nodes), np.uint64)
    out_edges[walks.starts[is_repeated]] = walks.edges[is_repeated]
    in_edges = np.roll(out_edges, 1)
    word_indices = np.flatnonzero(in_edges | out_edges)
    incoming = in_edges[word_indices]
    outgoing = out_edges[word_indices]
    # A walk that starts or ends at a node must not match any other, so use its unique coordinate as the turn.
    coordinates = np.uint64(block.number << 32) | word_indices.view(np.uint64)
    return {
        "node": walks.nodes[word_indices].view(np.int64),
        "turn": np.where(
            (incoming != 0) & (outgoing != 0),
            combine_hashes(incoming, outgoing),
            coordinates,
        ).view(np.int64),
        "block": np.full(len(word_indices), block.number),
        "word": word_indices,
        "goes_on": outgoing != 0,
    }


def _paths_to_spans(block: Block, paths: pa.Table) -> Columns:
    words = TextBuffer(block.rows["text"]).words()
    data = words.texts.data.tobytes()
    byte_ranges = zip(
        words.starts[paths["start"].to_numpy()].tolist(),
        words.ends[paths["end"].to_numpy() - 1].tolist(),
    )
    digests = [
        hashlib.sha256(b" ".join(data[start:end].split())).digest()[:16]
        for start, end in byte_ranges
    ]
    return {
        "digest": digests,
        "block": paths["block"],
        "start": paths["start"],
        "end": paths["end"],
    }


def _remove_spans(block: Block, spans: pa.Table, window: int) -> Columns:
    texts = TextBuffer(block.rows["text"])
    words = texts.words()
    # Only one copy of a duplicated text was added to the graph, but all of its windows are repeated.
    is_duplicate = (block.copies != 1) & (words.counts >= window)
    starts = np.sort(
        np.concatenate([spans["start"].to_numpy(), words.bounds[:-1][is_duplicate]])
    )
    ends = np.sort(
        np.concatenate([spans["end"].to_numpy(), words.bounds[1:][is_duplicate]])
    )
    is_run_start = (
        starts + np.isin(starts, words.bounds) > np.concatenate([[-1], ends])[:-1]
    )
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]

    row_indices = find_segment_indices(starts, words.bounds)
    run_offsets = np.searchsorted(starts, words.bounds)
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends],
        texts.bounds[row_indices + 1] - 1,
    )
    removed = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices], ends - starts], ["start", "length"]
    )
    return {
        "text": texts.without(words.starts[starts], byte_ends),
        "n_words": words.counts,
        "n_removed": sum_segments(ends - starts, run_offsets),
        "removed": pa.ListArray.from_arrays(run_offsets, removed),
    }
