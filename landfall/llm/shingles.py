"""Word shingle sets, ordered by ascending document frequency, for adaptive prefix filtering.

If two sets of sizes ``m`` and ``n`` share ``o`` shingles, the first ``l`` of those fall within their prefixes of length
``m - o + l`` and ``n - o + l``. A larger ``l`` lengthens the prefix, but passes fewer false-positive candidates to the
expensive full-set comparison. Each set chooses its own ``l``, stored as ``matches`` (Wang, Li and Feng, 2012).
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    hash_prefixes,
    sum_segments,
    hash_windows,
)
from landfall.llm.batches import Columns
from landfall.llm.blocks import Block, BlockedCorpus, FingerprintCounts
from landfall.llm.texts import TextBuffer

# Joining and counting one shared prefix shingle costs about as much as comparing this many shingles of two sets.
_MATCH_COST = 8


def build_ordered_shingle_sets(
    corpus: BlockedCorpus, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text, with its ``digest``, a bigint ``id`` and the ``size`` of its shingle set.

    ``shared`` holds the hashes of shingles that also occur in other texts, rarest first. Unique shingles would sort
    first but can never match, so they are omitted. A text with too few shared shingles to reach the threshold gets an
    empty list and 0 ``matches``. ``commonness`` is the mean log document frequency of the text's shingles.
    """
    return corpus.map_with_counts(
        lambda block: _compute_shingle_sets(block, width)[0],
        2,
        lambda block, counts: _order_shingles_by_frequency(
            block, counts, width, threshold
        ),
        "digest binary, id bigint, size bigint, matches bigint, commonness float, shared array<bigint>",
    )


def choose_min_prefix_matches(
    frequencies: np.ndarray, size: int, threshold: Fraction
) -> int:
    """Choose how many prefix shingles a candidate must share, given a set's shingle frequencies in ascending order.

    Each shingle produces one join match per other text that contains it. The cost estimate counts the matches in the
    prefix for an equal-sized candidate, plus those added by extending the full prefix. If a candidate needs ``l``
    matches, at most one match in ``l`` yields a candidate, and each candidate costs a comparison of ``size`` shingles.
    """
    min_overlap = math.ceil(threshold * size)
    equal_size_overlap = math.ceil(2 * threshold / (1 + threshold) * size)
    match_counts = frequencies - 1
    base_matches = match_counts[
        : max(len(match_counts) - equal_size_overlap + 1, 0)
    ].sum()
    total_matches = base_matches + lengths_to_offsets(
        match_counts[len(match_counts) - min_overlap + 1 :]
    )
    return (
        int(
            np.argmin(
                total_matches * (_MATCH_COST + size / np.arange(1, min_overlap + 1))
            )
        )
        + 1
    )


def _compute_shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each original text in the block, and the per-text offsets."""
    words = TextBuffer(
        pc.ascii_lower(block.rows["text"].filter(block.original))
    ).words()
    hashes = words.hashes()
    shingles = hash_windows(hashes, width)
    is_start = words.window_starts(width)
    is_short = (words.counts > 0) & (words.counts < width)
    shingles[words.bounds[:-1][is_short]] = hash_prefixes(hashes, words.bounds, width)[
        is_short
    ]
    is_start[words.bounds[:-1][is_short]] = True
    shingles = shingles[is_start]
    offsets = lengths_to_offsets(sum_segments(is_start, words.bounds))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = mark_run_starts(shingles)
    is_first_occurrence[offsets[:-1][words.counts > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        sum_segments(is_first_occurrence, offsets)
    )


def _order_shingles_by_frequency(
    block: Block, counts: FingerprintCounts, width: int, threshold: Fraction
) -> Columns:
    shingles, offsets = _compute_shingle_sets(block, width)
    frequencies = counts.of(shingles)
    sizes = np.diff(offsets)
    n_shared = sum_segments(frequencies > 0, offsets)
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0

    matches = np.zeros(len(sizes), np.int64)
    commonness = np.zeros(len(sizes), np.float32)
    shared = [shingles[:0]]
    for text_idx in np.flatnonzero(n_shared):
        start = offsets[text_idx]
        size = int(sizes[text_idx])
        order = (
            start
            + np.argsort(frequencies[start : start + size], kind="stable")[
                -n_shared[text_idx] :
            ]
        )
        matches[text_idx] = choose_min_prefix_matches(
            frequencies[order], size, threshold
        )
        commonness[text_idx] = np.log(frequencies[order]).sum() / size
        shared.append(shingles[order])
    return {
        "digest": block.rows["digest"].filter(block.original),
        "id": (block.number << 32) + np.arange(len(sizes)),
        "size": sizes,
        "matches": matches,
        "commonness": commonness,
        "shared": pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared), np.concatenate(shared).view(np.int64)
        ),
    }
