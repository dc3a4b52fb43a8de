"""Build a bin-packing plan for training sequences from a histogram of chunk lengths.

The longest remaining chunk starts a sequence, and an index of length sums finds one, two or three chunks that fill the
gap exactly. Each combination is repeated as often as the counts allow. Chunks with no exact fit fall back to best-fit
decreasing. Runtime depends only on the capacity, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_MAX_CHUNKS = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``lengths`` maps each chunk length to its count per sequence."""

    lengths: Counter
    repeats: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that use each chunk exactly once. ``length_counts`` maps length to number of chunks.

    When short chunks are scarce, packing two or three with a long chunk leaves medium chunks without an exact fit. The
    plan is therefore built both with and without that option, and the one with fewer sequences is returned.
    """
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plans = (
        _build_plan(Counter(length_counts), capacity, max_long_complements)
        for max_long_complements in (_MAX_CHUNKS, 1)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _build_plan(
    available: Counter, capacity: int, max_long_complements: int
) -> list[PackingPattern]:
    """Build a plan, starting with chunks longer than half the capacity because each needs its own sequence anyway."""
    index = _ComplementIndex(available, capacity)
    long_lengths = [length for length in available if 2 * length > capacity]
    patterns = index.fill(long_lengths, max_long_complements)
    open_patterns = [
        PackingPattern(Counter([length]), available.pop(length))
        for length in sorted(long_lengths)
        if available[length]
    ]
    patterns += _pack_best_fit(open_patterns, available, capacity)
    patterns += index.fill(available, _MAX_CHUNKS)
    return patterns + _pack_best_fit(
        [PackingPattern(Counter(), available.total())], available, capacity
    )


class _ComplementIndex:
    """Hash indexes from a gap size to the single lengths, pairs and triples that sum to it.

    Only a combination's shortest length is stored; the rest is looked up in the index for one fewer chunk. The most
    balanced combinations come first, which reserves short chunks for gaps that only they can fill.
    """

    def __init__(self, available: Counter, capacity: int):
        self._available = available
        self._capacity = capacity
        lengths = sorted(available, reverse=True)
        self._by_sum = {0: {0: [0]}}
        for num_chunks in range(1, _MAX_CHUNKS + 1):
            remainder_index = self._by_sum[num_chunks - 1]
            self._by_sum[num_chunks] = {
                gap: [
                    length
                    for length in lengths
                    if num_chunks * length <= gap and remainder_index.get(gap - length)
                ]
                for gap in range(capacity)
            }

    def fill(
        self, initial_lengths: Iterable[int], max_complements: int
    ) -> list[PackingPattern]:
        """Find exact fits for these lengths, longest first, using the fewest extra chunks. Consumes the chunks used."""
        patterns, remaining = [], self._available
        for length in sorted(initial_lengths, reverse=True):
            for num_chunks in range(max_complements + 1):
                for complements in (
                    self._combinations(self._capacity - length, num_chunks)
                    if remaining[length]
                    else ()
                ):
                    lengths = Counter([length, *complements])
                    if repeats := min(
                        remaining[chunk_length] // count
                        for chunk_length, count in lengths.items()
                    ):
                        remaining.subtract(
                            {
                                chunk_length: count * repeats
                                for chunk_length, count in lengths.items()
                            }
                        )
                        patterns.append(PackingPattern(lengths, repeats))
                    if not remaining[length]:
                        break
        return patterns

    def _combinations(self, gap: int, num_chunks: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``num_chunks`` still-available lengths that sum to ``gap``."""
        if num_chunks == 0:
            yield from [()] if gap == 0 else []
            return
        min_lengths = self._by_sum[num_chunks].get(gap, [])
        remainder_index = self._by_sum[num_chunks - 1]
        min_lengths[:] = [
            length
            for length in min_lengths
            if self._available[length] and remainder_index[gap - length]
        ]
        for length in min_lengths:
            yield from (
                (length, *rest)
                for rest in self._combinations(gap - length, num_chunks - 1)
            )


def _pack_best_fit(
    open_patterns: list[PackingPattern], available: Counter, capacity: int
) -> list[PackingPattern]:
    """Pack chunks, longest first, into the smallest gap that fits. Identical sequences are processed together."""
    by_gap = [[] for _ in range(capacity + 1)]
    for pattern in open_patterns:
        by_gap[capacity - sum(pattern.lengths.elements())].append(pattern)
    for length in sorted(available, reverse=True):
        while available[length] and (
            gap := next((gap for gap in range(length, capacity + 1) if by_gap[gap]), 0)
        ):
            lengths, repeats = by_gap[gap].pop()
            count = min(gap // length, available[length])
            num_sequences = min(repeats, available[length] // count)
            if num_sequences < repeats:
                by_gap[gap].append(PackingPattern(lengths, repeats - num_sequences))
            by_gap[gap - count * length].append(
                PackingPattern(lengths + Counter({length: count}), num_sequences)
            )
            available[length] -= count * num_sequences
    return [pattern for patterns in by_gap[:capacity] for pattern in patterns]
