"""NumPy helpers for hashing and for ragged arrays, stored as flat arrays with one segment per row.

Segment ``i`` spans ``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return hash_uint64(left * STEP + right)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position. The span doubles with each pass."""
    hashes = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    span = 1
    while span < width:
        shift = min(span, width - span)
        hashes = combine_hashes(hashes[:-shift], hashes[shift:])
        span = span + shift
    return hashes


def hash_prefixes(
    hashes: np.ndarray, offsets: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Hash each segment's length together with its first ``prefix_length`` hashes."""
    lengths = np.diff(offsets)
    result = hash_uint64(lengths.astype(np.uint64))
    for index in range(prefix_length):
        in_bounds = lengths > index
        result[in_bounds] = combine_hashes(
            result[in_bounds], hashes[offsets[:-1][in_bounds] + index]
        )
    return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty = offsets[:-1] < offsets[1:]
    totals[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][nonempty], dtype=totals.dtype
    )
    return totals


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with the raw bytes of one segment per element."""
    byte_offsets = pa.py_buffer(np.multiply(offsets, values.itemsize, dtype=np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. The column must not contain nulls."""
    column = combine_chunks(column).cast(pa.large_binary())
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
