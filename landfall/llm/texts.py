"""NumPy representations of the bytes and words in a batch of texts, which avoid creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    STEP,
    lengths_to_offsets,
    from_binary,
    expand_ranges,
    hash_uint64,
    combine_chunks,
    to_binary,
)

# Word delimiters, written for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """A batch of texts in one UTF-8 byte array. Each text is newline-terminated, and nulls are stored as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = combine_chunks(column)
        self.present = column.is_valid()
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()), b"", b"\n", null_handling="replace"
        )
        self.data, self.bounds = from_binary(terminated)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(self.in_words(), prepend=False))
        return Words(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts minus the given byte ranges, which must be sorted, disjoint and each within one text."""
        splits = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(splits) - 1) % 2 == 0, np.diff(splits))
        offsets = (
            self.bounds
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        )
        stripped = pc.binary_replace_slice(
            to_binary(self.data[keep_mask], offsets), -1, len(self.data), b""
        )
        return pc.if_else(
            self.present, stripped.cast(pa.binary()).view(pa.string()), None
        )


class Words:
    """Byte ranges of the words in a text buffer. Text ``i`` has the word indices ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes, eight at a time."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(self.texts.data), "<u8", padded, strides=(1,))

        def hash_lanes(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return hash_uint64(
                (lanes[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64) * STEP
            )

        lengths = self.ends - self.starts
        hashes = hash_lanes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_lanes = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_lanes)
        lane_offsets = 8 * expand_ranges(1, extra_lanes)
        tail_hashes = hash_lanes(
            self.starts[word_indices] + lane_offsets,
            lengths[word_indices] - lane_offsets,
        )
        hashes[long_words] = hash_uint64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(extra_lanes)[:-1])
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``width`` consecutive words within one text."""
        is_start = np.ones(len(self), bool)
        tail_lengths = np.minimum(self.counts, width - 1)
        is_start[expand_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return is_start
