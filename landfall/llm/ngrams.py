"""Hashed n-gram features of full texts. Case is preserved because all-caps text signals low quality."""

from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import STEP, lengths_to_offsets, expand_ranges, hash_uint64
from landfall.llm.texts import TextBuffer, Words

# Class of each byte: 0 for whitespace, 1 for alphanumeric or part of a multi-byte character, 2 for anything else.
_BYTE_CLASSES = np.uint8(
    [
        0 if bytes([b]).isspace() else 1 if bytes([b]).isalnum() or b > 127 else 2
        for b in range(256)
    ]
)
# Indexed by UTF-8 leading byte: the bitmask that extracts the character from a four-byte read starting at that byte.
_UTF8_CHAR_MASKS = np.array(
    [(1 << 8 * (1 + (b >= 0xC0) + (b >= 0xE0) + (b >= 0xF0))) - 1 for b in range(256)],
    "u4",
)


class HashedNgrams(NamedTuple):
    """The hash bucket of each n-gram, and the offsets that delimit each text's n-grams."""

    buckets: np.ndarray
    bounds: np.ndarray


def hash_token_ngrams(texts: TextBuffer, bits: int) -> list[HashedNgrams]:
    """Hash token unigrams and bigrams into ``2 ** bits`` buckets. A token is a run of alphanumerics or of punctuation.

    A bigram is hashed by the difference of its token hashes, so all repeated-token bigrams ("buy buy") share a bucket.
    """
    byte_classes = _BYTE_CLASSES.take(texts.data)
    boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
    start_idx = np.flatnonzero(byte_classes[boundaries])
    tokens = Words(texts, boundaries[start_idx], boundaries[start_idx + 1])
    token_hashes = tokens.hashes()
    bigram_hashes = hash_uint64(np.diff(token_hashes)[tokens.window_starts(2)[:-1]])
    return [
        HashedNgrams(_buckets(token_hashes, bits), tokens.bounds),
        HashedNgrams(
            _buckets(bigram_hashes, bits),
            lengths_to_offsets(np.maximum(tokens.counts - 1, 0)),
        ),
    ]


def hash_character_ngrams(
    texts: TextBuffer, bits: int, ngram_size: int = 3
) -> HashedNgrams:
    """Hash n-grams of ``ngram_size`` characters, including whitespace, into ``2 ** bits`` buckets."""
    starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
    padded = np.concatenate([texts.data, np.zeros(3, np.uint8)])
    byte_windows = np.ndarray(len(texts.data), "<u4", padded, strides=(1,))[starts]
    characters = np.concatenate(
        [
            byte_windows & _UTF8_CHAR_MASKS.take(byte_windows & 0xFF),
            np.zeros(ngram_size, np.uint32),
        ]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(ngram_size):
        hashes += characters[shift : shift + len(starts)]
        hashes *= STEP

    bounds = np.searchsorted(starts, texts.bounds)
    tail_lengths = np.minimum(np.diff(bounds), ngram_size)
    in_bounds = np.ones(len(starts), bool)
    in_bounds[expand_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    return HashedNgrams(
        _buckets(hashes[in_bounds], bits), bounds - lengths_to_offsets(tail_lengths)
    )


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)
