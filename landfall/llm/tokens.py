"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from landfall.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    from_binary,
    expand_ranges,
    to_binary,
)
from landfall.llm.batches import SchemaExtension, slice_batches, with_positional_names

# Each distinct word is encoded once per slice of this size. A task needs about seven times this much memory.
_SLICE_BYTES = 16 << 20
_BYTES_PER_CALL = 2048
_DOCUMENTS_PER_BATCH = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_TRAILING_PUNCTUATION = b".,!?"
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per chunk of token ids, dropping ``text``.

    Adds ``piece`` (0-based chunk index), ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32).
    Only documents longer than ``capacity`` are split; every chunk is full except possibly the first. A null or empty
    text yields just the end id. Each row is chunked independently, regardless of its id and even if it is a duplicate.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read only on the machine that submits the job.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    extension = SchemaExtension(
        docs, "text string, piece int, start bigint, length bigint, ids binary"
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            for first_row, ids, offsets in encoder.encode(batch["text"]):
                terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                row_indices, chunks = _split_into_chunks(
                    terminated_ids, np.diff(offsets) + 1, capacity
                )
                yield from extension.table(
                    batch.drop_columns("text").take(first_row + row_indices), chunks
                ).to_batches()

    return (
        with_positional_names(docs)
        .mapInArrow(tokenize_partition, extension.schema)
        .toDF(*extension.names)
        .drop("text")
    )


def _split_into_chunks(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    chunk_counts = -(-doc_lengths // capacity)
    row_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = expand_ranges(0, chunk_counts)
    end = (
        doc_lengths[row_indices]
        - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
    )
    length = np.minimum(end, capacity)
    chunks = {
        "piece": chunk_indices,
        "start": end - length,
        "length": length,
        "ids": to_binary(ids, lengths_to_offsets(length)),
    }
    return row_indices, chunks | {"text": pa.nulls(len(row_indices), pa.string())}


class Encoder:
    """Produces exactly the same ids as the wrapped tokenizer, without adding special tokens, padding or truncating.

    Plain byte-level BPE never merges across the space before a word, or between a word and its trailing punctuation, so
    texts are split at those points and each distinct segment is encoded once. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._by_word = _splits_before_words(config)
        if self._by_word:
            vocabulary = config["model"]["vocab"]
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._token_bytes = np.zeros(
                max([*vocabulary.values(), *added_tokens]) + 1, np.int32
            )
            self._token_bytes[[*vocabulary.values(), *added_tokens]] = list(
                map(len, [*vocabulary, *added_tokens.values()])
            )
            self._opens_word = np.arange(256) > 0x20
            self._opens_word[
                _WHITESPACE_LEAD_BYTES
                + [content[0] for content in added_tokens.values()]
            ] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode texts in batches, yielding each batch's first row index, token ids and per-text offsets."""
        segments, text_offsets = self._parts(texts)
        ids, id_offsets = (self._encode_words if self._by_word else self._encode_each)(
            segments.dictionary
        )
        id_counts = np.diff(id_offsets)
        dictionary_indices = segments.indices.to_numpy()
        for first_row in range(0, len(texts), _DOCUMENTS_PER_BATCH):
            offsets = text_offsets[first_row : first_row + _DOCUMENTS_PER_BATCH + 1]
            indices = dictionary_indices[offsets[0] : offsets[-1]]
            counts = id_counts[indices]
            yield first_row, ids[
                expand_ranges(id_offsets[indices], counts)
            ], lengths_to_offsets(counts)[offsets - offsets[0]]

    def _parts(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into segments that can be encoded independently. Return the segments and per-text offsets."""
        data, offsets = from_binary(texts.fill_null(""))
        if not self._by_word:
            return to_binary(data, offsets).dictionary_encode(), np.arange(len(offsets))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = self._opens_word[data[1:]]
        is_split[:-1] &= data == ord(" ")
        for punctuation in _TRAILING_PUNCTUATION:
            positions = np.flatnonzero(data == punctuation)
            is_split[positions[_IS_ALPHANUMERIC[data[positions - 1]]]] = True
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return to_binary(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode_batch_fast(
                    [text.as_py()], add_special_tokens=False
                )[0].ids,
                np.uint32,
            )
            for text in texts.cast(pa.large_string())
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per tokenizer call, then recover the per-word offsets from the tokens' byte lengths."""
        data, offsets = from_binary(words)
        starts = offsets[:-1]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        can_concatenate = (
            (data[starts] == 0x20)
            & self._opens_word[second_bytes]
            & (np.diff(offsets) > 1)
        )
        call_offsets = np.append(
            starts[mark_run_starts(starts // _BYTES_PER_CALL) | ~can_concatenate],
            len(data),
        )
        ids, _ = self._encode_each(to_binary(data, call_offsets))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            set(b" " + _TRAILING_PUNCTUATION).isdisjoint(token["content"].encode())
            for token in config["added_tokens"]
        )
    )
