"""Tests for tokenization, chunking and sequence packing."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.packing import pack, assemble_sequences
from landfall.llm.packing_plan import plan_sequences
from landfall.llm.recipe import TOKENIZER_FILE
from landfall.llm.tokens import Encoder, tokenize_and_chunk
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    *"'s ' a The é я 漢 7 … . ,".split(),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize(
    "normalizer", [None, {"type": "Lowercase"}], ids=["by word", "whole texts"]
)
def test_encoder_matches_reference_tokenizer(tokenizer_file, normalizer):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_file).read_text()) | {"normalizer": normalizer}
    )
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=rng.randrange(12)))
        for _ in range(5000)
    ] + EDGE_CASE_TEXTS
    batches = Encoder(tokenizer_json).encode(pa.array(texts))
    actual = [
        token_ids.tolist()
        for _, ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= 40
        assigned_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert assigned_counts == counts


def test_single_pair_and_triple_complements_fill_best_fit_gaps():
    plan = plan_sequences({90: 3, 10: 3, 51: 6, 26: 6, 23: 12, 27: 6}, 100)
    actual = {tuple(sorted(lengths.elements())): repeats for lengths, repeats in plan}
    assert actual == {(10, 90): 3, (23, 26, 51): 6, (23, 23, 27, 27): 3}


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    texts = (
        [prose(i % 70, i) for i in range(400)]
        + EDGE_CASE_TEXTS
        + [" a" * 63, " a" * 64, " a" * 127]
    )
    docs = with_conflicting_columns(documents(spark, texts), "piece", "offset")
    packed = pack(
        tokenize_and_chunk(docs, tokenizer_file, end_id=2, capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    chunks = packed.orderBy("doc_id", "piece").collect()
    restored = [[] for _ in texts]
    for row in chunks:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    total_tokens = sum(map(len, restored))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.005 * total_tokens / 64
    )
    assert_columns_preserved(chunks)


def test_handles_duplicates_and_empty_input_and_rejects_oversized_chunks(
    spark, tokenizer_file
):
    duplicate_chunks = tokenize_and_chunk(
        documents(spark, [], *[(None, " a a")] * 3), tokenizer_file, end_id=2
    )
    assert sorted(
        pack(duplicate_chunks, capacity=7).select("offset").toPandas().offset
    ) == [0, 0, 3]
    assert (
        pack(
            tokenize_and_chunk(documents(spark, []), tokenizer_file, end_id=2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack(duplicate_chunks, capacity=2)
