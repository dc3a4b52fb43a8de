"""Tests for exact substring deduplication."""

import random
from collections import Counter
from unittest import mock

import pytest

from landfall.llm import blocks
from landfall.llm.substrings import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
    split_words,
)


def assert_matches_brute_force(spark, texts: list[str | None], window: int) -> None:
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = sorted(
        remove_repeated_spans(
            documents(spark, texts), window, block_bytes=12_000
        ).collect()
    )
    for row, words, ngrams in zip(rows, words_by_doc, ngrams_by_doc, strict=True):
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [
            i for start, length in row.removed for i in range(start, start + length)
        ] == sorted(removed_indices)


def small_vocabulary_texts() -> list[str]:
    rng = random.Random(3)
    return [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(80)]


def test_shared_spans_duplicates_and_periodic_text_match_brute_force(spark):
    shared_span = prose(60, "passage")
    base_text = prose(400, "base")
    texts = [f"{prose(i, i)} {shared_span} {prose(40 - i, -i)}" for i in range(40)]
    texts += (
        [replace_words(base_text, 4, i) for i in range(6)]
        + [prose(50, "copy")] * 30
        + [prose(34, "short")] * 2
    )
    texts += [
        "la " * 35,
        "lu " * 36,
        "tic tac toe " * 30,
        shared_span.replace(" ", "\n\t"),
        prose(30_000, "long"),
    ]
    texts += [
        f"{prose(35, 'twice')} and {prose(35, 'twice')}",
        f"{prose(34, 'short')} end",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [2, 7])
def test_highly_branching_graph_matches_brute_force(spark, window):
    assert_matches_brute_force(spark, small_vocabulary_texts(), window)


def test_fingerprint_collisions_do_not_remove_distinct_windows(spark):
    with mock.patch.object(
        blocks, "_addresses", lambda fingerprints, _: fingerprints & 0x7FF
    ):
        assert_matches_brute_force(spark, small_vocabulary_texts(), 8)


def test_handles_whitespace_duplicates_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark,
        ["x  y\na b c d\nz\n", None],
        (None, " q a b c d"),
        (7, "r s t"),
        (7, "r s t"),
    )
    rows = remove_repeated_spans(
        with_conflicting_columns(docs, "n_words", "Removed"), window=3
    ).collect()
    actual = Counter((row.doc_id, row.text, row.n_words) for row in rows)
    assert actual == {
        (0, "x  y\nz\n", 7): 1,
        (1, None, 0): 1,
        (None, " q ", 5): 1,
        (7, "", 3): 2,
    }
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
