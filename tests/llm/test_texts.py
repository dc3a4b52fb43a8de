"""Tests for vectorized text operations against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.llm.arrays import hash_windows
from landfall.llm.blocks import BlockedCorpus
from landfall.llm.ngrams import hash_character_ngrams, hash_token_ngrams
from landfall.llm.ordering import kth_largest, with_running_total
from landfall.llm.texts import TextBuffer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words

TEXTS = st.lists(
    st.none() | st.text("ab.é漢🙂\x00 \n\t\x0b\u00a0", max_size=40), max_size=8
)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert (
        len(set(zip(values, hashes.tolist(), strict=True)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_words_and_windows_map_one_to_one_to_hashes(texts, width):
    words = TextBuffer(pa.array(["skipped", *texts])[1:]).words()
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    windows = [
        tuple(doc_words[i : i + width])
        for doc_words in expected
        for i in range(len(doc_words) - width + 1)
    ]
    assert_one_to_one(
        windows, hash_windows(words.hashes(), width)[words.window_starts(width)]
    )


@settings(deadline=None)
@given(TEXTS)
def test_character_ngrams_do_not_cross_document_boundaries(texts):
    ngrams = hash_character_ngrams(TextBuffer(pa.array(texts, pa.string())), bits=62)
    expected = [[text[i : i + 3] for i in range(len(text or "") - 2)] for text in texts]
    assert np.diff(ngrams.bounds).tolist() == [
        len(doc_ngrams) for doc_ngrams in expected
    ]
    assert_one_to_one(
        [ngram for doc_ngrams in expected for ngram in doc_ngrams], ngrams.buckets
    )


def test_punctuation_is_a_token_and_repeated_token_bigrams_share_a_bucket():
    unigrams, bigrams = hash_token_ngrams(
        TextBuffer(pa.array(["buy buy now!!", None, "go go"])), bits=30
    )
    assert_one_to_one(["buy", "buy", "now", "!!", "go", "go"], unigrams.buckets)
    assert_one_to_one(["stutter", "buy now", "now !!", "stutter"], bigrams.buckets)


def test_block_word_counts_include_each_distinct_text_once(spark):
    texts = [prose(50, i % 40) for i in range(120)] + EDGE_CASE_TEXTS

    def hash_words(block):
        return TextBuffer(block.rows["text"].filter(block.original)).words().hashes()

    blocks = BlockedCorpus(documents(spark, texts), block_bytes=8000)
    actual = blocks.map_with_counts(
        hash_words,
        2,
        lambda block, counts: {"n": counts.of(hash_words(block))},
        "n bigint",
    )
    counts = Counter(word for text in set(texts) for word in split_words(text))
    assert sorted(row.n for row in actual.collect()) == sorted(
        n * (n > 1) for n in counts.values() for _ in range(n)
    )


def test_running_totals_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "id % 400 AS id", "if(id % 3 = 0, 0, id % 7) AS cell", "id % 5 + 1 AS amount"
    )
    rows, repartitioned_rows = (
        with_running_total(input_df, "before", ["cell"], F.col("amount"))
        .orderBy("cell", "before")
        .collect()
        for input_df in (df, df.repartition(3))
    )
    totals = Counter()
    for row in rows:
        assert row.before == totals[row.cell]
        totals[row.cell] += row.amount
    assert rows == repartitioned_rows and len(rows) == 500


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    values = [-1e12, 3.0, 3.0, 3.0, 1e9, *(1 + step * 1e-13 for step in range(50))]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert [kth_largest(df, k) for k in (1, 3, 30, 55)] == [
        sorted(values)[-k] for k in (1, 3, 30, 55)
    ]
