"""Tests for the quality rules and the calibrated classifier."""

import random
from collections import Counter

import numpy as np
import pytest

from landfall.llm import quality
from landfall.llm.logistic import fit_calibration, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    labelled_corpus,
    prose,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def untaught(spark) -> quality.QualityModel:
    return quality.train(
        documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int")
    )


def test_metrics_match_brute_force(spark, untaught):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aé#<|  \n\n\r", k=rng.randrange(300))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        prose(49, 1),
        prose(50, 1),
        prose(100_000, 3),
        *(prose(30, 2) + " la" * count for count in (30, 31)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, (0, texts[0]), (None, texts[1])), "n_words", "kept"
    )
    rows = quality.score_documents(docs, untaught).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        brute_force_metrics(text) for text in texts + texts[:2]
    ]
    assert all(row.probability == 0.5 and row.kept != row.base_failed for row in rows)
    assert_columns_preserved(rows)


def test_classifier_is_accurate_on_held_out_documents(spark):
    texts, true_labels, labels = labelled_corpus(spark)
    docs = documents(spark, texts, (1, None))
    rows = quality.score_documents(
        docs.filter("doc_id >= 300"), quality.train(docs, labels, max_rows=250)
    ).collect()
    assert (
        [row.probability >= 0.5 for row in rows]
        == [row.kept for row in rows]
        == true_labels[300:]
    )
    assert (
        np.mean([(row.probability - true_labels[row.doc_id]) ** 2 for row in rows])
        < 0.01
    )


def test_calibration_recovers_true_probabilities_from_overconfident_margins():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 8, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.25 * margins + 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.25, 1), rel=0.05)


def test_handles_single_class_labels_and_empty_input(spark):
    docs = documents(spark, [prose(60, seed) for seed in range(20)])
    model = quality.train(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert all(row.kept for row in quality.score_documents(docs, model).collect())
    assert quality.score_documents(documents(spark, []), model).collect() == []
