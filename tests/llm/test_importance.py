"""Tests for importance resampling."""

import math

import numpy as np
import pytest

from landfall.llm.importance import resample, resample_towards_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    labelled_corpus,
    with_conflicting_columns,
)


def test_keeps_unlabelled_clean_documents_and_ranks_junk_lower(spark):
    texts, is_clean, labels = labelled_corpus(spark)
    rows = sorted(resample_towards_labels(documents(spark, texts), labels).collect())[
        len(texts) // 2 :
    ]
    clean_rows = [row for row in rows if is_clean[row.doc_id]]
    junk_rows = [row for row in rows if not is_clean[row.doc_id]]
    assert all(row.kept for row in clean_rows)
    assert max(row.log_weight for row in junk_rows) < min(
        row.log_weight for row in clean_rows
    )
    assert np.mean([row.kept for row in junk_rows]) < 0.3


def test_weights_are_likelihood_ratios_and_sample_matches_target_distribution(spark):
    docs = documents(spark, ["heads", "tails"] * 4000)
    target = documents(spark, ["heads"] * 300 + ["tails"] * 100)
    rows = resample(docs, target, share=0.05, smoothing=1e-9).collect()
    weights = {row.text: row.log_weight for row in rows}
    assert weights == pytest.approx(
        {"heads": math.log(0.75 / 0.5), "tails": math.log(0.25 / 0.5)}
    )
    ranked = sorted(rows, key=lambda row: -row.sample_key)
    assert [row.kept for row in ranked] == [True] * 400 + [False] * 7600
    assert np.mean([row.text == "heads" for row in ranked[:400]]) == pytest.approx(
        0.75, abs=0.06
    )


def test_empty_target_with_edge_case_texts_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, *[(None, "tied")] * 9), "kept", "log_weight"
    )
    rows = resample(docs, documents(spark, []), share=0.5).collect()
    assert [(row.log_weight, row.kept) for row in rows[:3]] == [(None, False)] * 3
    assert all(row.log_weight == 0 for row in rows[3:]) and all(
        row.kept for row in rows[-9:]
    )
    assert_columns_preserved(rows)


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [
        row.kept
        for row in resample_towards_labels(
            documents(spark, ["a", "b c"]), labels
        ).collect()
    ] == [True] * 2
    assert resample_towards_labels(documents(spark, []), labels).collect() == []
