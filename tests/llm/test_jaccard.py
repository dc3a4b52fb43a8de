"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import jaccard
from landfall.llm.shingles import choose_min_prefix_matches
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    texts: list[str | None], width: int, percent: int
) -> list[tuple[int, int, float]]:
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    sizes = (
        (a, b, len(x & y), len(x) + len(y) - len(x & y))
        for (a, x), (b, y) in pairs
        if x and y
    )
    return [
        (a, b, intersection / union)
        for a, b, intersection, union in sizes
        if 100 * intersection >= percent * union
    ]


def near_duplicate_texts() -> list[str | None]:
    """Generate an edit chain, a cluster near the threshold, texts sharing a passage, and pairs right at the threshold."""
    texts = [prose(120, "chain")]
    for step in range(12):
        texts.append(replace_words(texts[-1], 2, step))
    texts += [replace_words(prose(150, "crowd"), 1 + i % 5, i) for i in range(60)]
    texts += [f"{prose(100, 'passage')} {prose(5 + i, i)}" for i in range(40)]
    texts += [
        prose(44, "edge"),
        prose(34, "edge"),
        prose(45, "miss"),
        prose(34, "miss"),
        prose(20_000, "long"),
    ]
    texts += [
        texts[20],
        texts[20].upper(),
        "two words",
        "Two\n\twords",
        "two words more",
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 8)
    texts = near_duplicate_texts()
    cluster_ids = list(range(len(texts)))
    for a, b, _ in brute_force_similar_pairs(texts, 5, 75):
        min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    expected = [
        (doc_id, len(shingles(text, 5)), cluster_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        jaccard.with_duplicate_clusters(
            documents(spark, texts), block_bytes=30_000
        ).drop("text"),
        expected,
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 40)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "TILE", 16)
    texts = list(dict.fromkeys(near_duplicate_texts()))
    actual = jaccard.similar_pairs(
        documents(spark, texts + texts[:9]), width, percent / 100
    )
    assert_same_rows(actual, brute_force_similar_pairs(texts, width, percent))


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    threshold = Fraction(3, 4)
    assert choose_min_prefix_matches(np.full(400, 2), 400, threshold) > 20
    assert (
        choose_min_prefix_matches(np.repeat([2, 50_000], [103, 297]), 400, threshold)
        == 3
    )
    assert (
        choose_min_prefix_matches(np.repeat([2, 50_000], [80, 320]), 400, threshold)
        == 1
    )
    assert choose_min_prefix_matches(np.array([9]), 1, threshold) == 1


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = prose(200, "text")
    unique_text = prose(50, "alone")
    extra_rows = [(None, text), (2, replace_words(text, 1, 0)), (None, unique_text)]
    docs = documents(spark, [None, None, replace_words(text, 1, 0), text], *extra_rows)
    docs = with_conflicting_columns(docs, "component_id")
    rows = jaccard.with_duplicate_clusters(docs).collect()
    expected = [(0, 0), (1, 1), (2, 2), (2, 2), (3, 2), (None, 2), (None, None)]
    assert_same_rows([(row.doc_id, row.component_id) for row in rows], expected)
    deduplicated = jaccard.drop_near_duplicates(docs).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(0, None), (1, None), (2, replace_words(text, 1, 0)), (None, unique_text)],
    )
    assert_columns_preserved(rows + deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.with_duplicate_clusters(documents(spark, [])).collect() == []
