"""Tests for mixing sources according to target weights."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.mixing import SourceMixture, permute
from landfall.llm.recipe import build_training_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 6 + ["B", "a", "é", "", None]
# Each word encodes its document ID and position, so every word in the mix can be traced back to the input.
ROWS = [
    (
        n,
        " ".join(f"{n}:{pos}" for pos in range(n * 37 % 300)),
        SOURCES[n % len(SOURCES)],
    )
    for n in range(200)
]


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        scale = remaining / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            s: max_epochs * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return {source: scale * weights[source] for source in sizes} | capped
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark) -> SourceMixture:
    docs = with_conflicting_columns(spark.createDataFrame(ROWS, SCHEMA))
    return SourceMixture(
        docs,
        F.sqrt("source_size"),
        budget=1.3,
        max_epochs=1.9,
        block_words=16,
        shard_blocks=50,
    )


def test_each_source_meets_its_target_regardless_of_row_order(spark):
    rows = (
        ROWS
        + ROWS[:5]
        + [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(-1, None, "void"), (-2, "w " * 9000, "a")]
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), [5, 2, 1] * 3)
    )
    targets = allocate_budget(sizes, weights, 1.5, 2)

    usage = build_training_mix(spark.createDataFrame(rows, SCHEMA)).usage().collect()
    sampled_counts = Counter()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=1)
    assert_same_rows(
        [row[:2] for row in usage],
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows],
    )
    assert_same_rows(
        build_training_mix(spark.createDataFrame(rows[::-1], SCHEMA)).usage(), usage
    )


def test_blocks_passages_and_usage_have_consistent_word_counts(mix):
    blocks = mix.blocks().collect()
    passages = mix.passages().collect()
    word_counts = Counter(
        word for block in blocks for word in split_words(" ".join(block.texts))
    )
    assert (
        word_counts
        == Counter(word for row in passages for word in split_words(row.text))
        and max(word_counts.values()) == 2
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == +Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert all(row.text in ROWS[row.doc_id][1] for row in passages)
    assert all(
        len(split_words(" ".join(block.texts))) == block.length for block in blocks
    )
    assert sum(block.length != 16 for block in blocks) <= 2 * len(set(SOURCES))
    assert_columns_preserved(passages)


def test_splits_long_document_into_many_passages(spark):
    docs = spark.createDataFrame([(1, "word\n" * 300_000, None)], SCHEMA)
    passages = (
        SourceMixture(docs, F.lit(1), budget=0.5, block_words=64).passages().collect()
    )
    assert (
        len(passages) > 1000
        and "".join(row.text for row in passages) == "word\n" * 150_000
    )


def test_shards_are_full_and_source_counts_have_multinomial_variance(mix):
    slots = mix.slots().collect()
    assert sorted(row.shard * 50 + row.slot for row in slots) == list(range(len(slots)))
    hot_counts = np.bincount(
        [row.shard for row in slots if row.stream.endswith("hot")]
    )[: len(slots) // 50]
    assert hot_counts.var() == pytest.approx(
        hot_counts.mean() * (1 - hot_counts.mean() / 50), rel=0.5
    )


def test_plan_has_no_python_udfs_or_cartesian_products(mix, capsys):
    mix.usage().explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_indexes_are_permuted_for_any_size(spark):
    indexes = spark.createDataFrame(
        [(n, i) for n in (1, 2, 97, 256) for i in range(n)], "n bigint, i bigint"
    )
    rows = indexes.withColumn(
        "image", permute(F.col("i"), F.col("n"), F.lit(7))
    ).collect()
    assert sorted((row.n, row.image) for row in rows) == sorted(
        (row.n, row.i) for row in rows
    )
    assert sum(row.i == row.image for row in rows) < 12


def test_skips_unweighted_sources_and_handles_empty_input(spark):
    usage = (
        SourceMixture(
            spark.createDataFrame(ROWS, SCHEMA),
            F.when(F.col("source") == "a", 1),
            max_epochs=3,
        )
        .usage()
        .collect()
    )
    assert all(row.taken == (3 * row.size if row.source == "a" else 0) for row in usage)
    assert build_training_mix(spark.createDataFrame([], SCHEMA)).usage().collect() == []
