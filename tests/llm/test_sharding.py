"""Tests for sharding with rendezvous hashing."""

from collections import Counter

import pytest

from landfall.llm.sharding import assign_shards, find_reassigned_rows, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


@pytest.fixture
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(rows: list) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(keys):
    rows = assign_shards(keys, [1, 0, 2, 5]).collect()
    assert Counter(row.shard for row in rows) == pytest.approx(
        {0: 2500, 2: 5000, 3: 12_500}, rel=0.05
    )
    assert_contiguous_slots(rows)


def test_resharding_only_moves_rows_to_or_from_the_changed_shard(keys):
    reassigned = find_reassigned_rows(keys, [1] * 24, [1] * 25).collect()
    assert {row.new_shard for row in reassigned} == {24} and len(
        reassigned
    ) == pytest.approx(20_000 / 25, rel=0.1)
    assert {
        row.shard
        for row in find_reassigned_rows(keys, [1, 1, 1], [1, 0.5, 1]).collect()
    } == {1}


def test_edge_case_rows_get_unique_slots_and_round_trip_through_parquet(
    spark, tmp_path
):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, *[(None, "again")] * 9), "shard", "slot"
    )
    assigned = assign_shards(docs.selectExpr("*", "map(1, 2) AS tags"), [1] * 3)
    rows = assigned.collect()
    assert (
        len(rows) == 18 and len({row.shard for row in rows if row.doc_id is None}) == 1
    )
    assert_contiguous_slots(rows)
    assert_columns_preserved(rows)

    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=4)
    columns = ["doc_id", "text", "shard", "slot"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(columns),
        assigned.select(columns),
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), [1]).collect() == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            assign_shards(documents(spark, []), weights)
