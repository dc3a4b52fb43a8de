"""Tests for graph-based nearest neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.neighbours import build_index, search
from landfall.llm.proximity_graph import NO_NODE, GraphParams, robust_prune
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def scattered(rng: np.random.Generator) -> np.ndarray:
    return rng.normal(size=(6000, 64))


def clustered(rng: np.random.Generator) -> np.ndarray:
    """Generate tight clusters, with a third of the rows in one cluster and another third duplicating one vector."""
    points = rng.normal(size=(40, 32))[
        np.maximum(rng.integers(-20, 40, 4000), 0)
    ] + rng.normal(0, 0.05, (4000, 32))
    return rng.permutation(np.vstack([points, np.tile(rng.normal(size=32), (2000, 1))]))


@pytest.mark.parametrize("make", [scattered, clustered])
def test_recall_and_scores_against_brute_force(spark, make):
    points = make(np.random.default_rng(0)).astype(np.float32)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    )
    rows = search(
        build_index(vectors, shard_size=2000),
        vectors.filter("vec_id % 50 = 0"),
        block_size=70,
    ).collect()

    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors[::50] @ unit_vectors.T
    cosines[np.arange(len(cosines)), np.arange(0, len(points), 50)] = -2
    nearest = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :5]
    assert sorted((row.query_id, row.rank) for row in rows) == [
        (q, r) for q in range(0, 6000, 50) for r in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [cosines[r.query_id // 50, r.vec_id] for r in rows], abs=1e-12
    )
    assert np.mean([row.vec_id in nearest[row.query_id // 50] for row in rows]) >= 0.97


def test_pruning_keeps_one_edge_per_direction_unless_alpha_is_relaxed():
    angles = np.radians([0, 10, 20, -30, 100])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])
    assert robust_prune(
        points, node, candidates, GraphParams(degree=4, alpha=1)
    ).tolist() == [[1, 3, NO_NODE, NO_NODE]]
    assert robust_prune(
        points, node, candidates, GraphParams(degree=4, alpha=1.2)
    ).tolist() == [[1, 3, 4, NO_NODE]]


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [0.0, -1e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [1.0, 0.0])], SCHEMA
    )
    vectors = with_conflicting_columns(vectors, "shard", "vector", "score")
    actual = search(build_index(vectors), vectors.filter("vec_id > 2"))
    expected = [
        (3, 1, 1, 1.0),
        (3, 2, 2, 1.0),
        (3, 3, 4, 0.0),
        (4, 1, 1, 0.0),
        (4, 2, 2, 0.0),
        (4, 3, 3, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []
