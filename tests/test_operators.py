"""Compare generic operators with brute-force implementations on inputs with hot keys, long chains and ties."""

import itertools
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.operators.components import connected_components
from landfall.operators.pagerank import pagerank
from landfall.operators.proximity import join_within_distance
from landfall.operators.sampling import stratified_sample
from landfall.operators.similarity import pairwise_cosine_similarity
from landfall.operators.sorting import sort_with_rank
from landfall.operators.spelling import join_within_edit_distance
from landfall.plans.exports import export_sorted
from tests import brute_force
from tests.compare import assert_same_rows


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(120)] + [
        (-5, node) for node in range(1000, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)
    ] + [(7, 7), (9999, 9999)]

    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    ("damping", "tolerance", "edges_per_task"), [(0.85, 1e-12, 1000), (0.3, 1e-4, 20)]
)
def test_pagerank_handles_dangling_nodes_disconnected_components_chain_and_hub(
    spark, damping, tolerance, edges_per_task
):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 2),
        ("c", "a", 9),
        ("c", "dead end", 1),
        ("x", "y", 5),
    ]
    edges += [(f"link {n}", f"link {n + 1}", 1) for n in range(15)] + [
        ("hub", f"spoke {n}", n) for n in range(1, 70)
    ]
    edges_df = spark.createDataFrame(edges, "source string, target string, weight long")
    scores = dict(pagerank(edges_df, damping, tolerance, edges_per_task).collect())
    assert scores == pytest.approx(brute_force.pagerank(edges, damping), abs=tolerance)


@pytest.mark.parametrize("km", [50, 300, 25_000])
def test_distance_join_handles_poles_and_antimeridian(spark, km):
    rng = random.Random(2)
    points = [(rng.uniform(-180, 180), rng.uniform(87, 90)) for _ in range(40)]
    points += [
        (rng.choice([-1, 1]) * rng.uniform(178, 180), rng.uniform(-2, 2))
        for _ in range(40)
    ]
    points += [(0.0, 90.0), (180.0, 0.0), (-180.0, 0.0), (5.0, -90.0)]
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], ["n", "longitude", "latitude"]
    )

    pairs = itertools.product(range(len(points)), repeat=2)
    expected = [
        (a, b) for a, b in pairs if brute_force.distance_km(points[a], points[b]) <= km
    ]
    assert_same_rows(
        join_within_distance(points_df, points_df, km).select("n", "near_n"), expected
    )


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_matches(spark, edits):
    rng = random.Random(edits)
    words = {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(250)} | {
        "z" * 300,
        "z" * 299 + "é",
    }
    df = spark.createDataFrame(
        [(1, word) for word in words] + [(2, "ab")], "key int, name string"
    )
    matches_df = join_within_edit_distance(
        df.filter("key = 1"), df.toDF("key", "candidate"), ["key"], edits
    )

    pairs = ((a, b) for a in words for b in words if abs(len(a) - len(b)) <= edits)
    distances = ((1, a, b, brute_force.edit_distance(a, b)) for a, b in pairs)
    assert_same_rows(matches_df, [pair for pair in distances if pair[3] <= edits])


@pytest.mark.parametrize("tile_side", [5, 1000])
def test_cosine_similarity_is_independent_of_tile_size(spark, tile_side):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 50, (17, 12)) * (rng.random((17, 12)) < 0.25)
    entries = [
        (int(item), f"f{feature}", int(matrix[item, feature]))
        for item, feature in zip(*matrix.nonzero())
    ]
    expected = [
        (
            a,
            b,
            int(np.count_nonzero(x * y)),
            float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)),
        )
        for (a, x), (b, y) in itertools.combinations(enumerate(matrix), 2)
        if x @ y
    ]
    df = spark.createDataFrame(entries, "item int, feature string, weight long")
    assert_same_rows(pairwise_cosine_similarity(df, tile_side), expected)


def hot_ids(spark):
    """Return 6,000 skewed rows: a third have a null ``cicid`` and another third share one value."""
    cicid_expr = (
        "int(CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id * 7 % 1000 - 100 END) AS cicid"
    )
    return spark.range(6000).selectExpr(cicid_expr, "id")


def test_export_sorted_orders_rows_across_files_and_splits_hot_keys(spark, tmp_path):
    export_sorted(hot_ids(spark), str(tmp_path), rows_per_file=400)
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(Path(tmp_path).glob("part-*"))
    ]
    keys = [
        -math.inf if row["cicid"] is None else row["cicid"]
        for rows in rows_by_file
        for row in rows
    ]

    assert len(keys) == 6000 and keys == sorted(keys)
    rank_by_key = {
        key: position for position, key in reversed(list(enumerate(keys, start=1)))
    }
    assert [row["sort_position"] for rows in rows_by_file for row in rows] == [
        rank_by_key[key] for key in keys
    ]
    assert max(map(len, rows_by_file)) <= 1000


@pytest.mark.parametrize("cuts", [[], [1e9], [500.0, 500.0, -7.5, 501.0]])
def test_ranks_are_independent_of_range_boundaries(spark, cuts):
    df = hot_ids(spark)
    assert_same_rows(
        sort_with_rank(df, "cicid", cuts),
        df.selectExpr("rank() OVER (ORDER BY cicid)", "*"),
    )


def test_stratified_sample_is_exact_deterministic_and_unbiased(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id < 40000, NULL, int(sqrt(id - 40000))) AS stratum"
    )
    sample = stratified_sample(df, ["stratum"], 100).collect()

    sizes = Counter(stratum for _, stratum in df.collect())
    assert Counter(stratum for _, stratum in sample) == {
        key: math.ceil(size / 100) for key, size in sizes.items()
    }
    assert len(set(sample)) == len(sample)
    assert_same_rows(
        stratified_sample(df.union(df).repartition(5), ["stratum"], 100), sample
    )
    quartile_counts = Counter(row.id // 10_000 for row in sample if row.stratum is None)
    assert all(65 <= quartile_counts[quartile] <= 135 for quartile in range(4))


def test_stratified_sample_at_full_rate_returns_all_distinct_rows(spark):
    df = spark.range(300).selectExpr("id % 100 AS id", "id % 2 AS stratum")
    assert_same_rows(stratified_sample(df, ["stratum"], 1), df.distinct())
