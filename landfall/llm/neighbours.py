"""Approximate nearest neighbour search by cosine similarity, using one pruned proximity graph per shard.

Input rows have a bigint ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if its id is null,
or its vector is null, all zeros, or contains a null or non-finite value. Duplicate ids are deduplicated by keeping the
smallest vector. Only vectors of the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
    combine_chunks,
)
from landfall.llm.proximity_graph import (
    BATCH_SIZE,
    NO_NODE,
    GraphParams,
    beam_search,
    build_graph,
)
from landfall.sources.scratch import materialize

_INDEX_SCHEMA = "dimension int, shard bigint, vec_id bigint, vector array<double>, node int, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors_df: DataFrame, shard_size: int = 8192, params: GraphParams = GraphParams()
) -> DataFrame:
    """Build a Parquet-compatible index of each vector with its ``shard``, graph ``node`` and that node's ``edges``.

    Vectors are hash-partitioned by id into shards of about ``shard_size`` rows, so clustered vectors cannot cause skew.
    Within a shard, vectors with the same direction share a node, so duplicates do not displace other neighbours.
    """
    shards = _assign_partitions(
        _clean_vectors(vectors_df), "shard", shard_size
    ).groupBy("dimension", "shard")
    return materialize(
        shards.applyInArrow(lambda table: _index_shard(table, params), _INDEX_SCHEMA),
        "vector-index",
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    beam_width: int = 96,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Runs a beam search of width ``beam_width`` on every shard, in blocks of ``block_size`` queries. The score is the
    exact cosine similarity in double precision, with ties broken by the smaller id. A query's own id is excluded, and
    fewer than ``k`` results are returned only if no more candidates exist.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries_df = _assign_partitions(_clean_vectors(queries_df), "block", block_size)
    group_keys = ["dimension", "shard", "block"]
    shards = _replicate_across_partitions(index_df, queries_df, "block").groupBy(
        *group_keys
    )
    blocks = _replicate_across_partitions(queries_df, index_df, "shard").groupBy(
        *group_keys
    )
    candidates_df = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(beam_width, k + 1)),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    df = df.dropna().filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    return (
        df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Assign each row a hash partition. The broadcast is small: ``n`` distinct dimensions need ``n * n / 2`` values."""
    counts_df = df.groupBy("dimension").agg(
        F.ceil(F.count("*") / target_size).alias(partition_col)
    )
    return df.join(F.broadcast(counts_df), "dimension").withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.col(partition_col))
    )


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of ``other_df`` for the same vector dimension."""
    max_partition_df = other_df.groupBy("dimension").agg(
        F.max(partition_col).alias(partition_col)
    )
    return df.join(F.broadcast(max_partition_df), "dimension").withColumn(
        partition_col, F.explode(F.sequence(F.lit(0), partition_col))
    )


def _to_matrix_and_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their L2 norms. Each is scaled by a power of two, which is exact and prevents overflow."""
    vectors = (
        combine_chunks(table["vector"]).flatten().to_numpy().reshape(len(table), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (vectors / norms[:, None]).astype(np.float32)


def _index_shard(table: pa.Table, params: GraphParams) -> pa.Table:
    points, row_to_point = np.unique(
        _normalize_vectors(*_to_matrix_and_norms(table)), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(points))
    medoid = np.argmax(points[order] @ points.mean(axis=0))
    order[[0, medoid]] = order[[medoid, 0]]
    nodes = order.argsort()[row_to_point.ravel()].astype(np.int32)
    edges = build_graph(points[order], params)[nodes].astype(np.int32)
    adjacency_lists = pa.ListArray.from_arrays(
        lengths_to_offsets((edges != NO_NODE).sum(axis=1)), edges[edges != NO_NODE]
    )
    return table.append_column("node", pa.array(nodes)).append_column(
        "edges", adjacency_lists
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids, (vectors, norms) = shard["vec_id"].to_numpy(), _to_matrix_and_norms(shard)
    node_starts = np.flatnonzero(mark_run_starts(shard["node"].to_numpy()))
    # Rows in a node tie on score, so only the k smallest ids can rank. Take one extra in case one is the query's id.
    candidate_counts = np.minimum(np.diff(node_starts, append=len(shard)), k + 1)
    points = _normalize_vectors(vectors, norms)[node_starts]
    edges = _pad_adjacency_lists(combine_chunks(shard["edges"].take(node_starts)))

    results = []
    for start in range(0, len(block), BATCH_SIZE):
        batch = block.slice(start, BATCH_SIZE)
        query_ids, (queries, query_norms) = batch[
            "vec_id"
        ].to_numpy(), _to_matrix_and_norms(batch)
        nearest, _ = beam_search(
            points, edges, _normalize_vectors(queries, query_norms), beam_width
        )
        query_idx, beam_idx = np.nonzero(nearest != NO_NODE)
        nodes = nearest[query_idx, beam_idx]
        query_idx = np.repeat(query_idx, candidate_counts[nodes])
        row_idx = expand_ranges(node_starts[nodes], candidate_counts[nodes])
        not_self = ids[row_idx] != query_ids[query_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        scores = (queries[query_idx] * vectors[row_idx]).sum(axis=1) / (
            query_norms[query_idx] * norms[row_idx]
        )
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            expand_ranges(0, np.bincount(query_idx)) < k
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _pad_adjacency_lists(adjacency_lists: pa.ListArray) -> np.ndarray:
    degrees = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(adjacency_lists), max(degrees.max(), 1)), NO_NODE, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = (
        adjacency_lists.flatten().to_numpy()
    )
    return edges
