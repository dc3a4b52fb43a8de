"""Proximity graph over one shard of unit vectors (Vamana; Subramanya et al., 2019).

Points are inserted in batches, and all searches in a batch advance in lockstep, so operations are vectorized.
The metric is cosine distance (1 - cosine similarity). Rows of node ids are padded with ``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import expand_ranges

NO_NODE = -1
BATCH_SIZE = 256

_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters. Each node keeps up to ``degree`` edges from a beam search of width ``beam``.

    An edge is pruned if a selected neighbour is more than ``alpha`` times closer to its target than the node itself is.
    """

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.beam, self.alpha) < 1:
            raise ValueError(f"{self} needs values of at least 1")


def build_graph(points: np.ndarray, params: GraphParams) -> np.ndarray:
    """Return each point's outgoing edges. Point 0 is the search entry point; the rest should be in random order.

    In addition to its pruned edges, each point links to the next one, so pruning can never make a point unreachable.
    """
    num_points = len(points)
    # Allocate twice the final degree so that a node is pruned only after it accumulates many reverse edges.
    edges = np.full((num_points, 2 * params.degree), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        nodes = np.arange(
            num_inserted, min(num_inserted + min(num_inserted, BATCH_SIZE), num_points)
        )
        _, visited = beam_search(points, edges, points[nodes], params.beam)
        edges[nodes, : params.degree] = robust_prune(points, nodes, visited, params)
        _add_reverse_edges(points, edges, nodes, params)
        num_inserted += len(nodes)

    pruned_edges = robust_prune(points, np.arange(num_points), edges, params)
    next_nodes = np.append(np.arange(1, num_points), NO_NODE)[:, None]
    return np.hstack(
        [
            pruned_edges,
            np.where(
                (pruned_edges == next_nodes).any(axis=1, keepdims=True),
                NO_NODE,
                next_nodes,
            ),
        ]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each query, the ``beam_width`` nearest nodes found (nearest first) and all expanded nodes.

    Each beam entry is packed into one integer that sorts by distance: distance bits, node id and an "expanded" flag.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [0, NO_NODE]] = True
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    beams[:, 0] = _encode_beam_entries(1 - queries @ points[0], 0)
    visited = []
    while len(active := np.flatnonzero((unexpanded := (beams & 1) == 0).any(axis=1))):
        nearest = unexpanded[active].argmax(axis=1)
        beams[active, nearest] |= 1
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active] = _decode_node_ids(beams[active, nearest])

        neighbours = edges[visited[-1][active]]
        row, column = np.nonzero(~seen[active[:, None], neighbours])
        query_idx = active[row]
        nodes = neighbours[row, column]
        seen[query_idx, nodes] = True
        new_entries = np.full(neighbours.shape, _EMPTY_ENTRY)
        new_entries[row, column] = _encode_beam_entries(
            _cosine_distances(
                queries.take(query_idx, axis=0), points.take(nodes, axis=0)
            ),
            nodes,
        )
        beams[active] = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
            :, :beam_width
        ]
    return np.where(beams == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(beams)), np.stack(
        visited, axis=1
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of candidates.

    Greedily selects the nearest candidate that is closer to the node than to any selected neighbour. If none qualifies,
    the condition is relaxed by ``alpha``, which admits the long-range edges that shorten searches.
    """
    selected = np.full((len(nodes), params.degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        nearest, dist_to_node = _sort_by_distance(
            points, nodes[batch], candidates[batch], 2 * params.degree + params.beam
        )
        candidate_points = points[nearest]
        rows = np.arange(len(nearest))
        pairwise_dist = np.maximum(
            1 - candidate_points @ candidate_points.transpose(0, 2, 1), 0
        )
        dist_to_selected = np.where(
            nearest == NO_NODE, np.float32(0), np.float32(np.inf)
        )
        for slot in range(params.degree):
            priority = (dist_to_selected > dist_to_node).view(np.int8) + (
                params.alpha * dist_to_selected > dist_to_node
            )
            best = priority.argmax(axis=1)
            selected[batch, slot] = np.where(
                priority[rows, best] > 0, nearest[rows, best], NO_NODE
            )
            np.minimum(
                dist_to_selected, pairwise_dist[rows, best], out=dist_to_selected
            )
            dist_to_selected[rows, best] = 0
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, params: GraphParams
) -> None:
    """Add reverse edges to the new nodes from their neighbours, pruning any adjacency list that overflows."""
    row, column = np.nonzero(edges[nodes] != NO_NODE)
    neighbours = edges[nodes[row], column]
    targets, counts = np.unique(neighbours, return_counts=True)
    capacity = edges.shape[1]
    degrees = (edges[targets] != NO_NODE).sum(axis=1)
    extended_edges = np.hstack(
        [edges[targets], np.full((len(targets), counts.max()), NO_NODE, np.int32)]
    )
    extended_edges[
        np.repeat(np.arange(len(targets)), counts), expand_ranges(degrees, counts)
    ] = nodes[row[neighbours.argsort(kind="stable")]]
    overflows = degrees + counts > capacity
    edges[targets] = np.where(overflows[:, None], NO_NODE, extended_edges[:, :capacity])
    edges[targets[overflows], : params.degree] = robust_prune(
        points, targets[overflows], extended_edges[overflows], params
    )


def _sort_by_distance(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    row, column = np.nonzero(candidates != NO_NODE)
    distances = np.full(candidates.shape, np.inf, np.float32)
    distances[row, column] = np.maximum(
        _cosine_distances(points[nodes[row]], points[candidates[row, column]]), 0
    )
    order = distances.argsort(axis=1, kind="stable")[
        :, : min(max_candidates, np.bincount(row, minlength=1).max() + 1)
    ]
    return np.take_along_axis(candidates, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )


def _cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return 1 - np.einsum("ij,ij->i", left, right)


def _encode_beam_entries(distances: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return np.abs(distances).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
