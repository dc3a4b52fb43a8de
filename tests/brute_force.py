"""Brute-force reference implementations of what the library computes on Spark."""

import io
import struct

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pandas.io.sas.sas_constants import magic

from landfall import schemas


def components(edges: list[tuple[int, int]]) -> list[list[int]]:
    """Return the sorted connected components that have more than one node."""
    groups: list[set[int]] = []
    for edge in map(set, edges):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    return sorted(sorted(group) for group in groups if len(group) > 1)


def pagerank(edges: list[tuple], damping: float) -> dict:
    """Compute PageRank by solving the linear system for the random walk's stationary distribution."""
    node_index = {
        node: index
        for index, node in enumerate(
            sorted({node for edge in edges for node in edge[:2]})
        )
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - damping * transitions.T, teleport
            ),
        )
    )


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance between two (longitude, latitude) points, using the angle between their vectors."""
    u, v = (
        (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
        for lon, lat in np.radians([a, b])
    )
    return 6371 * np.arctan2(np.linalg.norm(np.cross(u, v)), np.dot(u, v))


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def read_sas_files(data_dir: str) -> dict[str, bytes]:
    """Return the contents of a data folder's SAS files, keyed by file name."""
    return {
        file["file_name"]: file["content"]
        for file in pq.read_table(f"{data_dir}/sas_files.parquet").to_pylist()
    }


def read_sas_table(content: bytes) -> pd.DataFrame | None:
    """Read a whole SAS file with the stock pandas reader and lowercase its column names. Return None if unreadable."""
    if not content.startswith(magic):
        return None
    header_bytes, page_bytes, page_count = struct.unpack_from("<III", content, 196)
    if len(content) < header_bytes + page_bytes * page_count:
        return None
    return (
        SAS7BDATReader(io.BytesIO(content), convert_dates=False, encoding="utf-8")
        .read()
        .rename(columns=str.lower)
    )


def landed_records(data_dir: str) -> list[tuple]:
    """Return the file name and raw column values for each record in every readable file."""
    tables = {
        name: read_sas_table(content)
        for name, content in read_sas_files(data_dir).items()
    }
    return [
        (name, *(None if pd.isna(value) else value for value in record))
        for name, table in tables.items()
        if table is not None
        for record in table.reindex(columns=schemas.ARRIVALS.names).itertuples(
            index=False
        )
    ]
