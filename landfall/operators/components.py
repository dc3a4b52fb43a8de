"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import join_summary
from landfall.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` linked to another node by the bigint columns ``a`` and ``b``.

    Each component is labelled with an arbitrary member node. Uses local contraction (Lacki, Mirrokni and Wlodarczyk,
    2018): every node picks the lowest-hash node within two hops as its representative, and nodes with the same
    representative are merged, until no edges remain. A star takes one iteration and a chain a logarithmic number. The
    neighbours of a high-degree node are only ever aggregated or joined, never collected.
    """
    with Workspace("contraction") as workspace:
        edges = workspace.save(edges.select("a", "b").filter("a <> b"))
        mappings = []
        while not edges.isEmpty():
            mappings.append(
                workspace.save(_pick_two_hop_representatives(edges, seed=len(mappings)))
            )
            edges = workspace.replace(edges, _contract_edges(edges, mappings[-1]))

        components = (mappings.pop() if mappings else edges).toDF("node", "component")
        for mapping in reversed(mappings):
            joined = mapping.join(
                components.withColumnRenamed("node", "merged"), "merged", "left"
            )
            components = joined.selectExpr(
                "node", "coalesce(component, merged) AS component"
            )
        return materialize(components, "components")


def _pick_two_hop_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_by_hash = F.expr(f"min_by(merged, xxhash64({seed}, merged)) AS merged")
    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    )
    min_endpoint = f"if(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour) AS merged"
    one_hop_min = (
        adjacency.selectExpr("neighbour", min_endpoint)
        .groupBy("neighbour")
        .agg(min_by_hash)
    )
    return (
        join_summary(adjacency, one_hop_min, ["neighbour"])
        .groupBy("node")
        .agg(min_by_hash)
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
