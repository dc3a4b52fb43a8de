"""Weighted PageRank."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import join_summary
from landfall.sources.scratch import Workspace, materialize

EDGES_PER_TASK = 1_000_000
_STEPS_PER_ROUND = 8


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the ``score`` of every ``node`` from edges with string ``source`` and ``target`` and positive ``weight``.

    Teleports and transitions from dangling nodes are uniform over all nodes, so the scores are proportional to the
    solution of ``visits = 1 + damping * (incoming visits)``. Each round propagates the current residual along the
    edges for a few steps, then updates the estimate with the linear combination of those steps that minimizes the
    residual (restarted GMRES). Iteration stops once the residual bounds the total error by ``tolerance``.

    Each step is a join and a sum. Edges are shuffled once, with high-degree nodes salted into groups of
    ``edges_per_task`` edges.
    """
    with Workspace("pagerank") as workspace:
        edges = workspace.save(edges.select("source", "target", "weight"))
        endpoints = edges.selectExpr(
            "stack(2, source, weight, target, NULL) AS (node, weight)"
        )
        n_salts = F.expr(f"count(weight) DIV {edges_per_task} + 1 AS parts")
        nodes = workspace.save(
            endpoints.groupBy("node").agg(F.expr("sum(weight) AS outgoing"), n_salts)
        )
        transitions = join_summary(
            edges.withColumnRenamed("source", "node"), nodes, ["node"]
        ).selectExpr(
            "node",
            "pmod(xxhash64(target), parts) AS part",
            "target",
            f"{damping}D * weight / outgoing AS flow",
        )
        n_partitions = (
            edges.count() // edges_per_task
            + edges.sparkSession.sparkContext.defaultParallelism
        )
        transitions = transitions.repartition(n_partitions, "node", "part").persist()
        try:
            state = workspace.save(
                nodes.selectExpr("node", "parts", "0D AS visits", "1D AS step_0")
            )
            estimate, total, residual = state, 0.0, 1.0
            while 2 * residual > tolerance * (1 - damping) * total:
                for step in range(_STEPS_PER_ROUND):
                    estimate = state = workspace.replace(
                        state, _propagate_step(estimate, transitions, step)
                    )
                estimate, total, residual = _extrapolate_estimate(state)
        finally:
            transitions.unpersist()
        return materialize(
            estimate.select("node", (F.col("visits") / total).alias("score")), "scores"
        )


def _propagate_step(state: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Propagate the latest step column along the edges and add each node's incoming sum as the next step column."""
    senders = state.selectExpr(
        "node", "explode(sequence(0, parts - 1)) AS part", f"step_{step} AS sent"
    )
    messages = transitions.join(senders, ["node", "part"]).selectExpr(
        "target AS node", f"flow * sent AS step_{step + 1}"
    )
    combined = state.unionByName(messages, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in combined.columns[1:]
        )
    )


def _extrapolate_estimate(state: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next estimate, its total visits and the L1 norm of its residual.

    Setting every coefficient to 1 gives the power method. That is the fallback, so no round converges more slowly.
    """
    steps = range(_STEPS_PER_ROUND)
    columns = [*(f"(step_{step} - step_{step + 1})" for step in steps), "step_0"]
    products = state.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in columns[:-1] for b in columns)
    ).first()
    products = np.reshape(products, (len(steps), -1))
    candidates = [
        np.linalg.lstsq(products[:, :-1], products[:, -1], rcond=1e-14)[0].tolist(),
        [1.0] * len(steps),
    ]

    def build_weighted_sum(coeffs: Sequence[float], terms: Sequence[str]) -> str:
        return " + ".join(f"{coeff!r}D * {term}" for coeff, term in zip(coeffs, terms))

    visits = [
        f"visits + ({build_weighted_sum(coeffs, [f'step_{step}' for step in steps])})"
        for coeffs in candidates
    ]
    residuals = [
        f"step_0 - ({build_weighted_sum(coeffs, columns)})" for coeffs in candidates
    ]
    measures = [*visits, *(f"abs({residual})" for residual in residuals)]
    totals, norms = np.reshape(
        state.selectExpr(*(f"coalesce(sum({value}), 0)" for value in measures)).first(),
        (2, -1),
    )
    best = norms.argmin()
    estimate = state.selectExpr(
        "node", "parts", f"{visits[best]} AS visits", f"{residuals[best]} AS step_0"
    )
    return estimate, float(totals[best]), float(norms[best])
