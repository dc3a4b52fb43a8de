"""Fuzzy join on names using Levenshtein distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_edit_distance(
    names: DataFrame, candidates: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return distinct ``name`` and ``candidate`` pairs with equal keys and an edit ``distance`` up to ``max_edits``.

    If a candidate is split into ``max_edits + 1`` segments, at least one appears unchanged, at a nearby offset, in any
    matching name (Li, Deng, Wang and Feng, "Pass-Join", 2011). An equi-join on segments therefore finds every match,
    regardless of name length, without comparing each name to every candidate with the same join key.
    """
    num_segments = max_edits + 1
    start_expr = f"int(segment * size DIV {num_segments})"
    length_expr = f"int((segment + 1) * size DIV {num_segments}) - {start_expr}"
    candidate_segments = (
        candidates.select(*keys, "candidate")
        .distinct()
        .selectExpr(
            "*",
            "length(candidate) AS size",
            f"explode(sequence(0, {max_edits})) AS segment",
        )
        .withColumn(
            "text", F.expr(f"substr(candidate, {start_expr} + 1, {length_expr})")
        )
    )
    # Edits before a segment shift its offset; edits after it must account for the remaining length difference.
    probes = ", ".join(
        f"struct({length_diff} AS longer, {segment} AS segment, {shift} AS shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    name_segments = (
        names.select(*keys, "name")
        .distinct()
        .selectExpr("*", f"inline(array({probes}))")
        .withColumn("size", F.expr("length(name) - longer"))
        .filter(f"size >= 0 AND {start_expr} + shift >= 0")
        .withColumn(
            "text", F.expr(f"substr(name, {start_expr} + shift + 1, {length_expr})")
        )
    )
    return (
        name_segments.join(candidate_segments, [*keys, "size", "segment", "text"])
        .selectExpr(
            *keys,
            "name",
            "candidate",
            f"levenshtein(name, candidate, {max_edits}) AS distance",
        )
        .filter("distance >= 0")
        .distinct()
    )
