"""Exact Jaccard similarity self-join of documents on their word shingles.

A document's shingle set contains its distinct ``width``-word n-grams, with ASCII letters lowercased. A shorter text
is a single shingle. A null or blank text has an empty set and matches nothing. Two sets are *similar* if the size of
their intersection is at least ``threshold`` times that of their union. Shingles are compared by their 64-bit hashes.

A candidate pair must share at least the lower of its two required prefix match counts (see ``shingles``), and every
candidate is verified against the full sets. Identical texts are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import digest
from landfall.llm.blocks import BLOCK_BYTES, BlockedCorpus
from landfall.llm.shingles import build_ordered_shingle_sets
from landfall.operators.components import connected_components
from landfall.operators.joins import join_summary
from landfall.sources.scratch import Workspace, materialize

# Each shingle's posting list is self-joined in tiles of roughly TILE x TILE entries.
TILE = 256


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all similar pairs of distinct texts: ``doc_id`` and ``other_id`` (each text's minimum id) and ``jaccard``.

    Pair count is quadratic in cluster size; :func:`with_duplicate_clusters` finds clusters without listing every pair.
    """
    ratio = _threshold_to_fraction(width, threshold)
    with Workspace("jaccard") as workspace:
        sets = workspace.save(
            build_ordered_shingle_sets(BlockedCorpus(docs, block_bytes), width, ratio)
        )
        pairs = _verify_candidates(
            _find_cross_cluster_candidates(
                workspace.save(_explode_prefixes(sets, ratio)), ratio
            ),
            sets,
            ratio,
        )
        id_lookup = (
            _get_min_id_per_digest(docs).join(sets, "digest").select("id", "first_id")
        )
        doc_pairs = pairs.join(id_lookup.toDF("a", "x"), "a").join(
            id_lookup.toDF("b", "y"), "b"
        )
        ordered_pairs = doc_pairs.selectExpr(
            "if(y < x, y, x) AS doc_id", "if(y < x, x, y) AS other_id", "jaccard"
        )
        return materialize(ordered_pairs, "similar-pairs")


def with_duplicate_clusters(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles`` (shingle set size) and ``component_id`` (minimum id in the document's connected component).

    All rows are returned. Clustering uses only the text, so repeated rows are treated as duplicates. A row with a
    null id is assigned to a cluster but does not determine its ``component_id``.
    """
    clustered = _join_rows_to_clusters(docs, width, threshold, block_bytes)
    passthrough_fields = F.col("row").dropFields("n_shingles", "component_id")
    return clustered.withColumn("row", passthrough_fields).select(
        "row.*", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, unchanged, breaking ties by lowest digest.

    Documents with no words are not clustered and are only deduplicated on id and text.
    """
    clustered = _join_rows_to_clusters(docs, width, threshold, block_bytes)
    canonical_rows = clustered.filter(
        "row.doc_id <=> component_id AND digest = first_digest"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id_key", "digest").orderBy("digest")
    )
    return (
        canonical_rows.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )


def _threshold_to_fraction(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _get_min_id_per_digest(docs: DataFrame) -> DataFrame:
    return docs.groupBy(digest("text").alias("digest")).agg(
        F.min("doc_id").alias("first_id")
    )


def _join_rows_to_clusters(
    docs: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Join each document, as a ``row`` struct, to its cluster. Joining on id and digest avoids skew from duplicates."""
    ratio = _threshold_to_fraction(width, threshold)
    join_keys = [F.xxhash64("doc_id").alias("id_key"), digest("text").alias("digest")]
    with Workspace("jaccard") as workspace:
        sets = workspace.save(
            build_ordered_shingle_sets(BlockedCorpus(docs, block_bytes), width, ratio)
        )
        members = docs.groupBy(*join_keys).agg(F.min("doc_id").alias("doc_id"))
        members = members.join(_cluster_texts(sets, ratio, workspace), "digest")
        canonical_members = members.groupBy("class").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
        )
        assignments = join_summary(members, canonical_members, ["class"]).selectExpr(
            "id_key",
            "digest",
            "size AS n_shingles",
            "if(size = 0, doc_id, first.doc_id) AS component_id",
            "first.digest AS first_digest",
        )
        assignments = materialize(assignments, "classes")
    return docs.select(F.struct("*").alias("row"), *join_keys).join(
        assignments, ["id_key", "digest"]
    )


def _cluster_texts(sets: DataFrame, ratio: Fraction, workspace: Workspace) -> DataFrame:
    """Assign a cluster id (``class``) to each distinct text.

    The first pass compares each text with a few leaders, which clusters near duplicates in linear time. The second
    pass verifies all cross-cluster candidates. The skipped pairs are already connected.
    """
    prefixes = workspace.save(_explode_prefixes(sets, ratio))
    initial_components = connected_components(
        _verify_candidates(
            workspace.save(_find_leader_candidates(prefixes, ratio)), sets, ratio
        )
    )
    candidates = workspace.save(
        _find_cross_cluster_candidates(
            _merge_clusters(prefixes, initial_components), ratio
        )
    )
    merged_components = connected_components(
        _verify_candidates(candidates, sets, ratio).selectExpr(
            "class_a AS a", "class_b AS b"
        )
    )
    return _merge_clusters(
        _merge_clusters(
            sets.selectExpr("digest", "size", "id AS class"), initial_components
        ),
        merged_components,
    )


def _merge_clusters(texts: DataFrame, components: DataFrame) -> DataFrame:
    merged = texts.join(components.toDF("class", "component"), "class", "left")
    return merged.withColumn("class", F.coalesce("component", "class")).drop(
        "component"
    )


def _explode_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per prefix ``shingle`` with its offset in the set (``before``). Each text is a singleton cluster.

    The prefix length is computed for the smallest possible matching set. A shingle is then pruned if its position
    rules out a match even with the smallest text that actually contains it. This avoids pairing variants just below
    the threshold with an entire cluster of near duplicates.
    """
    prefix_length = F.size("shared") - _ceil_fraction("size", ratio) + F.col("matches")
    prefix = F.posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
        "position", "shingle"
    )
    entries = sets.filter("matches > 0").select(
        "*", F.size("shared").alias("n_shared"), prefix
    )
    min_sizes = entries.groupBy("shingle").agg(F.min("size").alias("smallest"))
    min_overlap = _ceil_fraction("size + smallest", ratio / (1 + ratio))
    return (
        join_summary(entries, min_sizes, ["shingle"])
        .filter(F.expr("n_shared - greatest(position - matches + 1, 0)") >= min_overlap)
        .selectExpr("*", "size - n_shared + position AS before", "id AS class")
        .drop("digest", "shared", "position", "smallest")
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    return prefixes.selectExpr(
        "shingle",
        "commonness",
        "struct(before, id, class, size, matches, n_shared) AS entry",
    )


def _ceil_fraction(size: str, ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` using integer arithmetic."""
    return F.expr(
        f"(({size}) * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _find_leader_candidates(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Generate candidate pairs between each text and the leaders of its prefix shingles.

    A shingle's leader is the text in its posting list whose shingles are most frequent. Among near duplicates this is
    the least edited text, which is similar to the largest number of others.
    """
    postings = _build_postings(prefixes)
    leaders = postings.groupBy("shingle").agg(
        F.max_by("entry", F.struct("commonness", "entry.id")).alias("y")
    )
    pairs = join_summary(
        postings.selectExpr("shingle", "entry AS x"), leaders, ["shingle"]
    )
    return _filter_by_prefix_overlap(pairs.filter("x.id <> y.id"), ratio)


def _find_cross_cluster_candidates(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Generate all candidate pairs whose texts belong to different clusters.

    Postings in a shingle's largest cluster are never joined to each other.
    """
    postings = _build_postings(prefixes)
    shingle_stats = (
        postings.groupBy("shingle", "entry.class")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "class"))["class"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / TILE).alias("tile_rows"),
            F.ceil(F.sum("count") / TILE).alias("tile_columns"),
        )
    )
    postings = join_summary(
        postings, shingle_stats.filter("tile_rows > 0"), ["shingle"]
    )
    smaller_cluster_postings = postings.filter("entry.class <> largest").selectExpr(
        "shingle",
        "pmod(xxhash64(entry.id), tile_rows) AS tile_row",
        "explode(sequence(0, tile_columns - 1)) AS tile_column",
        "entry AS x",
    )
    all_postings = postings.selectExpr(
        "shingle",
        "explode(sequence(0, tile_rows - 1)) AS tile_row",
        "pmod(xxhash64(entry.id), tile_columns) AS tile_column",
        "entry.class = largest AS inside",
        "entry AS y",
    )
    pairs = smaller_cluster_postings.join(
        all_postings, ["shingle", "tile_row", "tile_column"]
    ).filter("inside OR x.class < y.class")
    return _filter_by_prefix_overlap(
        pairs.selectExpr("if(x.id < y.id, x, y) AS x", "if(x.id < y.id, y, x) AS y"),
        ratio,
    )


def _filter_by_prefix_overlap(pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Return text pairs (``a``, ``b``) whose postings ``x`` and ``y`` pass the positional and prefix count filters."""
    min_overlap = _ceil_fraction("x.size + y.size", ratio / (1 + ratio))
    min_matches = F.least("x.matches", "y.matches")
    suffix_length = F.expr("least(x.size - x.before, y.size - y.before)")
    return (
        pairs.filter(
            (F.least("x.n_shared", "y.n_shared") >= min_overlap)
            & (suffix_length + min_matches > min_overlap)
        )
        .select("x.id", "y.id", "x.class", "y.class", min_matches)
        .toDF("a", "b", "class_a", "class_b", "needed")
        .groupBy("a", "b", "class_a", "class_b", "needed")
        .agg(F.count("*").alias("found"))
        .filter("found >= needed")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep the candidate pairs that meet the similarity threshold and add their ``jaccard`` score."""
    sets = sets.filter("matches > 0").select("id", "size", "shared")
    return (
        candidates.join(sets.toDF("a", "size_a", "shared_a"), "a")
        .join(sets.toDF("b", "size_b", "shared_b"), "b")
        .withColumn("common", F.size(F.array_intersect("shared_a", "shared_b")))
        .filter(
            F.col("common") >= _ceil_fraction("size_a + size_b", ratio / (1 + ratio))
        )
        .selectExpr(
            *candidates.columns, "common / (size_a + size_b - common) AS jaccard"
        )
    )
