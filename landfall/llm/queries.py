"""Corpus preparation queries over the tables in a data directory, using the production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import importance, jaccard, neighbours, quality, recipe, sharding
from landfall.llm.line_templates import drop_template_lines
from landfall.llm.packing import pack
from landfall.llm.pseudonyms import pseudonymize
from landfall.llm.recipe import read_table
from landfall.llm.substrings import remove_repeated_spans
from landfall.llm.texts import WHITESPACE_CHARS


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(_read_texts(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.with_duplicate_clusters(
        _read_texts(spark, data_dir), width=5, threshold=0.75
    ).drop("text")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, and flag whether importance resampling selects it."""
    labels_df = read_table(spark, data_dir, "labels")
    return importance.resample_towards_labels(
        _read_texts(spark, data_dir), labels_df
    ).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would map to if one more shard were added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    weights = [1.0] * recipe.NUM_SHARDS
    scaled_out_shard = sharding.shard_for_key(F.col("doc_id"), [*weights, 1.0])
    return sharding.assign_shards(manifest_df, weights).withColumn(
        "grown_shard", scaled_out_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, calibrated probability of being high quality, and ``kept`` flag."""
    docs_df = _read_texts(spark, data_dir)
    scored_df = quality.score_documents(
        docs_df, quality.train(docs_df, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        *scored_df.drop("text", "probability").columns, "probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    return recipe.build_training_mix(read_table(spark, data_dir, "documents")).usage()


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal identifiers in each document with format-preserving pseudonyms."""
    return pseudonymize(_read_texts(spark, data_dir), recipe.get_pseudonym_key(spark))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word spans, and a SHA-256 digest of the remaining words."""
    deduped_df = remove_repeated_spans(_read_texts(spark, data_dir), window=35)
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")),
            rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]",
            " ",
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk within 1,024-token training sequences."""
    return pack(
        recipe.build_training_chunks(_read_texts(spark, data_dir)).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
