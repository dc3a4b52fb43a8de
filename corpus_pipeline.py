"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last return the same schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import importance, jaccard, line_templates, packing, recipe
from landfall.session import start_session
from landfall.sources.scratch import Workspace, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled high quality.

    Null and blank texts are dropped. Duplicates are either all kept or all dropped.
    """
    labels = recipe.read_table(spark, sf_dir, "labels")
    sampled = importance.resample_towards_labels(docs.select(DOCUMENT_COLUMNS), labels)
    return sampled.filter("kept").select(DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates. Null, emptied and duplicate documents are retained."""
    return _recompute_n_chars(
        line_templates.drop_template_lines(docs.select(DOCUMENT_COLUMNS))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return jaccard.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.75
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the passages in the training mix, once per epoch, with their source document ids.

    Texts without words are dropped.
    """
    return _recompute_n_chars(
        recipe.build_training_mix(docs.select(DOCUMENT_COLUMNS)).passages()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token id chunks and their positions in the training sequences. Null text counts as empty."""
    return packing.pack(
        recipe.build_training_chunks(docs.select("doc_id", "text")),
        recipe.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Workspace("corpus-stage") as workspace:
        docs = workspace.save(
            first_stage(spark, recipe.read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "packed-corpus")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(start_session("corpus pipeline"), arguments.data)
    ).write.parquet(arguments.output)
