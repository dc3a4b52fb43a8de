"""End-to-end tests for the named queries and the corpus pipeline."""

import duckdb
import pytest

import corpus_pipeline
from landfall.llm import queries
from landfall.llm.recipe import read_table
from landfall.sources.scratch import materialize
from landfall.statements import statement
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    labelled_corpus,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EXPECTED_COLUMNS = {
    queries.template_line_dedup: "doc_id text n_lines n_dropped",
    queries.importance_sample: "doc_id log_weight sample_key kept",
    queries.shard_assignment: "doc_id size text_crc32 law shard slot grown_shard",
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept probability"
    ),
    queries.source_mix: "doc_id size source_size target taken source",
    queries.pseudonymous_documents: "doc_id text pseudonyms n_pseudonyms",
    queries.packed_pieces: "doc_id piece start length ids_crc32 sequence_id offset",
}


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.repeated_span_removal]
)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, medium_data),
            connection.execute(statement(query.__name__)).fetchall(),
        )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_query_covers_every_document(spark, small_data, query):
    result = query(spark, small_data)
    assert result.columns == EXPECTED_COLUMNS[query].split()
    assert_same_rows(
        result.select("doc_id").distinct(),
        read_table(spark, small_data, "documents").select("doc_id"),
    )


def test_every_fiftieth_embedding_gets_five_neighbours(spark, small_data):
    expected = (
        read_table(spark, small_data, "embeddings")
        .filter("vec_id % 50 = 0")
        .selectExpr("vec_id", "5")
    )
    assert_same_rows(
        queries.nearest_neighbours(spark, small_data).groupBy("query_id").count(),
        expected,
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    bodies, true_labels, labels = labelled_corpus(spark)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    bodies += [bodies[151], replace_words(bodies[152], 1, 0)]
    texts = [
        f"{body}\nPage {doc_id} of the archive" for doc_id, body in enumerate(bodies)
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, None, [None, "a", "b", "c"][doc_id % 4], None)
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows + rows[1:2], SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        docs = materialize(
            stage(spark, with_conflicting_columns(docs, "kept"), str(tmp_path)), "test"
        )
        stage_outputs.append(docs.collect())

    filtered, trimmed, deduplicated, mixed, packed = stage_outputs
    clean_ids = {
        doc_id for doc_id, is_high_quality in enumerate(true_labels) if is_high_quality
    }
    assert clean_ids | {600, 601} <= {row.doc_id for row in filtered} and len(
        filtered
    ) < 0.87 * len(rows)
    assert all(
        row.text == bodies[row.doc_id] for row in trimmed if row.doc_id in clean_ids
    )
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    assert len(trimmed) == len(filtered)
    assert sorted(
        row.doc_id for row in deduplicated if row.doc_id in clean_ids | {600, 601}
    ) == sorted(clean_ids)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in output)
        for output in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=4)
    assert sorted(row.doc_id for row in packed if row.piece == 0) == sorted(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("position", "count"), [(0, 8), (1, 12), (2, 10), (3, None), (4, None)]
)
def test_each_stage_handles_edge_case_rows(spark, small_data, position, count):
    rows = [
        (10**6 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = spark.createDataFrame(
        rows + [(None, None, None, None, None), *[(None, "twice", "", "", 0)] * 2],
        SCHEMA,
    )
    actual = corpus_pipeline.STAGES[position][1](spark, docs, small_data).collect()
    assert len(actual) == count if count else len(actual) > len(rows)


def test_pipeline_packs_sequences_and_handles_empty_input(spark, small_data, tmp_path):
    packed = corpus_pipeline.run(spark, small_data)
    token_count, sequence_count = packed.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert 0.98 * 1024 * sequence_count <= token_count <= 1024 * sequence_count

    for name in ("documents", "labels"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
