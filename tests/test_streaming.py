"""Test that streaming results match batch results, regardless of micro-batch boundaries or interruptions."""

import random
from pathlib import Path

import pytest
from landfall.sources.inputs import Inputs
from landfall.statements import statement
from landfall.streaming import queries, totals
from landfall.streaming.runner import StreamRun
from tests import samples
from tests.compare import assert_same_rows

STREAMING_INPUTS = ("arrivals", "arrival_revisions", "sas_files")


def deliveries(folder: Path):
    """Write the edge-case inputs in two randomly ordered batches, yielding the data folder path after each."""
    inputs = samples.edge_case_inputs()
    samples.append_input_file(folder, "country_codes", inputs["country_codes"])
    for name in STREAMING_INPUTS:
        random.Random(0).shuffle(inputs[name])
    for batch_index in range(2):
        for name in STREAMING_INPUTS:
            samples.append_input_file(folder, name, inputs[name][batch_index::2])
        yield str(folder)


def remove_last_commit(output_folder: Path) -> None:
    """Delete the latest checkpoint commit to force a replay, simulating a crash between batch write and commit."""
    (commits_folder,) = output_folder.glob("_checkpoints/*/progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_folder.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_folder / name).unlink(missing_ok=True)


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    samples.append_input_file(tmp_path, "arrivals", [samples.arrival(None)])
    arrivals_df = Inputs.in_folder(spark, str(tmp_path)).stream(
        "arrivals", files_per_batch=1
    )
    table = totals.quality_counts_table(spark, f"{tmp_path}/counts")
    query = totals.monitor_quality(
        arrivals_df, table, StreamRun(f"{tmp_path}/checkpoint", interval="1 second")
    )
    try:
        query.processAllAvailable()
        assert table.read().collect() == [(1.0, 1, 1, 0, 0, 0)]
        samples.append_input_file(
            tmp_path, "arrivals", [samples.arrival(1, i94port="000")]
        )
        query.processAllAvailable()
        assert table.read().collect() == [(1.0, 2, 1, 1, 0, 0)]
    finally:
        query.stop()


def test_stream_history_is_partitioned_by_month_and_compacted(spark, tmp_path):
    for cicid in range(4):
        samples.append_input_file(
            tmp_path, "arrivals", [samples.arrival(cicid), samples.arrival(0)]
        )
    arrivals_df = Inputs.in_folder(spark, str(tmp_path)).stream(
        "arrivals", files_per_batch=1
    )
    table = totals.origin_counts_table(spark, f"{tmp_path}/counts")
    countries = [("101", "ALDA")]
    config = StreamRun(f"{tmp_path}/checkpoint", tidy_every=2)
    totals.count_origins(
        arrivals_df,
        samples.to_dataframe(spark, "country_codes", countries),
        table,
        config,
    ).awaitTermination()
    assert [row.arrivals for row in table.read().collect()] == [4]
    (file,) = tmp_path.glob("checkpoint/travellers/*/part-*")
    assert file.parent.name == "arrival_month=2016-01-01"


def test_no_window_starts_before_year_one(spark, tmp_path):
    samples.append_input_file(
        tmp_path,
        "arrivals",
        [samples.arrival(1, arrdate=samples.to_sas_date("0001-01-02"))],
    )
    windows_df = queries.stream_port_windows(spark, str(tmp_path)).selectExpr(
        "string(window_start)"
    )
    assert_same_rows(windows_df, [("0001-01-01",), ("0001-01-02",)])


def test_late_stale_revision_is_ignored_and_null_key_revision_is_quarantined(
    spark, tmp_path
):
    null_key_revision = samples.revision(3, "2016-03-01", None)
    for revision in (
        samples.revision(1, "2016-03-02", 7, i94port="NEW"),
        samples.revision(2, "2016-03-01", 7),
    ):
        samples.append_input_file(
            tmp_path, "arrival_revisions", [revision, null_key_revision]
        )
        latest_df = queries.stream_latest_revision(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert latest_df.select("revision_id", "iata_code").collect() == [(1, "NEW")]
    assert spark.read.parquet(f"{tmp_path}/output/unkeyed_revisions").select(
        "revision_id"
    ).collect() == [(3,)]
