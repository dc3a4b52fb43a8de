"""Maintenance jobs avoid redundant scans, regardless of the input data."""

from collections.abc import Callable
from unittest import mock

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.dealing import ROWS_PER_TASK
from landfall.operators.distinct import deduplicate_rows, find_new_rows
from landfall.operators.joins import MAX_BROADCAST_KEYS
from landfall.session import overriding
from landfall.sources.parquet import ParquetTable
from landfall.sources.scratch import materialize
from landfall.streaming.queries import stream_immigration_fact
from tests.compare import assert_same_rows
from tests.samples import NAN, arrival, to_dataframe
from tests.test_bounds import sequential_arrivals, get_partition_sizes
from tests.test_execution import get_final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented on every row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.filter(
            F.udf(lambda: read_count.add(1) or True, "boolean").asNondeterministic()()
        ),
        read_count,
    )


def count_records_read(spark, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of records that Spark tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList([], False, False, no_quantiles, [])
            .toVector()
        )
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    previous_stages = get_input_records_by_stage()
    job()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id not in previous_stages
    )


def sequential_rows(spark, start: int, end: int) -> DataFrame:
    return spark.range(start, end, 1, 2).selectExpr("id", "string(id % 2) AS part")


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    """Create a table with ids 0 to 99, partitioned by a string column."""
    df = sequential_rows(spark, 0, 100)
    table = ParquetTable(spark, str(tmp_path / "table"), df.schema, "part")
    table.append(df)
    return table


def test_append_missing_scans_stored_rows_once(spark, table):
    stored_df, read_count = with_row_counter(table.read())
    # Disable AQE, which could hide a redundant scan by cancelling it midway.
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        with mock.patch.object(ParquetTable, "read", return_value=stored_df):
            table.append_missing(sequential_rows(spark, 90, 110))
    assert read_count.value == 100
    assert_same_rows(table.read(), sequential_rows(spark, 0, 110))


def test_append_missing_does_not_deduplicate_twice(spark, table, capsys):
    with mock.patch.object(
        ParquetTable, "_save", side_effect=lambda df, *_, **__: df.explain()
    ):
        table.append_missing(sequential_rows(spark, 90, 110))
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Aggregate" not in plan


def test_find_new_rows_skips_count_and_broadcast_for_known_large_batch(spark, capsys):
    batch_df, read_count = with_row_counter(spark.range(3))
    new_df = find_new_rows(
        spark.range(1, 9), batch_df, distinct_count=MAX_BROADCAST_KEYS + 1
    )
    assert read_count.value == 0
    (join_node,) = [
        line
        for line in get_final_plan(new_df, capsys).splitlines()
        if "LeftSemi" in line
    ]
    assert "Broadcast" not in join_node and new_df.collect() == [(0,)]


def test_find_new_rows_matches_wide_rows_on_all_columns(spark):
    wide_df = materialize(
        spark.range(3).selectExpr(*(f"id % 1 AS c{n}" for n in range(39)), "id"), "wide"
    )
    assert [
        row.id
        for row in find_new_rows(
            wide_df.filter("id > 0"), wide_df, distinct_count=3
        ).collect()
    ] == [0]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_append_missing_is_idempotent_with_nulls_edge_cases_and_duplicates(
    spark, tmp_path, settings
):
    existing_rows = [
        (None, None, None),
        (1, NAN, "a"),
        (1, 0.0, "a"),
        (2, None, "x" * 300),
    ]
    new_rows = [(None, None, "a"), (1, None, "a"), (1, NAN, None), (2, None, "y" * 300)]
    batch_df = spark.createDataFrame(
        [*existing_rows, *new_rows, *new_rows, (1, -0.0, "a")],
        "id int, value double, part string",
    )
    table = ParquetTable(
        spark, str(tmp_path / "table"), batch_df.schema, "part", "id"
    ).create()
    with overriding(spark, settings):
        for df in (
            batch_df.limit(0),
            spark.createDataFrame(existing_rows, batch_df.schema),
            batch_df,
        ):
            table.append_missing(df)
        files_before = set(table.read().inputFiles())
        table.append_missing(batch_df)
    assert set(table.read().inputFiles()) == files_before
    assert_same_rows(table.read(), existing_rows + new_rows)


def test_large_first_micro_batch_is_scanned_twice_and_materialized_copy_once(
    spark, tmp_path
):
    count = ROWS_PER_TASK + 1
    sequential_arrivals(spark, count).write.parquet(f"{tmp_path}/arrivals.parquet")
    assert (
        count_records_read(
            spark,
            lambda: stream_immigration_fact(spark, str(tmp_path), f"{tmp_path}/lake"),
        )
        == 3 * count
    )
    assert spark.read.parquet(f"{tmp_path}/lake/immigration").count() == count


def test_micro_batch_dedup_sizes_partitions_and_detects_null_skew_in_one_scan(
    spark, capsys
):
    df, read_count = with_row_counter(
        spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    )
    deduped_df = deduplicate_rows(df, 2000, streamed=True)
    assert read_count.value == 30_000
    plan = get_final_plan(deduped_df, capsys)
    sizes = get_partition_sizes(deduped_df)
    assert plan.rindex("Exchange") < plan.rindex("HashAggregate")
    assert sum(sizes) == 20_001 and max(sizes) < 2000


@pytest.mark.parametrize("rows_per_task", [2, ROWS_PER_TASK])
def test_micro_batch_dedup_handles_empty_input_and_edge_cases(spark, rows_per_task):
    edge_cases = [(None, None), (1, None), (1, NAN), (1, 0.0)]
    df = spark.createDataFrame(
        [*edge_cases, *edge_cases, (1, -0.0)], "id int, value double"
    )
    assert_same_rows(deduplicate_rows(df, rows_per_task, streamed=True), edge_cases)
    assert deduplicate_rows(df.limit(0), rows_per_task, streamed=True).collect() == []
