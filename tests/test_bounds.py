"""Data volume on the driver and in each task stays bounded as tables grow."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.cli import discover_queries
from landfall.operators.distinct import deduplicate_clustered_by, find_new_rows
from landfall.operators.joins import semi_join, anti_join
from landfall.sources.parquet import ParquetTable
from landfall.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.samples import arrival, to_dataframe, write_data_folder
from tests.test_execution import get_final_plan


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def assert_repartitioned_before_aggregation(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
    assert plan.count("Exchange") - plan.count("Exchange SinglePartition") == 1


def sequential_arrivals(spark, count: int) -> DataFrame:
    """Return a single-partition DataFrame of arrivals that differ only in ``cicid``."""
    template_df = to_dataframe(spark, "arrivals", [arrival(0)])
    literals = [
        F.lit(value).cast(dtype).alias(name)
        for (name, dtype), value in zip(template_df.dtypes, template_df.first())
    ]
    return spark.range(0, count, 1, 1).select(
        F.expr("double(id) AS cicid"), *literals[1:]
    )


def test_large_compressible_batch_is_not_broadcast(spark, capsys):
    batch_df = materialize(spark.range(600_000), "batch")
    new_df = find_new_rows(materialize(spark.range(1, 600_005), "stored"), batch_df)
    (join_node,) = [
        line
        for line in get_final_plan(new_df, capsys).splitlines()
        if "LeftSemi" in line
    ]
    assert "Broadcast" not in join_node and new_df.collect() == [(0,)]


def test_clustered_dedup_bounds_partition_sizes_for_skewed_keys(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, NULL, id % 100) AS key", "id")
    deduped_df = deduplicate_clustered_by(df, "key", 2000)
    sizes = get_partition_sizes(deduped_df)
    assert sum(sizes) == 60_000 and max(sizes) < 2200
    assert (
        len(
            {
                (row.key, row.task)
                for row in deduped_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
            }
        )
        == 110
    )


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_anti_join_removes_only_matching_rows_above_broadcast_limit(spark, kind):
    df = spark.range(2000).selectExpr("int(nullif(id % 1000, 7)) AS key", "id")
    keys_df = spark.range(0, 1000, 5).selectExpr(f"{kind}(nullif(id, 0)) AS key")
    expected = [
        (None if n % 1000 == 7 else n % 1000, n)
        for n in range(2000)
        if n % 5 or not n % 1000
    ]
    assert_same_rows(anti_join(df, keys_df, broadcast_keys=4), expected)


@pytest.mark.parametrize(
    "kind, broadcast_keys", [("int", 4), ("bigint", 4), ("int", 1000)]
)
def test_semi_join_keeps_only_matching_rows(spark, kind, broadcast_keys):
    df = spark.range(2000).selectExpr("int(nullif(id % 1000, 7)) AS key", "id")
    keys_df = spark.range(0, 2000, 5).selectExpr(f"{kind}(nullif(id % 1000, 0)) AS key")
    expected = [(n % 1000, n) for n in range(0, 2000, 5) if n % 1000]
    assert_same_rows(semi_join(df, keys_df, broadcast_keys), expected)


def test_replace_keys_finds_affected_partitions_without_aggregating_stored_keys(
    spark, tmp_path, capsys
):
    df = spark.range(100).selectExpr("id", "string(id % 4) AS part")
    table = ParquetTable(spark, str(tmp_path / "table"), df.schema, "part")
    table.replace(df)
    original_method = ParquetTable._partitions_of
    with mock.patch.object(
        ParquetTable, "_partitions_of", autospec=True, side_effect=original_method
    ) as spy:
        table.replace_keys(
            spark.range(2), spark.range(1).selectExpr("id", "'new' AS part")
        )
    affected_df = spy.call_args.args[1]
    affected_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert_same_rows(
        table.read(), [(0, "new"), *((n, str(n % 4)) for n in range(2, 100))]
    )


def test_large_single_file_partition_is_rewritten_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).selectExpr("id", "'a' AS part")
    table = ParquetTable(spark, str(tmp_path / "table"), df.schema, "part")
    table.replace(df)
    table.replace_keys(
        spark.range(3),
        spark.range(2).selectExpr("id", "'b' AS part"),
        rows_per_task=2000,
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("table/*/part-*"))
        < 2200
    )
    assert_same_rows(
        table.read(), [(0, "b"), (1, "b"), *((n, "a") for n in range(3, 20_000))]
    )


@pytest.fixture(scope="module")
def many_arrivals(spark, tmp_path_factory) -> str:
    """Create a data directory with 510,000 distinct records, 1,000 of which appear twice."""
    data_dir = write_data_folder(tmp_path_factory.mktemp("many"))
    arrivals_df = sequential_arrivals(spark, 510_000).union(
        sequential_arrivals(spark, 1000)
    )
    arrivals_df.write.parquet(f"{data_dir}/arrivals.parquet", mode="overwrite")
    return data_dir


@pytest.mark.parametrize("name", ["distinct_records", "immigration_fact_exact_ids"])
def test_large_input_is_repartitioned_before_dedup(spark, many_arrivals, capsys, name):
    deduped_df = discover_queries()[name](spark, many_arrivals)
    assert_repartitioned_before_aggregation(deduped_df, capsys)
    assert deduped_df.count() == 510_000


def test_large_fact_table_is_repartitioned_before_count(spark, many_arrivals, capsys):
    count_df = discover_queries()["fact_count"](spark, many_arrivals)
    assert_repartitioned_before_aggregation(count_df, capsys)
    assert count_df.first().n == 510_000


def test_large_immigrant_dimension_is_repartitioned_before_dedup(
    spark, many_arrivals, capsys
):
    immigrants_df = discover_queries()["immigrant_dim_all_origins"](
        spark, many_arrivals
    )
    immigrants_df.explain()
    plan_above_join = capsys.readouterr().out.partition("Join")[0]
    assert (
        plan_above_join.rindex("Aggregate") < plan_above_join.index("Exchange")
        and immigrants_df.count() == 510_000
    )
