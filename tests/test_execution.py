"""Physical plan tests: pushdown, size-based broadcast joins and skew handling."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.distinct import deduplicate_clustered_by, find_new_rows
from landfall.operators.grouping import count_by, first_per_key
from landfall.operators.joins import join_summary, semi_join_distinct
from landfall.operators.queries import records_by_id
from landfall.session import overriding
from landfall.sources.parquet import ParquetTable, save_table
from landfall.sources.scratch import materialize
from landfall.star import Star
from landfall.star.lake import TABLES

# Scale down thresholds so that a few megabytes behave like terabytes on a cluster.
SMALL_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize("name", TABLES)
def test_tables_are_built_without_python_udfs_or_global_sort(
    spark, small_data, capsys, name
):
    plan = get_final_plan(Star.in_folder(spark, small_data).table(name), capsys)
    assert (
        "Python" not in plan
        and "rangepartitioning" not in plan
        and "SinglePartition" not in plan
    )


def test_fact_table_uses_one_shuffle_and_prunes_columns(spark, small_data, capsys):
    plan = get_final_plan(Star.in_folder(spark, small_data).facts, capsys)
    assert plan.count("Exchange") == 1 and "visapost" not in plan


def test_country_lookup_is_broadcast_only_below_threshold(spark, small_data, capsys):
    assert "BroadcastHashJoin" in get_final_plan(
        Star.in_folder(spark, small_data).immigrants, capsys
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_final_plan(
            Star.in_folder(spark, small_data).immigrants, capsys
        )


def test_join_summary_uses_skew_join_for_hot_key(spark, skewed, capsys):
    with overriding(spark, SMALL_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(
            join_summary(skewed, count_by(skewed, "key"), ["key"]), capsys
        )


def test_semi_join_distinct_deduplicates_after_broadcast_join_but_before_sort_merge_join(
    spark, skewed, capsys
):
    keys_df = spark.range(5).toDF("key")
    broadcast_plan = get_final_plan(semi_join_distinct(skewed, keys_df), capsys)
    assert broadcast_plan.rindex("HashAggregate") < broadcast_plan.index(
        "BroadcastHashJoin"
    )
    with overriding(spark, SMALL_SCALE_SETTINGS):
        sort_merge_plan = get_final_plan(semi_join_distinct(skewed, keys_df), capsys)
    assert sort_merge_plan.index("SortMergeJoin") < sort_merge_plan.index(
        "HashAggregate"
    )


def test_first_per_key_applies_group_limit_before_shuffle(skewed, capsys):
    plan = get_final_plan(first_per_key(skewed, "key", ["payload"]), capsys)
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_save_table_splits_skewed_partition_but_not_small_partition(
    spark, skewed, tmp_path
):
    with overriding(spark, SMALL_SCALE_SETTINGS):
        save_table(skewed.filter("key < 8"), str(tmp_path), partition_by="key")
    hot_key_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("key=0/part-*")
    ]
    assert max(hot_key_row_counts) < sum(hot_key_row_counts) / 3
    assert (
        min(
            len(list(partition_dir.glob("part-*")))
            for partition_dir in tmp_path.glob("key=*")
        )
        == 1
    )


def test_dedup_and_write_share_one_shuffle_that_splits_hot_key(
    spark, skewed, tmp_path, capsys
):
    df = skewed.filter("key < 8")
    assert (
        get_final_plan(
            deduplicate_clustered_by(df.union(df), "key", 10_000), capsys
        ).count("Exchange")
        == 1
    )
    table = ParquetTable(spark, str(tmp_path), df.schema, "key")
    with overriding(spark, SMALL_SCALE_SETTINGS):
        table.replace_distinct(df.union(df), rows_per_task=10_000)
    assert (
        len(list(tmp_path.glob("key=0/part-*"))) > 3
        and len(list(tmp_path.glob("key=1/part-*"))) == 1
    )
    assert table.read().count() == df.count()


def test_hot_key_detection_evaluates_only_key_column(spark):
    df = spark.range(100).selectExpr(
        "id % 3 AS key", "raise_error('computed ' || id) IS NULL AS payload"
    )
    deduped_df = deduplicate_clustered_by(df, "key")
    with pytest.raises(SparkRuntimeException, match="computed"):
        deduped_df.collect()


def test_replace_distinct_evaluates_each_row_once(spark, tmp_path):
    eval_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: eval_count.add(1) or value, "bigint")
    df = spark.range(100).select(
        F.expr("string(id % 3) AS key"), counting_udf(F.col("id") % 30).alias("payload")
    )
    table = ParquetTable(spark, str(tmp_path), df.schema, "key")
    table.replace_distinct(df)
    assert (eval_count.value, table.read().count()) == (100, 30)


def test_heavily_duplicated_rows_are_preaggregated_before_shuffle(spark, capsys):
    df = spark.range(30_000).selectExpr(
        "id % 3 AS key", "if(id % 3 = 0, 0, id) AS payload"
    )
    deduped_df = deduplicate_clustered_by(df, "key", 5000)
    plan = get_final_plan(deduped_df, capsys)
    assert (
        plan.rindex("Exchange") < plan.rindex("HashAggregate")
        and deduped_df.count() == 20_001
    )


def test_stored_rows_are_semi_joined_to_small_batch_before_any_shuffle(
    spark, skewed, capsys
):
    batch_df = materialize(
        skewed.limit(5).union(spark.range(1).selectExpr("id", "id")), "batch"
    )
    new_df = find_new_rows(materialize(skewed, "stored"), batch_df)
    plan = get_final_plan(new_df, capsys)
    assert "Exchange hash" not in plan[
        plan.index("LeftSemi") :
    ] and new_df.collect() == [(0, 0)]


def test_records_by_id_returns_sorted_rows(spark, small_data):
    ids = [row.cicid for row in records_by_id(spark, small_data).collect()]
    assert ids == sorted(ids, key=lambda cicid: (cicid is not None, cicid))
