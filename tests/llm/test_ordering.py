"""Tests for running totals over skewed groups too large for one task."""

from itertools import accumulate

from pyspark.sql import functions as F

from landfall.llm.ordering import with_running_total
from landfall.session import overriding
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns


def test_skewed_duplicates_are_split_across_tasks_and_totals_are_independent_of_partitioning(
    spark,
):
    def collect_running_totals(num_partitions: int) -> list:
        ids = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "if(id % 6 = 0, id, if(id % 6 = 1, 1, NULL)) AS id"
        )
        df = with_conflicting_columns(
            ids.selectExpr("id", "coalesce(id % 7, 2) + 1 AS amount"), "salt", "heap"
        )
        with overriding(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            totals = with_running_total(df, "before", [], F.col("amount"), heap_rows=50)
            return sorted(
                totals.withColumn("task", F.spark_partition_id()).collect(),
                key=lambda row: row.before,
            )

    rows = collect_running_totals(3)
    assert [row.before for row in rows] == list(
        accumulate((row.amount for row in rows), initial=0)
    )[:3000]
    assert len({row.task for row in rows if row.id is None}) > 4
    assert_same_rows(
        [(row.id, row.before) for row in collect_running_totals(7)],
        [(row.id, row.before) for row in rows],
    )
    assert all(row.salt == row.heap == "mine" for row in rows)
    assert_columns_preserved(rows)
