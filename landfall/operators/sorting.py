"""Global sorting and ranking without moving the whole dataset, or all rows of a hot key, into one partition."""

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.grouping import count_by

# Part file numbers are padded to five digits, so file names only sort correctly up to this limit.
MAX_PARTITIONS = 100_000


def compute_range_boundaries(
    df: DataFrame, key: str, rows_per_partition: int
) -> list[float]:
    """Return boundaries on an int key that give roughly equal partitions. Hot keys appear multiple times."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(df.count() / rows_per_partition), min_partitions, 2),
        MAX_PARTITIONS,
    )
    key_values = df.select(_to_numeric_key(key).alias("value"))
    return key_values.approxQuantile(
        "value",
        [index / num_partitions for index in range(1, num_partitions)],
        0.1 / num_partitions,
    )


def sort_with_rank(df: DataFrame, key: str, boundaries: Sequence[float]) -> DataFrame:
    """Sort by an int key, nulls first, and prepend the global rank as ``sort_position``. Ties share a rank.

    ``boundaries`` defines one key range per boundary value and one per interval between them. A row's global rank is
    the row count of all preceding ranges plus its rank within its range. Rows on a boundary all tie, so they are
    salted across partitions according to how often it repeats. Poor boundaries cause skew but never affect the result.
    """
    boundaries = sorted(boundaries)[: MAX_PARTITIONS - 1] or [0.0]
    lower_bounds = sorted(
        {
            -math.inf,
            *boundaries,
            *(math.nextafter(boundary, math.inf) for boundary in boundaries),
        }
    )
    range_partitions = pa.table(
        {
            "key_range": [float(index) for index in range(len(lower_bounds))],
            "first_part": [bisect_left(boundaries, bound) for bound in lower_bounds],
            "last_part": [bisect_right(boundaries, bound) for bound in lower_bounds],
        }
    )
    bucketizer = Bucketizer(
        splits=[*lower_bounds, math.inf], inputCol="key_value", outputCol="key_range"
    )
    bucketed = bucketizer.transform(
        df.withColumn("key_value", _to_numeric_key(key))
    ).drop("key_value")

    # There are fewer than 2 * MAX_PARTITIONS ranges, so a single-partition window and a broadcast are safe.
    range_offsets = (
        count_by(bucketed, "key_range", name="size")
        .selectExpr(
            "key_range", "sum(size) OVER (ORDER BY key_range) - size AS earlier"
        )
        .join(df.sparkSession.createDataFrame(range_partitions), "key_range", "left")
    )
    partition_id = F.col("first_part") + F.pmod(
        F.hash(*df.columns), F.expr("last_part - first_part + 1")
    )
    local_rank = F.rank().over(Window.partitionBy("part", "key_range").orderBy(key))
    return (
        bucketed.join(F.broadcast(range_offsets), "key_range", "left")
        .select(
            *df.columns, "key_range", "earlier", partition_id.cast("int").alias("part")
        )
        .repartitionById(len(boundaries) + 1, "part")
        .withColumn("sort_position", F.col("earlier") + local_rank)
        .sortWithinPartitions("part", "key_range", key)
        .select("sort_position", *df.columns)
    )


def _to_numeric_key(key: str) -> Column:
    return F.coalesce(F.col(key).cast("double"), F.lit(-sys.float_info.max))
