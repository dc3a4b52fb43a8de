"""Repartition data based on its row count, regardless of the session's number of shuffle partitions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deduplicating and sorting this many fact rows takes about 400 MB.
ROWS_PER_TASK = 500_000
TASK_COLUMN = "_task"

# Keys are hashed into this many buckets for counting, which bounds driver memory.
_SLOTS = 4096


class PartitionPlan:
    """A partitioning that caps each task at about ``rows_per_task`` rows and keeps each ``key`` in few tasks.

    Building the plan scans only the key column. A key over the cap is split across several dedicated tasks, while
    smaller keys are packed into shared tasks. Without a key, all rows are treated as a single group.

    The scan is skipped if ``counts`` provides each key's ``row_count`` or, when there is no key, if ``size`` is given.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | None,
        rows_per_task: int = ROWS_PER_TASK,
        *,
        counts: DataFrame | None = None,
        size: int | None = None,
    ):
        self._slot = (
            F.pmod(F.xxhash64(key), F.lit(_SLOTS)).cast("int") if key else F.lit(0)
        )
        if not key:
            bucket_sizes = {0: df.count() if size is None else size}
        elif counts is None:
            bucket_sizes = dict(df.groupBy(self._slot).count().collect())
        else:
            bucket_sizes = dict(counts.groupBy(self._slot).sum("row_count").collect())
        total_rows = sum(bucket_sizes.values())
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._is_small = total_rows <= rows_per_task
        self.splits_a_key = any(size > rows_per_task for size in bucket_sizes.values())

        capacity = min(rows_per_task, -(-total_rows // parallelism))
        n_buckets = _SLOTS if key else 1
        self._first = [0] * n_buckets
        self._width = [1] * n_buckets
        self._tasks = 0
        remaining = 0
        # Schedule the largest keys first. The rest stay in hash order so that tasks open a similar number of files.
        for bucket in sorted(
            bucket_sizes, key=lambda bucket: (bucket_sizes[bucket] <= capacity, bucket)
        ):
            if bucket_sizes[bucket] > rows_per_task:
                self._width[bucket] = -(-bucket_sizes[bucket] // capacity)
            if bucket_sizes[bucket] > remaining:
                self._tasks = self._tasks + self._width[bucket]
                remaining = capacity
            self._first[bucket], remaining = (
                self._tasks - self._width[bucket],
                remaining - bucket_sizes[bucket],
            )

    def apply(self, df: DataFrame, salt: Column) -> DataFrame:
        """Repartition by the plan and add ``TASK_COLUMN``. Rows with the same key and ``salt`` hash are co-located.

        ``df`` only needs a distribution similar to the data that was counted. Grouping by ``TASK_COLUMN`` plus other
        columns requires no further shuffle.
        """
        if self._is_small:
            return df.withColumn(TASK_COLUMN, self._slot).repartition(TASK_COLUMN)
        partition_id = self._of_slot(self._first) + F.pmod(
            salt, self._of_slot(self._width)
        )
        return df.withColumn(TASK_COLUMN, partition_id.cast("int")).repartitionById(
            self._tasks, TASK_COLUMN
        )

    def _of_slot(self, values: Iterable[int]) -> Column:
        """Index ``values`` by each row's bucket. The list is serialized as a string to send it to Spark in one call."""
        return F.get(
            F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>"),
            self._slot,
        )
