"""Start streaming queries and persist history across micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from landfall.session import overriding
from landfall.sources.parquet import ParquetTable


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available input and stops. Restarting with
    the same ``checkpoint`` resumes it.
    """

    checkpoint: str
    interval: str | None = None
    tidy_every: int = 16

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch and its ID. It must be idempotent, as the last batch may be replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def start_totals(
        self,
        totals: DataFrame,
        write_totals: Callable[[DataFrame], None],
        state_partitions: int,
    ) -> StreamingQuery:
        """Pass the complete result of a small running aggregate to ``write_totals`` after each batch.

        Spark cannot coalesce state partitions as it does shuffle partitions, and each one writes files in every batch.
        Size ``state_partitions`` for the totals rather than the input, which is aggregated before the shuffle.
        """
        with overriding(
            totals.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
        ):
            return self.start(
                totals, lambda batch_df, _: write_totals(batch_df), mode="complete"
            )

    def history(
        self, name: str, template_df: DataFrame, partition_by: str | None = None
    ) -> ParquetTable:
        """Return a history table in the checkpoint folder, with the schema of ``template_df`` plus a ``batch`` ID column."""
        schema = StructType([*template_df.schema, StructField("batch", LongType())])
        return ParquetTable(
            template_df.sparkSession, f"{self.checkpoint}/{name}", schema, partition_by
        ).create()

    def remember(self, history: ParquetTable, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows to a history table. A replay appends them again, so readers must tolerate duplicates."""
        history.append(df.withColumn("batch", F.lit(batch_id).cast("bigint")))
        self.tidy(history, batch_id)

    def tidy(self, table: ParquetTable, batch_id: int) -> None:
        """Compact the small files appended to a table once every ``tidy_every`` batches."""
        if (batch_id + 1) % self.tidy_every == 0:
            table.merge_small_files(self.tidy_every)
