"""Incrementally load the fact table from a stream of landed records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.star.facts import clean_records
from landfall.star.lake import Lake
from landfall.streaming.runner import StreamRun


def start_fact_stream(
    arrivals: DataFrame, lake: Lake, config: StreamRun
) -> StreamingQuery:
    """Start a stream that appends facts not already in the ``immigration`` table.

    Each batch is deduplicated against the table itself. This drops duplicates no matter how late they arrive,
    including duplicates of facts published by a batch job, and avoids keeping a copy of every fact in a state store.
    Records superseded by a merged revision are also dropped.
    """
    lake.table("immigration").create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_lake = Lake(batch_df.sparkSession, lake.root, lake.partitioning)
        batch_lake.table("immigration").append_missing(
            batch_lake.without_revised(batch_df), streamed=True
        )
        config.tidy(batch_lake.table("immigration"), batch_id)

    return config.start(clean_records(arrivals), process_batch)
