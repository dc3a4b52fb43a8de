"""Ingest SAS files into the landing table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.landing import Landing
from landfall.sources.sas import files_at
from landfall.streaming.runner import StreamRun


def watch_sas_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream of the ``*.sas7bdat`` file paths under a folder. Only move fully written files into it.

    Spark's file streams skip zero-length files, so only the batch job reports them.
    """
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.sas7bdat"
    )
    return files_at(
        reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        ).load(folder)
    )


def start_landing_stream(
    files: DataFrame, landing: Landing, config: StreamRun
) -> StreamingQuery:
    """Start a stream that ingests each file once. A replayed batch uses the landing ledger to skip completed files."""
    landing.table.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        Landing(batch_df.sparkSession, landing.path).land_new(batch_df)

    return config.start(files, process_batch)
