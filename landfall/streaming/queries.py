"""Streaming jobs that process all available files in a data folder and then stop.

Each job writes its table and checkpoint under ``output`` (a scratch folder by default) and returns the table.
Rerunning a job with the same ``output`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from landfall.sources.inputs import Inputs
from landfall.sources.scratch import create_scratch_folder
from landfall.star.lake import Lake, latest_revisions_table
from landfall.streaming import revisions, totals
from landfall.streaming.facts import start_fact_stream
from landfall.streaming.landing import start_landing_stream
from landfall.streaming.runner import StreamRun


def _prepare_stream(
    spark: SparkSession, data_dir: str, output: str | None, job_name: str
) -> tuple[Inputs, str, StreamRun]:
    root = output or create_scratch_folder(spark, "stream")
    return (
        Inputs.in_folder(spark, data_dir),
        root,
        StreamRun(f"{root}/_checkpoints/{job_name}"),
    )


def stream_immigration_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load the fact table, dropping duplicates no matter how late they arrive."""
    inputs, root, config = _prepare_stream(spark, data_dir, output, "immigration")
    lake = Lake(spark, root)
    start_fact_stream(inputs.stream("arrivals"), lake, config).awaitTermination()
    return lake.read("immigration")


def stream_origin_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain arrival counts by country of origin, visa purpose and month."""
    inputs, root, config = _prepare_stream(spark, data_dir, output, "origin_counts")
    table = totals.origin_counts_table(spark, f"{root}/origin_counts")
    totals.count_origins(
        inputs.stream("arrivals"), inputs.read("country_codes"), table, config
    ).awaitTermination()
    return table.read()


def stream_port_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain record counts per port over a seven-day sliding window of arrival dates."""
    inputs, root, config = _prepare_stream(spark, data_dir, output, "port_windows")
    table = totals.port_windows_table(spark, f"{root}/port_windows")
    totals.count_port_windows(
        inputs.stream("arrivals"), table, config
    ).awaitTermination()
    return table.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of records that fail data quality checks, by delivery month."""
    inputs, root, config = _prepare_stream(spark, data_dir, output, "quality_counts")
    table = totals.quality_counts_table(spark, f"{root}/quality_counts")
    totals.monitor_quality(inputs.stream("arrivals"), table, config).awaitTermination()
    return table.read()


def stream_latest_revision(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each revised record, even when revisions arrive out of order."""
    inputs, root, config = _prepare_stream(spark, data_dir, output, "latest_revisions")
    table = latest_revisions_table(spark, f"{root}/latest_revisions")
    stream = inputs.stream("arrival_revisions")
    revisions.upsert_latest_revisions(
        stream, table, f"{root}/unkeyed_revisions", config
    ).awaitTermination()
    return table.read().drop(table.partition_by)


def stream_revision_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match revisions to the arrivals they correct within 90 days, and flag changes to the departure date."""
    inputs, root, config = _prepare_stream(spark, data_dir, output, "revision_matches")
    table = revisions.matches_table(spark, f"{root}/revision_matches")
    streams = inputs.stream("arrivals"), inputs.stream("arrival_revisions")
    revisions.match_revisions(*streams, table, config).awaitTermination()
    return table.read().drop(table.partition_by)
