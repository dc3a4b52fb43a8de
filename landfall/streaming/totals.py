"""Running aggregates over a stream of landed records, each stored in a Parquet table overwritten after every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall import schemas
from landfall.functions import month_start, sas_date, trimmed_or_null
from landfall.operators.cleaning import project
from landfall.operators.distinct import find_new_rows
from landfall.operators.grouping import count_by
from landfall.quality.checks import count_faults
from landfall.sources.parquet import ParquetTable
from landfall.sources.scratch import Workspace
from landfall.star.facts import clean_records
from landfall.star.immigrants import build_immigrants
from landfall.streaming.runner import StreamRun


def origin_counts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table for :func:`count_origins`."""
    return ParquetTable(spark, path, schemas.ORIGIN_COUNTS).create()


def count_origins(
    arrivals: DataFrame,
    country_codes: DataFrame,
    table: ParquetTable,
    config: StreamRun,
) -> StreamingQuery:
    """Count distinct traveller dimension rows by country of origin, visa purpose and arrival month."""
    group_keys = ("country_of_origin", "visa_for", "arrival_month")
    arrivals_sum = F.expr("sum(arrivals) AS arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace("batch") as workspace:
            travellers = build_immigrants(batch_df, country_codes).withColumn(
                "arrival_month", month_start("arrival_date")
            )
            travellers = workspace.save(travellers)
            history = config.history("travellers", travellers, "arrival_month")
            seen_travellers = (
                history.read_partitions_of(travellers)
                .filter(f"batch < {batch_id}")
                .drop("batch")
            )
            new_travellers = workspace.save(find_new_rows(seen_travellers, travellers))
            config.remember(history, new_travellers, batch_id)

            # Store the latest batch's counts separately from the earlier totals so that a replay is idempotent.
            batch_counts = count_by(new_travellers, *group_keys)
            counts_table = config.history("counts", batch_counts)
            previous_counts = counts_table.read().filter(f"batch < {batch_id}")
            previous_counts = previous_counts.groupBy(*group_keys).agg(
                arrivals_sum, F.expr("max(batch) AS batch")
            )
            counts_table.replace(
                previous_counts.union(batch_counts.withColumn("batch", F.lit(batch_id)))
            )
            table.replace(counts_table.read().groupBy(*group_keys).agg(arrivals_sum))

    return config.start(clean_records(arrivals), process_batch)


def port_windows_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table for :func:`count_port_windows`."""
    return ParquetTable(spark, path, schemas.PORT_WINDOWS).create()


def count_port_windows(
    arrivals: DataFrame,
    table: ParquetTable,
    config: StreamRun,
    days: int = 7,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Count total and student records per port over arrival date windows that slide by one day.

    State is kept per day rather than per window, so each record is counted once and only the daily totals are exploded.
    """
    daily_counts = (
        project(
            arrivals,
            "i94visa",
            port=trimmed_or_null("i94port"),
            day=sas_date("arrdate"),
        )
        .dropna(subset=["port", "day"])
        .groupBy("port", "day")
        .agg(F.expr("count(*) AS records"), F.expr("count_if(i94visa = 3) AS students"))
    )

    def write_window_counts(totals: DataFrame) -> None:
        table.replace(
            totals.selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_back")
            .filter("datediff(day, DATE '0001-01-01') >= days_back")
            .groupBy("port", F.expr("date_sub(day, days_back) AS window_start"))
            .agg(F.expr("sum(records) AS records"), F.expr("sum(students) AS students"))
        )

    return config.start_totals(daily_counts, write_window_counts, state_partitions)


def quality_counts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table for :func:`monitor_quality`."""
    return ParquetTable(spark, path, schemas.QUALITY_COUNTS).create()


def monitor_quality(
    arrivals: DataFrame,
    table: ParquetTable,
    config: StreamRun,
    state_partitions: int = 1,
) -> StreamingQuery:
    """Count records per delivery month, including duplicates, and how many fail each fact quality check."""
    fault_counts = count_faults(clean_records(arrivals, keep=["i94mon"]), "i94mon")
    return config.start_totals(fault_counts, table.replace, state_partitions)
