"""Process a stream of out-of-order revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall import schemas
from landfall.functions import month_start, sas_date, whole_number
from landfall.operators.cleaning import project
from landfall.plans.revisions import VERSION_COLUMNS, keep_newest, set_aside_unkeyed
from landfall.sources.parquet import ParquetTable
from landfall.sources.scratch import Workspace
from landfall.streaming.runner import StreamRun


def upsert_latest_revisions(
    revisions: DataFrame, table: ParquetTable, unkeyed_path: str, config: StreamRun
) -> StreamingQuery:
    """Upsert the latest version of each revised record. Only ID blocks that contain a change are rewritten."""
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        set_aside_unkeyed(batch_df, unkeyed_path)
        keep_newest(batch_df, table)
        config.tidy(table, batch_id)

    return config.start(revisions, process_batch)


def matches_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table for :func:`match_revisions`, partitioned by the month each revision was received."""
    return ParquetTable(
        spark, path, schemas.REVISION_MATCHES, "received_month"
    ).create()


def match_revisions(
    arrivals: DataFrame,
    revisions: DataFrame,
    table: ParquetTable,
    config: StreamRun,
    days: int = 90,
) -> StreamingQuery:
    """Match revisions by ID to arrivals up to ``days`` days earlier, and flag changes to the departure date.

    Either side may arrive first. A Spark stream-stream join would keep both sides in its state store indefinitely,
    process all rows for an ID in one task, and be unable to update a match. Instead, both sides are persisted and
    partitioned by date period. Each batch is joined to the in-range partitions of the other side, and the matches are
    merged into the table.
    """
    common_columns = {"cicid": whole_number("cicid"), "departure": sas_date("depdate")}
    combined = project(
        arrivals, **common_columns, arrival_date=sas_date("arrdate")
    ).unionByName(
        project(revisions, *VERSION_COLUMNS, **common_columns), allowMissingColumns=True
    )
    # Replace null departures with an out-of-range sentinel so they compare like any other value.
    events = combined.filter("cicid IS NOT NULL").withColumn(
        "departure", F.expr(f"nvl(unix_date(departure), {2**31 - 1})")
    )

    def to_period(date_column: str) -> Column:
        return F.expr(f"floor(unix_date({date_column}) / {days + 1})")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_visits = (
            batch_df.filter("arrival_date IS NOT NULL")
            .groupBy("cicid", "arrival_date")
            .agg(
                F.expr("min(departure) AS earliest"), F.expr("max(departure) AS latest")
            )
        )
        batch_revisions = (
            batch_df.filter("revision_id IS NOT NULL").drop("arrival_date").distinct()
        )
        with Workspace("batch") as workspace:
            batch_visits = workspace.save(
                batch_visits.withColumn("period", to_period("arrival_date"))
            )
            candidate_periods = F.explode(
                F.array(to_period("received_on"), to_period("received_on") - 1)
            )
            batch_revisions = workspace.save(
                batch_revisions.withColumn("period", candidate_periods)
            )
            visit_history = config.history("visits", batch_visits, "period")
            revision_history = config.history("revisions", batch_revisions, "period")
            config.remember(revision_history, batch_revisions, batch_id)
            matches = _join_revisions_to_visits(
                batch_visits, revision_history.read_partitions_of(batch_visits), days
            )
            matches = matches.union(
                _join_revisions_to_visits(
                    visit_history.read_partitions_of(batch_revisions),
                    batch_revisions,
                    days,
                )
            )
            table.merge(matches, ["revision_id", "arrival_date"], _deduplicate_matches)
            config.remember(visit_history, batch_visits, batch_id)
        config.tidy(table, batch_id)

    return config.start(events, process_batch)


def _join_revisions_to_visits(
    visits: DataFrame, revisions: DataFrame, days: int
) -> DataFrame:
    """Join revisions to visits within ``days``. Each revision has a row for both candidate periods, so period is a join key."""
    return (
        revisions.join(visits, ["cicid", "period"])
        .withColumns(
            {
                "days_after": F.datediff("received_on", "arrival_date"),
                "departure_changed": F.expr(
                    "departure <> earliest OR departure <> latest"
                ),
                "received_month": month_start("received_on"),
            }
        )
        .filter(f"days_after BETWEEN 0 AND {days}")
        .select(schemas.REVISION_MATCHES.names)
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    group_keys = [name for name in matches.columns if name != "departure_changed"]
    return matches.groupBy(group_keys).agg(
        F.expr("any(departure_changed) AS departure_changed")
    )
