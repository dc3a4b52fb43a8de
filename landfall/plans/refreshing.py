"""Refresh published tables from a new month of arrivals or a new release of a lookup file."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.changes import compare_rows
from landfall.plans.building import publish_arrivals
from landfall.plans.landing import Landing
from landfall.sources.journal import Journal
from landfall.sources.parquet import save_table
from landfall.star.facts import clean_records
from landfall.star.immigrants import immigrant_rows
from landfall.star.lake import ARRIVAL_TABLES, Lake

log = logging.getLogger(__name__)


def refresh_month(
    delivery: DataFrame | None,
    month: int,
    country_codes: DataFrame,
    landing: Landing,
    lake: Lake,
) -> None:
    """Overwrite one month of the landing dataset from ``delivery`` and update the published arrival tables.

    If ``delivery`` is None, use the month's existing landing records plus those with a null month. Provided the lake
    is up to date for all other months, the result matches a full rebuild, although usually only new rows are appended.
    Both tables are rebuilt if the delivery removes existing records from the month or a previous refresh was
    interrupted. Merged revisions are preserved, and the airport and city dimensions are not modified.
    """
    incoming = None if delivery is None else delivery.filter(F.col("i94mon") == month)
    if incoming is not None and incoming.isEmpty():
        log.warning(
            "the delivery has no records of month %s; nothing was refreshed", month
        )
        return

    landing.recover()
    journal = Journal(lake.spark, lake.root, "refresh")
    unfinished_entries = journal.unfinished()
    needs_rebuild = (
        unfinished_entries
        or not lake.holds(*ARRIVAL_TABLES)
        or _has_removed_records(incoming, landing.read_month(month))
    )
    with journal.entry():
        if incoming is not None:
            landing.replace_months(incoming)
        if needs_rebuild:
            publish_arrivals(landing.records(), country_codes, lake)
        else:
            in_month = F.col("i94mon") == month
            refresh_filter = (
                in_month | F.isnull("i94mon") if incoming is None else in_month
            )
            records = lake.without_revised(
                clean_records(landing.records().filter(refresh_filter))
            )
            lake.extend(
                {
                    "immigration": records,
                    "immigrant": immigrant_rows(records, country_codes),
                }
            )
        for entry in unfinished_entries:
            journal.settle(entry)


def _has_removed_records(incoming: DataFrame | None, existing: DataFrame) -> bool:
    if incoming is None or existing.isEmpty():
        return False
    return (
        not compare_rows(clean_records(existing), clean_records(incoming))
        .filter("change = 'removed'")
        .isEmpty()
    )


def refresh_dimension(name: str, new_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite a published dimension and return a diff marking each row as kept, added or removed.

    The diff is saved to ``<root>/changes/<name>`` first, because the overwrite deletes the old rows.
    """
    table = lake.table(name).create()
    changes = save_table(
        compare_rows(table.read(), new_df), f"{lake.root}/changes/{name}"
    )
    table.replace(changes.filter("change <> 'removed'"))
    return changes
