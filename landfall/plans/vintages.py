"""Point-in-time snapshots (vintages) of the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import month_start
from landfall.operators.cleaning import project
from landfall.operators.grouping import count_by
from landfall.plans.revisions import revised_facts
from landfall.star.facts import clean_records


def build_arrival_vintages(
    arrivals: DataFrame, revisions: DataFrame, year: int = 2016, num_months: int = 18
) -> DataFrame:
    """Count facts and open stays per port and arrival month, as of ``num_months`` month ends from January of ``year``.

    A record takes effect at the end of its reporting month (year end if missing or invalid), and a revision when it
    is received. Each fact version is valid for an interval of months. Versions are counted per interval and only the
    counts are exploded by month, so the cost does not grow with the number of vintages.
    """
    reporting_month_index = (
        "if(i94mon BETWEEN 1 AND 12 AND i94mon = rint(i94mon), int(i94mon) - 1, 11)"
    )
    records = clean_records(arrivals, keep=["i94mon"])
    originals = records.groupBy(schemas.IMMIGRATION.names).agg(
        F.expr(f"min({reporting_month_index}) AS known")
    )

    received_month_index = F.expr(
        f"greatest((year(received_on) - {year}) * 12 + month(received_on) - 1, 0) AS known"
    )
    latest_revision = F.max_by(
        F.struct("iata_code", "arrival_date", "departure_date"),
        F.struct("received_on", "revision_id"),
    )
    monthly_revisions = (
        revised_facts(revisions)
        .groupBy("cicid", received_month_index)
        .agg(latest_revision.alias("fact"))
    )
    next_revision_month = F.lead("known").over(
        Window.partitionBy("cicid").orderBy("known")
    )
    first_revisions = monthly_revisions.groupBy("cicid").agg(
        F.expr("min(known) AS replaced")
    )
    versions = originals.join(first_revisions, "cicid", "left").unionByName(
        monthly_revisions.select(
            "fact.*", "known", next_revision_month.alias("replaced")
        ),
        allowMissingColumns=True,
    )

    validity_intervals = project(
        versions,
        "iata_code",
        "known",
        last=f"least(replaced, {num_months}) - 1",
        arrival_month=month_start("arrival_date"),
        is_open="departure_date IS NULL",
    ).filter("known <= last")
    return (
        count_by(validity_intervals, *validity_intervals.columns, name="facts")
        .withColumn("vintage", F.expr("explode(sequence(known, last))"))
        .groupBy(
            F.expr(f"last_day(add_months(DATE '{year}-01-01', vintage)) AS as_of"),
            "iata_code",
            "arrival_month",
        )
        .agg(
            F.expr("sum(facts) AS facts"),
            F.expr("sum(if(is_open, facts, 0)) AS open_stays"),
        )
    )
