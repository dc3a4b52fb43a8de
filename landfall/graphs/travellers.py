"""Entity resolution of trips into travellers, and per-traveller presence metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import sas_date, whole_number
from landfall.operators.cleaning import project
from landfall.operators.components import connected_components
from landfall.operators.grouping import cumulative_window
from landfall.operators.joins import join_summary
from landfall.sources.scratch import materialize
from landfall.star.facts import MISSING_VALUE


def link_travellers(arrivals: DataFrame) -> DataFrame:
    """Assign a traveller id to each admission number, using connected components over shared file numbers.

    The id is the smallest admission number in the component. Admission numbers that share a file number link only to
    the smallest among them, so the edge count stays linear rather than quadratic for heavily skewed file numbers.
    """
    trips = project(arrivals, "insnum", node=whole_number("admnum")).filter("node > 0")
    file_links = trips.filter(f"insnum NOT IN ('', '{MISSING_VALUE}')").distinct()
    hubs = file_links.groupBy("insnum").agg(F.expr("min(node) AS hub"))
    components = connected_components(
        join_summary(file_links, hubs, ["insnum"]).selectExpr("node AS a", "hub AS b")
    )

    travellers = components.groupBy("component").agg(
        F.expr("min(node) AS first"), F.expr("count(*) AS size")
    )
    linked_nodes = materialize(
        join_summary(components, travellers, ["component"]), "linked"
    )
    return (
        trips.select("node")
        .distinct()
        .join(linked_nodes, "node", "left")
        .selectExpr(
            "node AS admission_number",
            "coalesce(first, node) AS traveller_id",
            "coalesce(size, 1) AS linked_numbers",
        )
    )


def days_present(arrivals: DataFrame, year: int = 2016) -> DataFrame:
    """Compute each traveller's days present in ``year``, and the count and maximum length of contiguous intervals.

    A stay with a missing or invalid departure covers only its arrival day. Only the longest stay per start day is kept,
    so a window partition has at most one row per day of the year, even for a traveller with millions of stays.
    """
    stays = project(
        arrivals,
        admission_number=whole_number("admnum"),
        arrival=sas_date("arrdate"),
        departure=sas_date("depdate"),
    ).filter("admission_number > 0 AND arrival IS NOT NULL")
    clipped_stays = project(
        stays,
        "admission_number",
        first_day=f"unix_date(greatest(arrival, DATE '{year}-01-01'))",
        last_day=f"unix_date(least(greatest(arrival, departure), DATE '{year}-12-31'))",
    ).filter("first_day <= last_day")
    max_last_day = F.expr("max(last_day) AS last_day")
    admission_stays = clipped_stays.groupBy("admission_number", "first_day").agg(
        max_last_day
    )
    traveller_stays = admission_stays.join(
        link_travellers(arrivals), "admission_number"
    )

    traveller_window = Window.partitionBy("traveller_id").orderBy("first_day")
    prev_max_last_day = F.max("last_day").over(
        traveller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        traveller_stays.groupBy("traveller_id", "first_day")
        .agg(max_last_day)
        .withColumn("after_gap", F.col("first_day") > prev_max_last_day + 1)
        .withColumn(
            "spell",
            F.count_if("after_gap").over(
                cumulative_window(["traveller_id"], "first_day")
            ),
        )
        .groupBy("traveller_id", "spell")
        .agg(F.expr("max(last_day) - min(first_day) + 1 AS days"))
        .groupBy("traveller_id")
        .agg(
            F.expr("int(sum(days)) AS days_present"),
            F.expr("int(count(*)) AS spells"),
            F.expr("max(days) AS longest_spell_days"),
        )
    )
