"""Heavy-hitter routes, where a route is a (citizenship, port, destination state) combination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import trimmed_or_null, whole_number
from landfall.operators.cleaning import project
from landfall.operators.grouping import count_by


def find_frequent_routes(
    arrivals: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return routes that account for at least ``1 / support_denominator`` of the raw records with a complete route.

    Routes combine three low-cardinality codes, so each task's partial aggregate is already small. Merging exact
    counts costs no more than merging sketches would, and makes ``records_estimate`` exact.
    """
    routes = project(
        arrivals,
        country_code=whole_number("i94cit"),
        port=trimmed_or_null("i94port"),
        destination="i94addr",
    ).dropna()
    counts = count_by(routes, *routes.columns, name="records_estimate")
    total = counts.agg(F.sum("records_estimate")).scalar()
    return counts.filter(F.col("records_estimate") * support_denominator >= total)
