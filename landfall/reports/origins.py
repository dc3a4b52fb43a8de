"""Reports on arrivals by country of origin."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import month_start, whole_number
from landfall.operators.cleaning import project
from landfall.operators.distinct import deduplicate_rows
from landfall.operators.grouping import (
    count_by,
    fill_series,
    cumulative_window,
    top_n_per_group,
    with_share,
)
from landfall.operators.similarity import pairwise_cosine_similarity
from landfall.reports.periods import REPORTING_YEAR, arrival_year_filter, date_sequence
from landfall.star.facts import AGE_EXPR


def top_origins_by_port(immigrants: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each port's top countries of origin, with their share of all its arrivals from known countries."""
    valid_df = immigrants.dropna(subset=["port_of_entry", "country_of_origin"])
    shares = with_share(
        count_by(valid_df, "port_of_entry", "country_of_origin"), "port_of_entry"
    )
    top_origins = top_n_per_group(
        shares, "port_of_entry", [F.desc("arrivals"), "country_of_origin"], top_n
    )
    return top_origins.select(
        "port_of_entry", "place", "country_of_origin", "arrivals", "share"
    )


def monthly_trend(immigrants: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Build a twelve-month series per country with arrivals, month-over-month growth and the year-to-date total."""
    counts = count_by(
        immigrants.filter(
            f"country_of_origin IS NOT NULL AND {arrival_year_filter(year)}"
        ),
        "country_of_origin",
        month_start("arrival_date").alias("arrival_month"),
    )
    prev_arrivals = F.lag("arrivals").over(
        Window.partitionBy("country_of_origin").orderBy("arrival_month")
    )
    return fill_series(
        counts, ["country_of_origin"], "arrival_month", date_sequence(year, "month")
    ).withColumns(
        {
            "growth": F.try_divide(F.col("arrivals") - prev_arrivals, prev_arrivals),
            "year_to_date": F.sum("arrivals").over(
                cumulative_window(["country_of_origin"], "arrival_month")
            ),
        }
    )


def age_gender_distribution(immigrants: DataFrame) -> DataFrame:
    """Count arrivals per country, gender and ten-year age band. The band is null for missing or invalid ages."""
    age_bands = (
        immigrants.withColumn("age", F.expr(AGE_EXPR))
        .groupBy("country_of_origin", "gender", F.expr("age - age % 10 AS age_band"))
        .agg(F.expr("count(*) AS arrivals"), F.expr("avg(age) AS mean_age"))
    )
    return with_share(age_bands, "country_of_origin")


def residence_flows(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Count arrivals by citizenship and residence. Uses raw records because the fact table omits residence."""
    deduplicated_df = deduplicate_rows(arrivals)
    codes = project(
        deduplicated_df,
        citizenship_code=whole_number("i94cit"),
        residence_code=whole_number("i94res"),
    )
    flows = with_share(count_by(codes.dropna(), *codes.columns), "citizenship_code")
    for role in ("citizenship", "residence"):
        country_names = countries.selectExpr(
            f"country_code AS {role}_code", f"country AS {role}"
        )
        flows = flows.join(country_names, f"{role}_code", "left")
    return flows.select(*codes.columns, "citizenship", "residence", "arrivals", "share")


def similarity(facts: DataFrame) -> DataFrame:
    """Compute the cosine similarity of per-port arrival counts for each pair of countries that share a port."""
    visits = facts.selectExpr("country_code AS item", "iata_code AS feature").dropna()
    pairs = pairwise_cosine_similarity(
        count_by(visits, "item", "feature", name="weight")
    )
    return pairs.toDF("country_a", "country_b", "shared_ports", "similarity")
