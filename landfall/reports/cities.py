"""Reports comparing arrivals with city and state demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import decimal_text, integer_text
from landfall.operators.cleaning import project
from landfall.operators.grouping import count_by, cumulative_window, with_share
from landfall.operators.quantiles import nearest_rank_percentile
from landfall.star.cities import (
    DEMOGRAPHIC_COLUMNS,
    aggregate_city_demographics,
    get_largest_city_per_port,
)
from landfall.star.facts import AGE_EXPR, MISSING_VALUE, VISA_PURPOSES
from landfall.star.immigrants import visa_purpose

DEMOGRAPHIC_METRICS = ("median_age", "total_population", "foreign_born_share")


def visa_types_by_city(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Count arrivals by city, airport and visa type. An airport mapped to several cities counts in full for each."""
    shares = with_share(count_by(facts, "iata_code", "visa_type"), "iata_code")
    airports = cities.select("city", "state_abbr", "iata_code").distinct()
    return airports.join(shares, "iata_code").select(
        *airports.columns, "visa_type", "arrivals", "share"
    )


def city_arrivals(facts: DataFrame, cities_by_state: DataFrame) -> DataFrame:
    """Return one row per city with its demographics, total airport arrivals and a count column per visa purpose."""
    port_counts = facts.groupBy("iata_code").agg(
        F.expr("count(*) AS arrivals"),
        *(
            F.expr(f"count_if(visa = {code}) AS {purpose}")
            for code, purpose in VISA_PURPOSES.items()
        ),
    )
    return (
        cities_by_state.join(port_counts, "iata_code", "left")
        .groupBy("city", "state_abbr", *DEMOGRAPHIC_COLUMNS)
        .agg(
            F.expr("count(*) AS airport_codes"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in port_counts.columns[1:]
            ),
        )
        .withColumn(
            "foreign_born_share",
            F.expr("if(total_population > 0, foreign_born / total_population, NULL)"),
        )
    )


def city_arrival_rates(facts: DataFrame, cities_by_state: DataFrame) -> DataFrame:
    """Compute each city's arrivals per 1,000 residents, counting its population once across all its airports."""
    return city_arrivals(facts, cities_by_state).selectExpr(
        "city",
        "state_abbr",
        "airport_codes",
        "arrivals",
        "median_age",
        "total_population",
        "if(total_population > 0, 1000 * arrivals / total_population, NULL) AS arrivals_per_1000",
        "foreign_born_share",
    )


def demographic_correlation(facts: DataFrame, cities_by_state: DataFrame) -> DataFrame:
    """Compute the Pearson correlation across cities between arrivals per visa purpose and each demographic metric."""
    count_columns = {
        "All": "arrivals",
        **{purpose: purpose for purpose in VISA_PURPOSES.values()},
    }
    pairs = [
        f"'{label}', '{metric}', {column}, double({metric})"
        for label, column in count_columns.items()
        for metric in DEMOGRAPHIC_METRICS
    ]
    # An all-null placeholder row gives every pair an output row even with no cities, without affecting the aggregates.
    cities = city_arrivals(facts, cities_by_state).unionByName(
        facts.sparkSession.range(1), allowMissingColumns=True
    )
    return (
        cities.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (visa_for, measure, x, y)"
        )
        .withColumn("x", F.expr("if(y IS NULL, NULL, x)"))
        .groupBy("visa_for", "measure")
        .agg(
            F.expr("count(y) AS cities"),
            F.expr(
                "if(min(x) < max(x) AND min(y) < max(y), "
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL) AS correlation"
            ),
        )
    )


def state_arrival_rates(facts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute each destination state's arrivals per 1,000 residents of its cities with population data."""
    states = (
        aggregate_city_demographics(demographics)
        .filter("total_population > 0")
        .groupBy("state_abbr")
        .agg(
            F.expr("count(*) AS cities"),
            F.expr("try_sum(total_population) AS population"),
            F.expr(
                "sum(double(foreign_born)) / sum(double(total_population)) FILTER (WHERE foreign_born IS NOT NULL) "
                "AS foreign_born_share"
            ),
        )
    )
    state_arrivals = count_by(
        facts.filter(f"State <> '{MISSING_VALUE}'"), F.expr("State AS state_abbr")
    )
    rates = states.join(state_arrivals, "state_abbr", "left").fillna({"arrivals": 0})
    return rates.selectExpr("*", "1000 * arrivals / population AS arrivals_per_1000")


def entry_city_demographics_by_origin(
    immigrants: DataFrame, cities_by_state: DataFrame
) -> DataFrame:
    """Average the entry city's population, median age and foreign-born share by country of origin and visa purpose."""
    cities = get_largest_city_per_port(
        cities_by_state.dropna(subset=list(DEMOGRAPHIC_COLUMNS)).filter(
            "total_population > 0"
        )
    )
    entry_counts = count_by(
        immigrants,
        "country_of_origin",
        "visa_for",
        F.expr("port_of_entry AS iata_code"),
        name="entries",
    )
    metric_exprs = {
        "mean_population": "double(total_population)",
        "mean_median_age": "median_age",
        "mean_foreign_born_share": "foreign_born / total_population",
    }
    return (
        entry_counts.join(cities, "iata_code", "left")
        .withColumn("placed", F.expr("if(city IS NULL, 0, entries)"))
        .groupBy("country_of_origin", "visa_for")
        .agg(
            F.expr("sum(entries) AS arrivals"),
            F.expr("sum(placed) AS located"),
            *(
                F.expr(f"try_divide(sum(placed * ({expr})), sum(placed)) AS {name}")
                for name, expr in metric_exprs.items()
            ),
        )
    )


def compare_visitor_resident_demographics(
    facts: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compare visitors' female share and median age, per state and visa purpose, with the state's city residents."""
    residents = (
        demographics.dropna(subset=["city", "state_code"])
        .groupBy("city", F.col("state_code").alias("state_abbr"))
        .agg(
            F.max(integer_text("male_population")).cast("double").alias("males"),
            F.max(integer_text("female_population")).cast("double").alias("females"),
            F.max(decimal_text("median_age")).alias("age"),
        )
        .filter("males > 0 AND females > 0 AND age > 0")
        .groupBy("state_abbr")
        .agg(
            F.expr("sum(females) / sum(males + females) AS resident_female_share"),
            F.expr(
                "sum(age * (males + females)) / sum(males + females) AS resident_age"
            ),
        )
    )
    keys = ["state_abbr", "visa_for"]
    arrivals_with_age = F.expr("if(age IS NULL, 0, arrivals)")
    visitors = (
        project(
            facts.filter(f"State <> '{MISSING_VALUE}'"),
            "gender",
            state_abbr="State",
            visa_for=visa_purpose(),
            age=AGE_EXPR,
        )
        .groupBy(*keys, "age")
        .agg(
            F.expr("count(*) AS arrivals"),
            F.expr("count_if(gender = 'F') AS women"),
            F.expr("count_if(gender = 'M') AS men"),
        )
        .withColumn(
            "so_far", F.sum(arrivals_with_age).over(cumulative_window(keys, "age"))
        )
        .withColumn("total", F.sum(arrivals_with_age).over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            F.expr("sum(arrivals) AS arrivals"),
            F.expr("try_divide(sum(women), sum(women + men)) AS visitor_female_share"),
            nearest_rank_percentile("age", 50).alias("visitor_age"),
        )
    )
    output_columns = (
        "arrivals",
        "visitor_female_share",
        "resident_female_share",
        "visitor_age",
        "resident_age",
    )
    return visitors.join(residents, "state_abbr").select(*keys, *output_columns)
