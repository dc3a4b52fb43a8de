"""Ordinary least squares regression of city arrivals on demographics."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.reports.cities import city_arrivals
from landfall.sources.scratch import materialize

INPUTS = ("ln(total_population)", "median_age", "foreign_born_share")


def fit_city_arrivals(
    facts: DataFrame, cities_by_state: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Regress log arrivals on demographics. Return actual and predicted arrivals per city, and the coefficients."""
    cities = city_arrivals(facts, cities_by_state).dropna(
        subset=["median_age", "foreign_born_share"]
    )
    cities = materialize(
        cities.filter("arrivals > 0").withColumn("log_arrivals", F.ln("arrivals")),
        "cities",
    )
    coefficients = fit_least_squares(cities, "log_arrivals", INPUTS)

    fitted = sum(
        (coefficients[feature] * F.expr(feature) for feature in INPUTS),
        F.lit(coefficients["intercept"]),
    )
    predictions = cities.select(
        "city",
        "state_abbr",
        "arrivals",
        "log_arrivals",
        F.exp(fitted).alias("expected_arrivals"),
    )
    return (
        predictions.selectExpr("*", "arrivals / expected_arrivals AS ratio"),
        coefficients,
    )


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str]
) -> dict[str, float]:
    """Return the ``intercept`` and a slope per feature, using means and covariances aggregated in a single pass.

    Collinear or constant features are handled by choosing the minimum-norm solution.
    """
    variables = [*features, target]
    moment_exprs = [f"avg({a})" for a in variables] + [
        f"covar_pop({a}, {b})" for a in variables for b in variables
    ]
    moments = np.nan_to_num(np.array(df.selectExpr(*moment_exprs).first(), dtype=float))
    means = moments[: len(variables)]
    covariance = moments[len(variables) :].reshape(len(variables), -1)

    stddevs = np.sqrt(np.diag(covariance)[:-1])
    stddevs[stddevs == 0] = 1.0
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / stddevs, rcond=1e-12)[0]
        / stddevs
    )
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(features, slopes.tolist())),
    }
