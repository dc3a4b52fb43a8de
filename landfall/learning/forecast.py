"""Top-down forecast of daily arrivals per port.

Most ports have too few arrivals to estimate their own seasonality, so the total across all ports is forecast from
weekly and yearly seasonality and then allocated to each port by its share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.grouping import count_by
from landfall.sources.scratch import materialize

HISTORY_START_DATE = date(2016, 1, 1)
FORECAST_START_DATE = date(2016, 12, 4)

_SHARE_HALF_LIFE_DAYS = 120
_SEASONAL_BANDWIDTH_DAYS = 7
_SEASONAL_WEIGHT = 0.8
_DAYS_PER_YEAR = 365.25


def forecast_ports(
    facts: DataFrame,
    history_from: date = HISTORY_START_DATE,
    forecast_from: date = FORECAST_START_DATE,
    days: int = 28,
) -> DataFrame:
    """Return ``days`` rows of ``forecast`` and ``actual`` arrivals for each port with historical data."""
    history_days = (forecast_from - history_from).days
    end_date = forecast_from + timedelta(days - 1)
    in_range = facts.filter(
        f"iata_code IS NOT NULL AND arrival_date BETWEEN DATE '{history_from}' AND DATE '{end_date}'"
    )
    day = F.expr(f"datediff(arrival_date, DATE '{history_from}') AS day")
    daily_counts = materialize(count_by(in_range, "iata_code", day), "daily")
    history = daily_counts.filter(f"day < {history_days}")

    totals = np.zeros(history_days)
    for index, arrivals in history.groupBy("day").sum("arrivals").collect():
        totals[index] = arrivals
    decay_weights = 0.5 ** (
        (history_days - np.arange(history_days)) / _SHARE_HALF_LIFE_DAYS
    )
    allocation_rates = forecast_totals(totals, days) / (totals @ decay_weights or 1.0)

    return (
        history.groupBy("iata_code")
        .agg(
            F.expr(
                f"sum(arrivals * pow(0.5, ({history_days} - day) / {_SHARE_HALF_LIFE_DAYS})) AS weight"
            )
        )
        .select(
            "*", F.posexplode(F.lit(allocation_rates.tolist())).alias("ahead", "rate")
        )
        .withColumn("day", F.expr(f"{history_days} + ahead"))
        .join(daily_counts, ["iata_code", "day"], "left")
        .selectExpr(
            "iata_code",
            f"date_add(DATE '{forecast_from}', ahead) AS arrival_date",
            "coalesce(arrivals, 0) AS actual",
            "weight * rate AS forecast",
        )
    )


def forecast_totals(totals: np.ndarray, days: int) -> np.ndarray:
    """Forecast a daily series from its weekday factors and a level that is kernel-smoothed by day of year.

    Distances wrap around the year, so early January contributes to the forecast for late December.
    """
    if not totals.any():
        return np.zeros(days)
    past = np.arange(len(totals))
    future = len(totals) + np.arange(days)
    dow_factors = (np.bincount(past % 7, totals / totals.mean(), 7) + 1) / (
        np.bincount(past % 7, minlength=7) + 1
    )
    level = totals / dow_factors[past % 7]
    lags = (future[:, None] - past) % _DAYS_PER_YEAR
    kernel_weights = np.exp(
        -np.minimum(lags, _DAYS_PER_YEAR - lags) / _SEASONAL_BANDWIDTH_DAYS
    )
    seasonal_level = kernel_weights @ level / kernel_weights.sum(axis=1)
    return (
        _SEASONAL_WEIGHT * seasonal_level + (1 - _SEASONAL_WEIGHT) * level.mean()
    ) * dow_factors[future % 7]
