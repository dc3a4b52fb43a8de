"""Reports on traffic by port of entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.grouping import (
    count_by,
    fill_series,
    top_n_per_group,
    with_share,
)
from landfall.operators.proximity import join_within_distance
from landfall.reports.periods import REPORTING_YEAR, arrival_year_filter, date_sequence
from landfall.star.facts import MISSING_VALUE

_KNOWN_AIRLINE_FILTER = (
    f"i94model = 1 AND iata_code IS NOT NULL AND airline <> '{MISSING_VALUE}'"
)


def visa_purposes(immigrants: DataFrame) -> DataFrame:
    """Count arrivals per port and visa purpose, with each purpose's share of the port total."""
    return with_share(
        count_by(immigrants, "port_of_entry", "visa_for"), "port_of_entry"
    )


def airline_shares(facts: DataFrame) -> DataFrame:
    """Return each port's top airline and its Herfindahl-Hirschman index (the sum of squared airline shares)."""
    return (
        count_by(
            facts.filter(_KNOWN_AIRLINE_FILTER), "iata_code", "airline", name="carried"
        )
        .groupBy("iata_code")
        .agg(
            F.expr("sum(carried) AS arrivals"),
            F.expr("count(*) AS airlines"),
            F.expr("min_by(airline, struct(-carried, airline)) AS top_airline"),
            F.expr("max(carried) / sum(carried) AS top_share"),
            F.expr("sum(pow(carried, 2)) / pow(sum(carried), 2) AS concentration"),
        )
    )


def busiest_flights(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each port's top flights by arrivals, with the peak day of each flight."""
    flight_keys = ("iata_code", "airline", "flight_number")
    valid_df = facts.filter(
        f"{_KNOWN_AIRLINE_FILTER} AND flight_number <> '{MISSING_VALUE}' AND arrival_date IS NOT NULL"
    )
    flights = (
        count_by(valid_df, *flight_keys, "arrival_date", name="carried")
        .groupBy(*flight_keys)
        .agg(
            F.expr("sum(carried) AS arrivals"),
            F.expr("count(*) AS days_flown"),
            F.expr("min_by(arrival_date, struct(-carried, arrival_date)) AS peak_date"),
            F.expr("max(carried) AS peak_arrivals"),
        )
    )
    top_flights = top_n_per_group(
        flights, "iata_code", [F.desc("arrivals"), "airline", "flight_number"], top_n
    )
    return top_flights.select("iata_code", "place", *flights.columns[1:])


def daily_trend(
    facts: DataFrame,
    year: int = REPORTING_YEAR,
    surge_factor: int = 3,
    min_surge_arrivals: int = 10,
) -> DataFrame:
    """Build a gap-filled daily series per port, with a 7-day moving average and the prior 28-day mean as a baseline.

    A day is a surge if it has at least ``min_surge_arrivals`` arrivals and exceeds ``surge_factor`` times the baseline.
    """
    counts = count_by(
        facts.filter(f"iata_code IS NOT NULL AND {arrival_year_filter(year)}"),
        "iata_code",
        "arrival_date",
    )
    window = "PARTITION BY iata_code ORDER BY arrival_date ROWS BETWEEN"
    return (
        fill_series(counts, ["iata_code"], "arrival_date", date_sequence(year, "day"))
        .selectExpr(
            "*",
            f"if(dayofyear(arrival_date) >= 7, sum(arrivals) OVER ({window} 6 PRECEDING AND CURRENT ROW), NULL) AS week",
            f"if(dayofyear(arrival_date) > 28, sum(arrivals) OVER ({window} 28 PRECEDING AND 1 PRECEDING), NULL) AS past",
        )
        .selectExpr(
            *counts.columns,
            "week / 7 AS mean_7_days",
            "past / 28 AS baseline",
            f"(arrivals >= {min_surge_arrivals} AND 28 * arrivals > {surge_factor} * past) IS TRUE AS surge",
        )
    )


def onward_travel(facts: DataFrame, iata_cities: DataFrame) -> DataFrame:
    """Compute each port's share of visitors with an out-of-state destination, and the top such destination."""
    port_states = (
        iata_cities.selectExpr("code AS iata_code", "state AS State", "true AS stays")
        .dropna()
        .distinct()
    )
    return (
        count_by(
            facts.filter(f"State <> '{MISSING_VALUE}'"),
            "iata_code",
            "State",
            name="bound",
        )
        .join(port_states.select("iata_code"), "iata_code", "left_semi")
        .join(port_states, ["iata_code", "State"], "left")
        .groupBy("iata_code")
        .agg(
            F.expr("sum(bound) AS arrivals"),
            F.expr("sum(if(stays, 0, bound)) AS onward"),
            F.expr("sum(if(stays, 0, bound)) / sum(bound) AS onward_share"),
            F.expr(
                "min_by(State, struct(-bound, State)) FILTER (WHERE stays IS NULL) AS top_onward_state"
            ),
        )
    )


def catchment(
    facts: DataFrame, locations: DataFrame, radius_km: float = 300.0
) -> DataFrame:
    """Summarize the other ports of entry within ``radius_km`` of each airport: count, total arrivals and nearest port.

    Airports with no other port in range are omitted. There are at most 26 ** 3 locations, which bounds the number of
    candidate pairs in even the densest grid cell.
    """
    coordinates = locations.select("iata_code", "longitude", "latitude")
    ports = coordinates.join(count_by(facts, "iata_code"), "iata_code")
    return (
        join_within_distance(coordinates, ports, radius_km)
        .filter("iata_code <> near_iata_code")
        .groupBy("iata_code")
        .agg(
            F.expr("count(*) AS ports_in_reach"),
            F.expr("sum(near_arrivals) AS arrivals_in_reach"),
            F.expr(
                "min_by(near_iata_code, struct(km, near_iata_code)) AS nearest_port"
            ),
            F.expr("min(km) AS nearest_km"),
        )
    )
