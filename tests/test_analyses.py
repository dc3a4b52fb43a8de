"""Tests for analyses with no plain SQL equivalent, checked against brute force and their error bounds."""

import math
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from landfall.estimates import queries as estimates
from landfall.estimates.admissions import AdmissionSketches
from landfall.estimates.stays import estimate_stay_quantiles
from landfall.graphs.queries import travel_network_rank
from landfall.plans.queries import development_sample, sorted_facts
from landfall.quality.queries import city_name_near_matches
from landfall.statements import expand_dependencies
from tests.compare import connect


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def select(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(
            expand_dependencies(f"-- uses: immigration_fact, dated_arrivals\n{sql}\n")
        ).fetchall()


def test_sorted_facts_are_ordered_by_sort_position(spark, small_data):
    positions = [row.sort_position for row in sorted_facts(spark, small_data).collect()]
    assert positions == sorted(positions)


def test_monthly_sketches_load_incrementally_and_have_bounded_size(spark, tmp_path):
    def build_monthly_arrivals(month: int, start_id: int):
        return spark.range(start_id, start_id + 200_000).selectExpr(
            "'AAA' i94port", f"{month}D i94mon", "double(id) admnum"
        )

    sketches = AdmissionSketches(spark, str(tmp_path))
    sketches.add_months(build_monthly_arrivals(1, start_id=1))
    january_files = set(Path(tmp_path).rglob("part-*"))
    for _ in range(2):
        sketches.add_months(build_monthly_arrivals(2, start_id=100_001))

    assert january_files < set(Path(tmp_path).rglob("part-*"))
    assert all(len(row.sketch) < 17_000 for row in sketches.table.read().collect())
    cumulative_estimates = {
        row.report_month: row.to_date_estimate for row in sketches.estimates().collect()
    }
    assert cumulative_estimates == pytest.approx({1: 200_000, 2: 300_000}, rel=0.03)


def assert_ranks_are_close(rows: list, stays_by_port: dict[str, list[int]]) -> None:
    assert Counter(row.iata_code for row in rows) == dict.fromkeys(stays_by_port, 5)
    for port, percentile, count, estimate in rows:
        days = np.array(stays_by_port[port])
        assert count == len(days)
        assert (
            100 * np.mean(days < estimate) <= percentile + 0.5
            and 100 * np.mean(days <= estimate) >= percentile - 0.5
        )


def test_stay_quantiles_are_accurate_for_a_port_spanning_many_partitions(spark):
    facts = spark.range(0, 300_000, 1, 24).selectExpr(
        "'AAA' iata_code",
        "DATE '2016-01-01' arrival_date",
        "DATE '2016-01-01' + int(id * id % 70001) departure_date",
    )
    assert_ranks_are_close(
        estimate_stay_quantiles(facts).collect(),
        {"AAA": [n * n % 70001 for n in range(300_000)]},
    )
