"""Tests for building, refreshing and merging revisions into the data lake."""

from datetime import date
from pathlib import Path

import pytest
from landfall.plans.refreshing import refresh_dimension, refresh_month
from landfall.quality.queries import lake_reconciliation
from landfall.reports.ports import visa_purposes
from landfall.reports.queries import arrival_cube
from landfall.star.airports import build_airports
from landfall.star.facts import build_facts
from landfall.star.lake import Lake
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import NAN, arrival, to_dataframe, revision

INITIAL_ARRIVALS = [
    arrival(1),
    arrival(2, i94port="BBB"),
    arrival(3, i94mon=None, arrdate=None),
]
# A duplicate of an ingested record, a variant differing only outside the immigrant dimension, and two new records.
DECEMBER_ARRIVALS = [
    arrival(1, i94mon=12.0),
    arrival(1, i94mon=12.0, fltno="9"),
    arrival(4, i94mon=12.0, i94port="NEW"),
    arrival(5, i94mon=12.0, arrdate=None),
]


@pytest.fixture
def countries(spark):
    return to_dataframe(spark, "country_codes", samples.COUNTRY_CODES)


def list_part_files(path: str) -> set[Path]:
    return set(Path(path).rglob("part-*"))


def test_build_facts_cleans_and_deduplicates_arrivals(spark):
    valid_record = arrival(7.9, i94port=" AAA\t ", admnum=55000000001.0)
    sparse_record = dict.fromkeys(valid_record) | {
        "i94port": "  ",
        "i94cit": NAN,
        "i94visa": NAN,
        "depdate": 1e12,
    }
    dates = date(2016, 1, 10), date(2016, 1, 20)
    expected = [
        (
            7,
            101,
            "AAA\t",
            1.0,
            "XX",
            *dates,
            2.0,
            "B2",
            "A1",
            "00012",
            "F",
            1980,
            "NA",
            "NA",
            54999998464.0,
        ),
        (
            None,
            None,
            None,
            None,
            "NA",
            None,
            None,
            0.0,
            "NA",
            "NA",
            "NA",
            "NA",
            None,
            "NA",
            "NA",
            0.0,
        ),
    ]
    assert_same_rows(
        build_facts(
            to_dataframe(
                spark,
                "arrivals",
                [valid_record, valid_record | {"matflag": "M"}, sparse_record],
            )
        ),
        expected,
    )


def test_refresh_dimension_deletes_partitions_of_removed_airport_codes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for codes in (["OLD", "KEP"], ["KEP", "NEW"]):
        airports_df = build_airports(
            to_dataframe(spark, "airports", [{"iata_code": code} for code in codes])
        )
        changes_df = refresh_dimension("airport", airports_df, lake)
    assert dict(changes_df.select("iata_code", "change").collect()) == {
        "OLD": "removed",
        "KEP": "kept",
        "NEW": "added",
    }
    assert sorted(path.name for path in tmp_path.glob("airport/iata_code=*")) == [
        "iata_code=KEP",
        "iata_code=NEW",
    ]


REVISIONS = [
    revision(9, "2016-03-01", 2, i94port="EARLY"),
    revision(4, "2016-03-02", 2, i94port="CCC", depdate=None),
    revision(3, "2016-03-02", 2, i94port="LOWER"),
    revision(5, "2016-03-02", 8, i94port="CCC"),
    revision(6, "2016-03-02", None),
]
REVISED_ARRIVALS = [
    INITIAL_ARRIVALS[0],
    INITIAL_ARRIVALS[2],
    arrival(2, i94port="CCC", depdate=None),
    arrival(8, i94port="CCC"),
]
