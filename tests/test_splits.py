"""Test that tasks shuffling full records read small input splits, regardless of the session's split size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.cli import discover_queries
from landfall.session import overriding, with_small_splits
from landfall.sources.inputs import Inputs
from tests import samples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
IDS = list(range(24))


@pytest.fixture(scope="module")
def large_file(tmp_path_factory) -> str:
    """Create a data folder with 24 synthetic records and one duplicate, each padded to 1 MB. The first has a null date."""
    airport = dict.fromkeys(samples.to_arrow_table("airports", []).column_names, "x")
    folder = samples.write_data_folder(
        tmp_path_factory.mktemp("large"),
        airports=[airport | {"iata_code": "AAA", "coordinates": "1.0, 2.0"}],
        country_codes=[{"i94cit": "101", "country": "Atlantis"}],
    )
    records = [samples.arrival(0, arrdate=None), *map(samples.arrival, [*IDS[1:], 1])]
    padded_table = samples.to_arrow_table(
        "arrivals", [record | {"visapost": "x" * 2**20} for record in records]
    )
    pq.write_table(
        padded_table, f"{folder}/arrivals.parquet", row_group_size=1, compression="none"
    )
    return folder


@pytest.fixture
def run(spark, large_file, monkeypatch):
    """Yield a query runner for the large file. Tasks fail if they read full records from a split larger than 16 MB."""
    original_read = Inputs.read

    def read_with_split_size_check(inputs: Inputs, name: str) -> DataFrame:
        occupation = F.expr(
            f"if(input_file_block_length() > {16 << 20}, raise_error('split too large'), occup)"
        )
        return (
            original_read(inputs, name).withColumn("occup", occupation)
            if name == "arrivals"
            else original_read(inputs, name)
        )

    monkeypatch.setattr(Inputs, "read", read_with_split_size_check)
    with overriding(
        spark, {MAX_PARTITION_BYTES_KEY: "128m", "spark.sql.files.minPartitionNum": "1"}
    ):
        yield lambda query_name: discover_queries()[query_name](
            spark, large_file
        ).collect()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"


def test_with_small_splits_preserves_smaller_split_size(spark):
    with overriding(spark, {MAX_PARTITION_BYTES_KEY: "1m"}), with_small_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"


def test_preview_facts_reads_small_splits(run):
    assert [row.cicid for row in run("preview_facts")] == IDS[:20]


def test_airport_metro_areas_reads_small_splits(run):
    assert run("airport_metro_areas") == [("AAA", "AAA", 1, 24)]


def test_cluster_ports_reads_small_splits(run):
    assert run("cluster_ports") == [("AAA", 24, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0)]
