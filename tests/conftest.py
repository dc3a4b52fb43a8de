"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from landfall.session import start_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("landfall tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Create a data folder consisting mostly of edge-case values."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a data folder whose inputs have no rows."""
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))
