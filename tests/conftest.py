"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from proportia.session import get_session
from tests import awkward
from tests.helpers import settings

# Thresholds low enough that a few hundred rows exercise the code paths meant for billions.
LARGE_SCALE_SETTINGS = {
    "spark.proportia.broadcastBytes": "20000",
    "spark.proportia.hotKeyRows": "10",
    "spark.proportia.tileRows": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def any_data(request) -> str:
    """Provide sample data with default settings, then edge-case data with large-scale settings."""
    if request.param == "sample":
        return request.getfixturevalue("medium_data")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_data")
