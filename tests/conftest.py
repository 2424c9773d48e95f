import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dailylake.sources.landing import LandingZone
from tests.awkward import write_edge_case_snapshot
from tests.helpers import connect_duckdb, create_local_session


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot", help="compare the queries on this folder instead of the built one"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return the `--snapshot` directory, defaulting to the smallest snapshot with edge-case rows and files added."""
    snapshot_name = request.config.getoption("--snapshot", None)
    if snapshot_name:
        return str(data_root / snapshot_name)
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(data_root / "sf0.001", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "zone"))
