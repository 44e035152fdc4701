"""Fixtures for the shared local Spark session and the test data directories."""

import os

import pytest

from quarterline.session import start_session
from quarterline.sources.warehouse import Warehouse
from tests import awkward
from tests.market import write_market_sources
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": False,
        # Use a zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sources(tmp_path):
    return write_market_sources(tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["sample_dir", "large_dir"])
def market_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["large_dir", "awkward_dir"])
def any_size_dir(request):
    return request.getfixturevalue(request.param)
