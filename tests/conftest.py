"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest

from hemline.session import build_session
from tests.awkward_data import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so groups spread over all eight shuffle partitions, as they would at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
