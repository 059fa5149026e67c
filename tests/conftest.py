"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from closebook.plans.warehouse import Warehouse
from closebook.session import build_session
from tests.made_up import generate_edge_case_inputs, write_inputs


@pytest.fixture(scope="session")
def spark():
    """A small local session. Uses a time zone with daylight saving to catch results that depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the input tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    """Sample input tables large enough to cover most kinds of data quality issues."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Synthetic input tables with a high density of edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_inputs())


@pytest.fixture(scope="session", params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    """The input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse", buckets=2)


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "11",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
