"""Shared fixtures for the Spark session, lakes and input table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import build_session
from ledgerlake.sources.lake import Lake
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC and with DST, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "8g",
        # The many short test queries run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "OFF",
    }
    session = build_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
