"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starassay.session import build_session
from tests.builders import write_inputs
from tests.messy import generate_messy_tables

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.starassay.statePartitions": "2",
    # Use a zone with daylight saving to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.driver.memory": "6g",
    # Tests are short, so the optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks once, to mimic a cluster."""
    session = build_session("local[*,2]", _SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the mid-sized sample data directory, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with boundary values and malformed rows."""
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return an output path that contains a space, to exercise path-to-URI conversion."""
    return str(tmp_path / "the output")
