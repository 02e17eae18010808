"""Spark session and input table fixtures for the shuffle tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.builders import event, make_star_events, make_targets, write_inputs


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def ring_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic inputs with a four-account fake-star ring and one unrelated stargazer."""
    events = [*make_star_events("abcd", ["t/t", "s/a", "s/b"]), event("lone", "t/t")]
    data_dir = tmp_path_factory.mktemp("ring")
    return write_inputs(data_dir, archive_events=events, targets=make_targets("t/t"))
