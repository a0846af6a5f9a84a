"""Shared fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings, write_inputs
from wattshed.session import build_session
from wattshed.storage.lake import Lake


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST, to verify that results are time zone independent."""
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic input tables for a dozen regions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with nulls, duplicates, ties and malformed responses."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty data lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["broadcast", "shuffle"])
def join_path(request, spark) -> Iterator[None]:
    """Run a test with auto-broadcast joins enabled, then disabled to simulate a load too large to broadcast."""
    with settings(
        spark,
        (
            {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            if request.param == "shuffle"
            else {}
        ),
    ):
        yield
