"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from motecast.operators.joins import BROADCAST_BYTES_SETTING
from motecast.operators.slicing import MIN_SLICE_ROWS_SETTING
from motecast.scratch import SHARED_FOLDER_SETTING
from motecast.session import build_session
from motecast.sources.store import Store
from tests.builders import settings

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "300",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that small inputs exercise the code path for large series."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "7"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast."""
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
