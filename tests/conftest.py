"""Shared Spark session and feed archive fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spinlake.operators import spreading
from spinlake.session import SETTINGS
from tests.builders import write_archive, write_edge_case_archive

# The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
FAST_STARTUP_SETTINGS = SETTINGS | {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone far from UTC, since results must not depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=FAST_STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Create a session with auto-broadcast disabled, so jobs run as they would on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample archives.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_archive(samples) -> str:
    """Return an archive with enough listeners to evaluate estimates and models."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dense_samples(monkeypatch) -> None:
    """Raise the sampling fraction so that hot keys are detected even in a few hundred rows."""
    monkeypatch.setattr(spreading, "SAMPLE_FRACTION", 0.5)


@pytest.fixture(scope="session")
def modest_spark(spark) -> SparkSession:
    """Create a session with a 4 KB broadcast threshold, so a few hundred rows count as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session
