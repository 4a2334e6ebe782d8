"""Shared fixtures for the Spark session, test data directories and streaming tests."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from enrichlake.sources import files
from enrichlake.streaming.runner import Runner
from tests.odd_tables import write_tables
from tests.streams import InputTopic
from tests.support import LARGE_DATA_CONF, configured

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a large UTC offset, to catch results that depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of jobs too short to benefit from the JVM's optimizing compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the samples in {name}", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with about 22,000 results."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of sample tables with about 2,000 results."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small multi-file tables with ties, duplicates, nulls and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), seed=0, size=0)


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: hot key handling, no broadcasts and many batches."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return InputTopic(spark, tmp_path / "input")


@pytest.fixture
def runner(tmp_path):
    return Runner(str(tmp_path / "checkpoint"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def drain_with_crashes(monkeypatch):
    """Run a stream to completion, injecting a failure and restarting after every table commit."""
    commit = files.write_text

    def commit_then_fail(*args):
        commit(*args)
        raise OSError("crash on purpose")

    def drain(start_query) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(files, "write_text", commit_then_fail)
            for _ in range(10):
                try:
                    start_query().awaitTermination()
                    return
                except StreamingQueryException as exc:
                    assert "crash on purpose" in str(exc)
        pytest.fail("The stream makes no progress")

    return drain
