"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from orderpulse.storage import scratch
from tests import awkward_data
from tests.support import create_stress_session

# Each example runs several Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Thousands of tiny jobs run faster without the optimising JIT compiler.
JVM_FOR_SHORT_JOBS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_FOR_SHORT_JOBS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.cleanup_scratch_folders(session)
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    return create_stress_session(spark)


@pytest.fixture(params=["spark", "strained"])
def any_session(request) -> SparkSession:
    """Run a test once with the query plans for small inputs and once with those for large, skewed inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
