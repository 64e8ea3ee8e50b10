"""Spark session fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from tests.support import create_stress_session


@pytest.fixture(scope="package")
def small(spark) -> SparkSession:
    """Session with few shuffle partitions for speed, and Arrow batches small enough that every input spans several."""
    return _with_small_limits(spark.newSession())


@pytest.fixture(scope="package")
def skewed(spark) -> SparkSession:
    """Like ``small``, but with broadcasting disabled and every hot key split."""
    return _with_small_limits(create_stress_session(spark))


def _with_small_limits(session: SparkSession) -> SparkSession:
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
