"""Shared test helpers."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from orderpulse import settings


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that exercises large-scale code paths on small inputs.

    Broadcasting is disabled, and hot keys and logs are split. The session time zone has a half-hour UTC offset and
    observes daylight saving time; neither must affect results.
    """
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_KEY, "-1")
    session.conf.set(settings.HOT_KEY_MIN_ROWS_KEY, "1")
    session.conf.set(settings.ROWS_PER_STEP_KEY, "70")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def evaluate(spark: SparkSession, expression: Column, schema: str, rows: list) -> list:
    """Evaluate a column expression for each row. Single-column rows may be passed as scalars."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return df.select(expression.alias("value")).toArrow()["value"].to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, case: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``case`` to a thread pool with the parameters of each selected test that uses this fixture.

    Yields a dict of futures keyed by test node ID. A job uses only about one core on small inputs, so running
    jobs concurrently speeds up the suite considerably.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=min(8, os.cpu_count()))
    try:
        yield {test.nodeid: pool.submit(case, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
