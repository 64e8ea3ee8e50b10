"""Concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Subject = TypeVar("Subject")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Subject], Result], items: Iterable[Subject]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so jobs too small to saturate the cluster can share it."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
