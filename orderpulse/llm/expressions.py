"""Helpers for Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. A projected alias could be inlined into a lambda and rerun per element."""
    return F.transform(F.array(value), body)[0]
