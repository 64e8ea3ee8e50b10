"""Tuning settings, read from the Spark session config so they can be passed to ``spark-submit``."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.orderpulse.broadcastBytes"
HOT_KEY_MIN_ROWS_KEY = "spark.orderpulse.hotKeyMinRows"
ROWS_PER_STEP_KEY = "spark.orderpulse.rowsPerStep"
ROWS_PER_TASK_KEY = "spark.orderpulse.rowsPerTask"
MAX_FILES_PER_TRIGGER_KEY = "spark.orderpulse.maxFilesPerTrigger"
MAX_BYTES_PER_TRIGGER_KEY = "spark.orderpulse.maxBytesPerTrigger"

_PREFERRED_SETTINGS = {
    # Parquet has no usable statistics for Spark's default INT96 timestamps, so time filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings are reference-counted because threads can share them; the last context to exit unsets the setting.
_holders: list[tuple[SparkSession, str]] = []
_lock = threading.Lock()


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold: the maximum measured size, in bytes, of a join input to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a hot key. Below it, salting is not worth the extra stages."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS_KEY, "4096"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_step(spark: SparkSession) -> int:
    """Return the rows per commit for jobs that read a log in order. Defaults to one million per shuffle partition."""
    return int(
        spark.conf.get(
            ROWS_PER_STEP_KEY, str(1_000_000 * get_shuffle_partitions(spark))
        )
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum average rows per task in an ordered scan. The limit leaves headroom for join fan-out."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "200000"))


def get_trigger_limits(spark: SparkSession) -> dict[str, str]:
    """Return the file stream options that limit micro-batch size. Defaults to 256 MB per shuffle partition."""
    limits = {
        "maxFilesPerTrigger": spark.conf.get(MAX_FILES_PER_TRIGGER_KEY, None),
        "maxBytesPerTrigger": spark.conf.get(MAX_BYTES_PER_TRIGGER_KEY, None),
    }
    default = {"maxBytesPerTrigger": str(256 * 2**20 * get_shuffle_partitions(spark))}
    return {
        option: value for option, value in limits.items() if value is not None
    } or default


@contextmanager
def preferred_settings(
    spark: SparkSession, extra: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the library's preferred Spark settings without overriding any set by the user."""
    acquired = []
    with _lock:
        for key, value in {**_PREFERRED_SETTINGS, **(extra or {})}.items():
            if (spark, key) in _holders or spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                acquired.append((spark, key))
        _holders.extend(acquired)
    try:
        yield
    finally:
        with _lock:
            for session, key in acquired:
                _holders.remove((session, key))
                if (session, key) not in _holders:
                    session.conf.unset(key)
