"""Base class and helpers for streaming jobs: root directory, checkpoint, trigger and idempotent batch sink."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderpulse.settings import preferred_settings
from orderpulse.storage import folders

_STREAM_SETTINGS = {
    # State grows with the number of orders, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits rows when only the watermark advances, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Avoid writing one file per shuffle partition when a small batch is cached after a shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """Base class for a streaming query that keeps its checkpoint and tables under ``root``.

    A new instance with the same root resumes from the checkpoint. Subclasses set ``has_state`` if their plan is
    stateful, ``reads_batch_repeatedly`` if their sink needs the batch cached, and ``settings`` for extra Spark config.
    """

    output_mode = "append"
    has_state = False
    reads_batch_repeatedly = False
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/checkpoint"
        self._may_replay_state = False

    def plan(self, stream: DataFrame) -> DataFrame:
        """Transform the inputs into the streaming DataFrame whose micro-batches are passed to :meth:`write`."""
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a crash this is called again with the same rows and id."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. By default it processes the backlog and stops."""
        self._may_replay_state = self.has_state and folders.exists(
            self.spark, self.checkpoint
        )
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._process)
        )
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
            )
        with preferred_settings(
            self.spark,
            {**_STREAM_SETTINGS, **_local_settings(self.spark), **self.settings},
        ):
            return writer.start()

    def run(self, *streams: DataFrame) -> Self:
        """Process all available data and block until it is written."""
        await_all([self.start(*streams)])
        return self

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.reads_batch_repeatedly or self._may_replay_state:
            batch_df.persist()
        try:
            if self._may_replay_state:
                # Force evaluation: sinks skip committed batches, but Spark saves state only if the batch is computed.
                batch_df.count()
                self._may_replay_state = False
            self.write(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def await_all(
    queries: Iterable[StreamingQuery], at_most: timedelta | None = None
) -> bool:
    """Wait for all queries to terminate, and return whether they did so within the ``at_most`` timeout.

    A timeout or a failure stops all remaining queries. Failures are re-raised.
    """
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        deadline = (
            math.inf if at_most is None else time.monotonic() + at_most.total_seconds()
        )
        while active_queries and time.monotonic() < deadline:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
        return not active_queries
    finally:
        # Stop in reverse order: a query may be waiting for one that was started before it.
        for query in reversed(active_queries):
            query.stop()


def wall_clock(every: timedelta) -> Iterator[datetime]:
    """Yield the current time immediately, then at each multiple of ``every``, to schedule work independent of input."""
    while True:
        yield datetime.now(UTC)
        time.sleep(-time.time() % every.total_seconds())


def union_rows_and_state(rows_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union each batch's rows with the updated aggregates of their keys into one stream, for use in update mode.

    This gives a sink per-key state in Spark's state store with map-side combining, which
    ``applyInPandasWithState`` lacks: it would send all rows of a hot key to one Python worker.
    """
    return rows_df.selectExpr("struct(*) AS row").unionByName(
        state_df.selectExpr("struct(*) AS state"), True
    )


def split_rows_and_state(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from :func:`union_rows_and_state` back into rows and state."""
    return batch_df.where("row IS NOT NULL").select("row.*"), batch_df.where(
        "state IS NOT NULL"
    ).select("state.*")


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Limit shuffle partitions in local mode: each has its own state store, and the default 200 overloads one host."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )
