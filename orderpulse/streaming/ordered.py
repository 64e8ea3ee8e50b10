"""Streaming jobs whose result depends on log order."""

import math
from abc import abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.settings import get_rows_per_step
from orderpulse.storage.bookmarks import Bookmark
from orderpulse.storage.tables import LogTable
from orderpulse.streaming.job import StreamJob


class OrderedJob(StreamJob):
    """Passes a log to :meth:`apply` in ``seq`` order, in steps of bounded size that are committed separately.

    Spark batches a backlog by file modification time, which may not match ``seq`` order. The stream therefore only
    writes its batches to a staging table (the inbox), which is split into ``seq`` ranges once the stream has caught
    up. Neither batch size nor range size affects the result. A row that arrives in a later run than rows with a
    higher ``seq`` is processed after them rather than dropped. To consume a live log, call :meth:`run` repeatedly.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self._inbox = LogTable(spark, f"{root}/inbox", schema)
        self._progress = Bookmark(
            spark, f"{root}/progress", {"batches": [0, -1], "ranges": []}
        )

    @abstractmethod
    def apply(self, range_df: DataFrame, step: int, backlog_df: DataFrame) -> None:
        """Process one range of ``backlog_df``. After a crash this is called again with the same rows and step."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort by seq so that each range scan can skip unrelated row groups.
        self._inbox.write(batch_df.sortWithinPartitions("seq"), batch_id)

    def run(self, *streams: DataFrame) -> Self:
        super().run(*streams)
        self._finish_ranges()
        first_batch = self._progress.read().value["batches"][1] + 1
        last_batch = self._inbox.last_batch()
        if last_batch is not None and first_batch <= last_batch:
            self._progress.write(
                {
                    "batches": [first_batch, last_batch],
                    "ranges": self._cut(
                        self._inbox.read_batches(first_batch, last_batch)
                    ),
                }
            )
            self._finish_ranges()
        self._inbox.trim()
        return self

    def _finish_ranges(self) -> None:
        step, progress = self._progress.read()
        for range_number, (lower_bound, upper_bound) in enumerate(
            progress["ranges"], start=1
        ):
            range_df = backlog_df = self._inbox.read_batches(*progress["batches"])
            range_df = (
                range_df
                if lower_bound is None
                else range_df.filter(F.col("seq") > lower_bound)
            )
            range_df = (
                range_df
                if upper_bound is None
                else range_df.filter(F.col("seq") <= upper_bound)
            )
            self.apply(range_df, step + range_number, backlog_df)
            self._progress.write(
                {**progress, "ranges": progress["ranges"][range_number:]}
            )

    def _cut(self, backlog_df: DataFrame) -> list[tuple[int | None, int | None]]:
        """Return ``seq`` ranges of similar row counts. The ends are unbounded, so estimation error loses no rows."""
        num_ranges = math.ceil(backlog_df.count() / get_rows_per_step(self.spark))
        boundaries = []
        if num_ranges > 1:
            fractions = [i / num_ranges for i in range(1, num_ranges)]
            ((quantiles,),) = backlog_df.select(
                F.percentile_approx("seq", fractions, 100 * num_ranges)
            ).collect()
            boundaries = sorted(set(quantiles))
        return list(zip([None, *boundaries], [*boundaries, None])) if num_ranges else []
