"""The stream-stream join of orders and their statuses."""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderpulse.domain import JOIN_WINDOW
from orderpulse.functions.times import HOUR
from orderpulse.operators.intervals import get_covering_ranges
from orderpulse.parallel import run_concurrently
from orderpulse.schemas import ITEMS_TYPE
from orderpulse.serving import rows
from orderpulse.storage.tables import Table
from orderpulse.streaming.job import StreamJob

_EVENT_SCHEMA = (
    "is_order boolean, seq bigint, order_id string, ts timestamp, arrived_at timestamp"
)


class OrderStatusJoin(StreamJob):
    """Joins typed order and status streams within the join window; subclasses provide the sink.

    Lateness is determined by each row's own ``arrived_at``, which can be arbitrarily out of order within a log. No
    watermark can therefore tell when a row has no more matches, and Spark's built-in stream join would lose pairs.
    Instead, each batch is buffered by event time, self-joined, and joined with the buffered rows within its join
    window. As a result, batches can have any size and order, hours unaffected by new rows are never reread, and a
    skewed order id is spread across tasks in whichever batch it becomes a hot key.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{_EVENT_SCHEMA}, user_id bigint, price double, items {ITEMS_TYPE}, status string"
        self.waiting = Table(
            spark,
            f"{root}/waiting",
            schema,
            time_column="ts",
            sort_by=["is_order", "ts"],
        )

    @abstractmethod
    def emit(self, joined_df: DataFrame, batch_id: int) -> None:
        """Write the pairs matched by one batch. After a crash this is called again with the same rows and id."""

    def plan(self, orders: DataFrame, statuses: DataFrame) -> DataFrame:
        common_columns = ("seq", "order_id", "ts", "arrived_at")
        orders = orders.selectExpr(
            "true AS is_order", *common_columns, "user_id", "price", "items"
        )
        statuses = statuses.selectExpr("false AS is_order", *common_columns, "status")
        return orders.unionByName(statuses, allowMissingColumns=True).filter(
            rows.is_within_grace_period()
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.waiting.write(batch_df, batch_id)
        new_df = self.waiting.read_batch(batch_id)
        previous_snapshot = self.waiting.frozen(before_batch=batch_id)
        join_inputs = [(new_df, new_df)]
        if previous_snapshot.last_batch() is not None:
            buffered_df = previous_snapshot.read_spans(
                get_covering_ranges(new_df, "ts", HOUR, JOIN_WINDOW)
            )
            join_inputs = [(new_df, new_df.union(buffered_df)), (buffered_df, new_df)]
        joined_df, *other_dfs = run_concurrently(
            self.spark, lambda sides: _join_events(*sides), join_inputs
        )
        self.emit(joined_df.union(other_dfs[0]) if other_dfs else joined_df, batch_id)

    def forget_before(self, cutoff: datetime) -> None:
        """Expire buffered rows that cannot be part of a pair whose status time is at or after ``cutoff``."""
        self.waiting.expire(cutoff - JOIN_WINDOW)


def _join_events(order_side_df: DataFrame, status_side_df: DataFrame) -> DataFrame:
    return rows.join_order_statuses(
        order_side_df.filter("is_order"), status_side_df.filter("NOT is_order")
    )
