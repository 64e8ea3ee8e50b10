"""Streaming deduplication of orders by order id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.latest import get_first_by_key
from orderpulse.schemas import ITEMS_TYPE
from orderpulse.storage.tables import LogTable
from orderpulse.streaming.job import union_rows_and_state, split_rows_and_state
from orderpulse.streaming.ordered import OrderedJob

_ORDER_SCHEMA = f"order_id string, seq bigint, ts timestamp, user_id bigint, price double, items {ITEMS_TYPE}"


class OrderDeduplicator(OrderedJob):
    """Deduplicates typed orders, appending the first version of each to a log.

    ``dropDuplicates`` would keep an arbitrary version. Instead, the state holds the minimum ``seq`` and the row
    count per order id; the count identifies the batch in which the id first appears. That batch's version is
    emitted, unless a later batch of the same backlog contains one with a lower ``seq``.
    """

    output_mode = "update"
    has_state = True
    reads_batch_repeatedly = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{_ORDER_SCHEMA}, is_new boolean")
        self.passed = LogTable(spark, f"{root}/passed", _ORDER_SCHEMA)

    def plan(self, orders: DataFrame) -> DataFrame:
        valid_df = orders.filter("ts IS NOT NULL").select(*self.passed.schema.names)
        return union_rows_and_state(
            valid_df, _count_order_occurrences(valid_df, "rows_ever")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        orders, state_df = split_rows_and_state(batch_df)
        min_seq_df = _count_order_occurrences(orders, "rows_now").join(
            state_df, ["order_id", "seq"]
        )
        super().write(
            orders.join(
                min_seq_df.selectExpr("seq", "rows_now = rows_ever AS is_new"), "seq"
            ),
            batch_id,
        )

    def apply(self, range_df: DataFrame, step: int, backlog_df: DataFrame) -> None:
        new_orders = range_df.filter("is_new")
        earlier_versions = backlog_df.filter("NOT is_new").join(
            new_orders, "order_id", "left_semi"
        )
        self.passed.write(
            get_first_by_key(
                new_orders.unionByName(earlier_versions), ["order_id"], ["seq"]
            ),
            step,
        )


def _count_order_occurrences(orders: DataFrame, count_column: str) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.expr("min(seq) AS seq"), F.count("*").alias(count_column)
    )
