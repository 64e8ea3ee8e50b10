"""The four jobs that load the serving tables. Each keeps its checkpoint inside the store."""

from pyspark.sql import DataFrame

from orderpulse.functions.times import parse_iso_timestamp
from orderpulse.operators.columns import with_columns_no_inline, flatten_structs
from orderpulse.serving import rows
from orderpulse.serving.store import ServingStore
from orderpulse.sources.topics import from_messages
from orderpulse.storage.tables import Table
from orderpulse.streaming.enrichment import ENRICHED_ITEM_SCHEMA
from orderpulse.streaming.job import StreamJob
from orderpulse.streaming.status_join import OrderStatusJoin

_ROW_JSON_EXPR = "to_json(struct(*))"


class _BaseIngest(StreamJob):
    """Base class for jobs that write invalid rows to a quarantine table as full JSON records."""

    reads_batch_repeatedly = True

    def __init__(self, store: ServingStore, name: str):
        super().__init__(store.spark, f"{store.path}/jobs/{name}")
        self.store = store
        self.quarantine = Table(
            self.spark,
            f"{self.root}/quarantine",
            "seq bigint, reason string, record string",
        )

    def _set_aside(
        self, invalid_df: DataFrame, batch_id: int, record_expr: str = _ROW_JSON_EXPR
    ) -> None:
        reason_expr = "nvl2(ts, 'bad_position', 'bad_time') AS reason"
        self.quarantine.write(
            invalid_df.selectExpr("seq", reason_expr, f"{record_expr} AS record"),
            batch_id,
        )


class OrderIngest(_BaseIngest):
    """Appends typed orders to the orders table, however late they arrive."""

    def __init__(self, store: ServingStore):
        super().__init__(store, "orders")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.orders.write(rows.build_order_rows(batch_df), batch_id)
        self._set_aside(batch_df.filter("ts IS NULL"), batch_id)


class ItemIngest(_BaseIngest):
    """Flattens published enriched-item messages into the item table."""

    def __init__(self, store: ServingStore):
        super().__init__(store, "order_items")

    def plan(self, messages: DataFrame) -> DataFrame:
        items = from_messages(messages, ENRICHED_ITEM_SCHEMA).select(
            "headers.seq",
            "headers.item_no",
            "orderId",
            "createdAt",
            "product",
            "orderItem",
        )
        return with_columns_no_inline(
            flatten_structs(items), ts=parse_iso_timestamp("createdAt")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.order_items.write(batch_df.filter("ts IS NOT NULL"), batch_id)
        self._set_aside(batch_df.filter("ts IS NULL"), batch_id)


class PositionUpsert(_BaseIngest):
    """Upserts the latest position of each delivery from typed pings, keeping earlier positions as history."""

    def __init__(self, store: ServingStore):
        super().__init__(store, "positions")

    def plan(self, pings: DataFrame) -> DataFrame:
        # The batch is cached, so only invalid rows carry their raw JSON.
        record_expr = f"IF(ts IS NOT NULL AND {rows.HAS_POSITION}, NULL, {_ROW_JSON_EXPR}) AS record"
        return pings.selectExpr(
            "order_id",
            "seq",
            "ts",
            "delivery_lat",
            "delivery_lon",
            "status",
            record_expr,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.positions.write(rows.build_position_rows(batch_df), batch_id)
        self._set_aside(batch_df.filter("record IS NOT NULL"), batch_id, "record")


class OrderStateUpsert(OrderStatusJoin):
    """Upserts each order with its latest status, keeping earlier order-status pairs as history."""

    def __init__(self, store: ServingStore):
        super().__init__(store.spark, f"{store.path}/jobs/order_states")
        self.store = store

    def emit(self, joined_df: DataFrame, batch_id: int) -> None:
        self.store.order_states.write(joined_df, batch_id)
