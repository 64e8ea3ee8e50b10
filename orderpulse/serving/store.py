"""Storage layer for the serving tables."""

import threading
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderpulse import schemas
from orderpulse.domain import RETENTION
from orderpulse.parallel import run_concurrently
from orderpulse.serving.rows import (
    ORDER_VERSION_COLUMNS,
    POSITION_VERSION_COLUMNS,
    STATUS_COLUMNS,
)
from orderpulse.serving.tables import ServingTables
from orderpulse.storage import folders
from orderpulse.storage.tables import Table, UpsertTable

# Maps the item table's stored column names (dotted message field paths) to the snake_case names used on read.
_ITEM_COLUMNS = {
    "seq": "seq",
    "item_no": "item_no",
    "orderId": "order_id",
    "ts": "ts",
    "product.id": "product_id",
    "product.name": "product_name",
    "product.category": "product_category",
    "product.image": "product_image",
    "product.price": "product_price",
    "orderItem.quantity": "order_item_quantity",
}


class IncompleteSweepError(RuntimeError):
    """Raised when obsolete rows are hidden from readers but remain on disk in ``folders`` from an earlier run."""

    def __init__(self, paths: list[str]):
        super().__init__(
            "\n".join(
                [
                    "nothing reads these folders any more; delete them to finish the sweep:",
                    *paths,
                ]
            )
        )
        self.folders = paths


class VersionedTable:
    """An upsert table with the current row for each order, paired with a history table of all versions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: tuple[str, ...]
    ):
        self.path = path
        self.history = Table(spark, f"{path}/history", schema, time_column="ts")
        self.current = UpsertTable(
            spark,
            f"{path}/current",
            schema,
            keys=["order_id"],
            order=order,
            time_column="ts",
        )
        self._changing = threading.Lock()

    def create(self) -> None:
        """Create the history and current tables if they do not exist."""
        self.history.create()
        self.current.create()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to both tables. The upsert reads it back from history, so ``df`` is computed only once."""
        with self._changing:
            self.history.write(df, batch_id)
            self.current.write(self.history.read_batch(batch_id), batch_id)

    def expire(self, cutoff: datetime) -> None:
        """Remove rows older than ``cutoff`` from both tables."""
        with self._changing:
            self.history.expire(cutoff)
            self.current.expire(cutoff)

    def obsolete_folders(self) -> list[str]:
        """Return the folders of both tables that have been superseded and are no longer read."""
        return self.history.obsolete_folders() + self.current.obsolete_folders()


class ServingStore:
    """Storage for the ``orders``, ``order_items_enriched``, ``orders_enriched`` and ``delivery_statuses`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.orders = Table(
            spark, f"{path}/orders", schemas.ORDERS_SCHEMA, time_column="ts"
        )
        self.order_items = Table(
            spark,
            f"{path}/order_items_enriched",
            schemas.ORDER_ITEMS_ENRICHED_SCHEMA,
            time_column="ts",
        )
        self.order_states = VersionedTable(
            spark,
            f"{path}/orders_enriched",
            schemas.ORDERS_ENRICHED_SCHEMA,
            ORDER_VERSION_COLUMNS,
        )
        self.positions = VersionedTable(
            spark,
            f"{path}/delivery_statuses",
            schemas.DELIVERY_STATUSES_SCHEMA,
            POSITION_VERSION_COLUMNS,
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "ServingStore":
        """Open the store at ``path``. Fails if no tables exist, so a mistyped path is not read as an empty store."""
        store = cls(spark, path)
        if not any(folders.exists(spark, table.path) for table in store._tables()):
            raise FileNotFoundError(f"there are no serving tables under {path}")
        return store

    def create(self) -> None:
        """Create any missing tables from their declared schemas."""
        for table in self._tables():
            table.create()

    def snapshot(self) -> "StoredTables":
        """Return a point-in-time snapshot of the tables, unaffected by later batches."""
        return StoredTables(self)

    def backfill(self, source: ServingTables) -> None:
        """Backfill empty tables in a single batch that precedes the first streaming batch. This is idempotent."""
        rename_exprs = (
            f"{normalized} AS `{stored}`"
            for stored, normalized in _ITEM_COLUMNS.items()
        )
        loads = [
            (self.orders, source.orders),
            (self.order_items, source.order_items.selectExpr(*rename_exprs)),
            (self.order_states, source.order_history),
            (self.positions, source.position_history),
        ]
        run_concurrently(self.spark, lambda load: load[0].write(load[1], -1), loads)

    def sweep(self, now: datetime, retention: timedelta = RETENTION) -> None:
        """Remove rows older than ``now - retention`` from the tables and delete them from storage.

        A sweep can be rerun or resumed at any point, even while jobs write through the same store instance. The
        library never deletes folders written by another run. If those contain expired rows, the sweep hides the
        rows from readers and then raises :class:`IncompleteSweepError` listing the folders to delete.
        """
        run_concurrently(
            self.spark, lambda table: table.expire(now - retention), self._tables()
        )
        if obsolete_folders := [
            folder for table in self._tables() for folder in table.obsolete_folders()
        ]:
            raise IncompleteSweepError(obsolete_folders)

    def _tables(self) -> list[Table | VersionedTable]:
        return [self.orders, self.order_items, self.order_states, self.positions]


class StoredTables:
    """A snapshot of a :class:`ServingStore`. Folders are pinned at creation; their files are listed on first read."""

    def __init__(self, store: ServingStore):
        self._orders = store.orders.frozen()
        self._order_items = store.order_items.frozen()
        self._current_orders = store.order_states.current.frozen()
        self._order_history = store.order_states.history.frozen()
        self._current_positions = store.positions.current.frozen()
        self._position_history = store.positions.history.frozen()

    orders = cached_property(lambda self: self._orders.read())
    order_items = cached_property(
        lambda self: normalize_item_columns(self._order_items.read())
    )
    current_orders = cached_property(lambda self: self._current_orders.read())
    current_statuses = cached_property(
        lambda self: self.current_orders.select(*STATUS_COLUMNS)
    )
    order_history = cached_property(lambda self: self._order_history.read())
    current_positions = cached_property(lambda self: self._current_positions.read())
    position_history = cached_property(lambda self: self._position_history.read())

    def orders_since(self, start_time: datetime) -> DataFrame:
        return self._orders.read(since=start_time)

    def order_items_since(self, start_time: datetime) -> DataFrame:
        return normalize_item_columns(self._order_items.read(since=start_time))


def normalize_item_columns(stored_items: DataFrame) -> DataFrame:
    """Rename the stored item columns to snake_case names that need no quoting."""
    return stored_items.selectExpr(
        *(f"`{stored}` AS {normalized}" for stored, normalized in _ITEM_COLUMNS.items())
    )
