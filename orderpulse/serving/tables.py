"""Read interface for the serving tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.times import timestamp_literal
from orderpulse.operators.latest import get_latest_by_key
from orderpulse.serving import rows
from orderpulse.sources.dataset import Dataset
from orderpulse.sources.events import (
    prefilter_orders_since,
    typed_orders,
    typed_pings,
    parse_statuses,
)


class ServingTables(Protocol):
    """A consistent snapshot of the serving tables, either written by the streaming jobs or derived from logs."""

    orders: DataFrame
    order_items: DataFrame
    current_orders: DataFrame
    current_statuses: DataFrame
    order_history: DataFrame
    current_positions: DataFrame
    position_history: DataFrame

    def orders_since(self, start_time: datetime) -> DataFrame:
        """Return orders at or after ``start_time``, scanning as little older data as possible."""

    def order_items_since(self, start_time: datetime) -> DataFrame:
        """Return order items at or after ``start_time``, scanning as little older data as possible."""


def get_tables_by_name(
    tables: ServingTables, *, history: bool = False
) -> dict[str, DataFrame]:
    """Return the four serving tables keyed by name.

    The two upsert tables contain the current row for each order, or every version if ``history`` is set.
    """
    return {
        "orders": tables.orders,
        "order_items_enriched": tables.order_items,
        "orders_enriched": tables.order_history if history else tables.current_orders,
        "delivery_statuses": (
            tables.position_history if history else tables.current_positions
        ),
    }


class LogViews(Dataset):
    """The serving tables as batch views over the raw logs, for backfills and analysis without a running stream.

    Each log's files are listed only once, so all views read the same snapshot for their entire lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name_overrides: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder, name_overrides)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = super().table(name)
        return self._opened[name]

    @cached_property
    def order_events(self) -> DataFrame:
        """All parsed order events; ``ts`` is null if the timestamp is invalid."""
        return typed_orders(self.table("order_events"))

    @cached_property
    def status_events(self) -> DataFrame:
        """All parsed status events; ``ts`` is null if the timestamp is invalid."""
        return parse_statuses(self.table("status_events"))

    @cached_property
    def statuses(self) -> DataFrame:
        """Status events with a valid timestamp."""
        return self.status_events.filter("ts IS NOT NULL")

    @cached_property
    def orders(self) -> DataFrame:
        return rows.build_order_rows(self.order_events)

    @cached_property
    def order_items(self) -> DataFrame:
        return self._items_of(self.order_events.filter("ts IS NOT NULL"))

    @cached_property
    def current_orders(self) -> DataFrame:
        return rows.current_pairs(self.order_events, self.status_events)

    @cached_property
    def current_statuses(self) -> DataFrame:
        return rows.current_statuses(self.order_events, self.status_events)

    @cached_property
    def order_history(self) -> DataFrame:
        return rows.join_order_statuses(self.order_events, self.status_events)

    @cached_property
    def position_history(self) -> DataFrame:
        return rows.build_position_rows(typed_pings(self.table("delivery_pings")))

    @cached_property
    def current_positions(self) -> DataFrame:
        return get_latest_by_key(
            self.position_history, ["order_id"], rows.POSITION_VERSION_COLUMNS
        )

    def distinct_orders(self, *columns: str) -> DataFrame:
        """Return ``order_id``, ``seq``, ``ts`` and ``columns`` of each order's first record with a valid timestamp."""
        return rows.deduplicate_orders(self.orders, "ts", *columns)

    def orders_since(self, start_time: datetime) -> DataFrame:
        return rows.build_order_rows(self._events_since(start_time))

    def order_items_since(self, start_time: datetime) -> DataFrame:
        return self._items_of(self._events_since(start_time))

    def _events_since(self, start_time: datetime) -> DataFrame:
        recent_events = typed_orders(
            prefilter_orders_since(self.table("order_events"), start_time)
        )
        return recent_events.filter(F.col("ts") >= timestamp_literal(start_time))

    def _items_of(self, orders: DataFrame) -> DataFrame:
        return rows.build_item_rows(orders, self.table("product_changes"))
