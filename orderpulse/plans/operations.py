"""Queries for the dashboard panels and shop pages.

If ``store_dir`` is set, jobs read the serving tables that the ingestion jobs maintain there; use this mode for a
live dashboard. Otherwise, the same tables are derived from the event logs in ``data_dir``.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import BEING_COOKED, STUCK_AFTER
from orderpulse.functions.times import DAY, HOUR, MINUTE
from orderpulse.plans.defaults import DELAY_AREA, DEFAULT_NOW, resolve_output_dir
from orderpulse.serving import analyst_sql, dashboard, panels, rows, tracking
from orderpulse.serving.store import ServingStore
from orderpulse.serving.tables import LogViews, ServingTables
from orderpulse.storage.scratch import materialize

ROWS_SINCE_QUERY = """
    SELECT table_name, label, count(*) AS row_count, max(ts) AS last_ts
    FROM (
        SELECT 'orders' AS table_name, NULL AS label, ts FROM orders
        UNION ALL SELECT 'order_items_enriched', product_category, ts FROM order_items_enriched
        UNION ALL SELECT 'orders_enriched', status, ts FROM orders_enriched
        UNION ALL SELECT 'delivery_statuses', status, ts FROM delivery_statuses
    )
    WHERE ts >= :since
    GROUP BY table_name, label
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    area: str = DELAY_AREA,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute and write all eight panels as of ``now``, and return each displayed row's label and headline metric."""
    snapshot = dashboard.refresh(
        _tables(spark, data_dir, store_dir),
        now,
        area,
        resolve_output_dir(spark, output_dir),
    )
    return dashboard.get_headline_metrics(snapshot)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = ROWS_SINCE_QUERY,
    parameters: Mapping[str, Any] | None = None,
    history: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Run ad hoc SQL against the four serving tables. The default query summarizes the last day of each table."""
    query_params = {"since": DEFAULT_NOW - DAY} if parameters is None else parameters
    return analyst_sql.run_query(
        _tables(spark, data_dir, store_dir), query, query_params, history=history
    )


def orders_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the total order count, plus order count and revenue for each of the last two minutes."""
    return panels.orders_overview(_tables(spark, data_dir, store_dir).orders, now)


def period_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare the last minute's order count, revenue and average order value with the previous minute's."""
    return panels.period_summary(
        _tables(spark, data_dir, store_dir).orders_since(now - 2 * MINUTE), now
    )


def orders_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return order count, revenue and average order value per minute for the last hour, newest first."""
    return panels.orders_per_minute(
        _tables(spark, data_dir, store_dir).orders_since(now - HOUR), now
    )


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return orders from the last two minutes. An empty result indicates stale data."""
    return panels.recent_orders(
        _tables(spark, data_dir, store_dir).orders_since(now - 2 * MINUTE), now
    )


def popular_items(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the top five products by order line count in the last minute."""
    return panels.popular_items(
        _tables(spark, data_dir, store_dir).order_items_since(now - MINUTE), now
    )


def popular_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the top five categories by order line count in the last minute."""
    return panels.popular_categories(
        _tables(spark, data_dir, store_dir).order_items_since(now - MINUTE), now
    )


def status_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Summarize the time kitchen orders have spent in their current status, with exact percentiles."""
    return panels.status_latency(
        _tables(spark, data_dir, store_dir).current_statuses, now
    )


def status_latency_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Summarize the time kitchen orders have spent in their current status, with sketch-based percentiles."""
    return panels.status_latency_approx(
        _tables(spark, data_dir, store_dir).current_statuses, now
    )


def stuck_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    status: str = BEING_COOKED,
    threshold: timedelta = STUCK_AFTER,
    store_dir: str | None = None,
) -> DataFrame:
    """Return orders that have been in ``status`` for longer than ``threshold``, oldest first."""
    return panels.stuck_orders(
        _tables(spark, data_dir, store_dir).current_orders, now, status, threshold
    )


def delayed_in_area(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str = DELAY_AREA,
    store_dir: str | None = None,
) -> DataFrame:
    """Return in-transit deliveries whose latest position is inside the polygon ``area``, oldest first."""
    return panels.delayed_in_area(
        _tables(spark, data_dir, store_dir).current_positions, area
    )


def order_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    order_id: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return tracking details for one or all orders: address, products, status history and courier position."""
    if store_dir is not None:
        return tracking.track_order(_tables(spark, data_dir, store_dir), order_id)
    logs = LogViews(spark, data_dir)
    order_filter = F.lit(True) if order_id is None else F.col("order_id") == order_id
    # The page shows the first-sent version of an order, so deduplicate before resends fan out in the joins.
    columns = (
        "ts",
        "user_id",
        "price",
        "items",
        "delivery_lat",
        "delivery_lon",
        "arrived_at",
    )
    orders = materialize(
        rows.deduplicate_orders(
            logs.order_events.filter(order_filter & F.isnotnull("ts")), *columns
        ),
        "orders",
    )
    return tracking.order_details(
        orders,
        rows.build_item_rows(orders, logs.table("product_changes")),
        rows.join_order_statuses(orders, logs.status_events.filter(order_filter)),
        logs.current_positions.filter(order_filter),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return all stored versions of each order, ranked so that 1 is the current version."""
    return tracking.status_history(_tables(spark, data_dir, store_dir).order_history)


def user_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 50,
    user_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the most recently updated orders per user, optionally filtered to ``user_id``."""
    return tracking.user_orders(
        _tables(spark, data_dir, store_dir).current_orders, count, user_id
    )


def recent_users(
    spark: SparkSession, data_dir: str, *, count: int = 50, store_dir: str | None = None
) -> DataFrame:
    """Return the users who placed the most recent orders."""
    return tracking.recent_users(_tables(spark, data_dir, store_dir).orders, count)


def _tables(spark: SparkSession, data_dir: str, store_dir: str | None) -> ServingTables:
    return (
        LogViews(spark, data_dir)
        if store_dir is None
        else ServingStore.existing(spark, store_dir).snapshot()
    )
