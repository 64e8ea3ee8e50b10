"""Compute and publish the operations dashboard."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import HOUR, MINUTE, format_utc_timestamp
from orderpulse.operators.columns import union_with_label
from orderpulse.parallel import run_concurrently
from orderpulse.serving import panels
from orderpulse.serving.tables import ServingTables
from orderpulse.storage.scratch import materialize
from orderpulse.storage.snapshots import publish_snapshot

STUCK_ORDERS_LIMIT = 5


def refresh(
    tables: ServingTables, now: datetime, area: str, path: str
) -> dict[str, DataFrame]:
    """Compute all panels for ``now`` and publish them as one snapshot under ``path``, replacing the previous one.

    If there are no orders in the last two minutes, the data is considered stale and all panels are published empty.
    """
    last_hour_orders = tables.orders_since(now - HOUR)
    is_stale = panels.recent_orders(last_hour_orders, now).isEmpty()

    def empty_if_stale(df: DataFrame) -> DataFrame:
        return df.limit(0) if is_stale else df

    def build_order_panels() -> dict[str, DataFrame]:
        return {
            "orders_overview": panels.orders_overview(tables.orders, now),
            "period_summary": panels.period_summary(last_hour_orders, now),
            "orders_per_minute": panels.orders_per_minute(last_hour_orders, now),
        }

    def build_item_panels() -> dict[str, DataFrame]:
        items = tables.order_items_since(now - MINUTE)
        return {
            "popular_items": panels.popular_items(items, now),
            "popular_categories": panels.popular_categories(items, now),
        }

    def build_kitchen_panels() -> dict[str, DataFrame]:
        current = materialize(
            empty_if_stale(
                tables.current_orders.select("order_id", "price", "status", "ts")
            ),
            "current",
        )
        return {
            "status_latency": panels.status_latency(current, now),
            "stuck_orders": panels.stuck_orders(current, now),
        }

    def build_delivery_panels() -> dict[str, DataFrame]:
        return {
            "delayed_in_area": panels.delayed_in_area(tables.current_positions, area)
        }

    spark = last_hour_orders.sparkSession
    groups = run_concurrently(
        spark,
        lambda build: build(),
        (
            build_order_panels,
            build_item_panels,
            build_kitchen_panels,
            build_delivery_panels,
        ),
    )
    return publish_snapshot(
        spark,
        path,
        {name: empty_if_stale(df) for group in groups for name, df in group.items()},
    )


def get_headline_metrics(snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``panel``, ``label`` and primary metric (``figure``) of every row displayed on the dashboard."""
    displayed = {
        **snapshot,
        "stuck_orders": snapshot["stuck_orders"]
        .orderBy("ts", "order_id")
        .limit(STUCK_ORDERS_LIMIT),
    }
    headline_columns = {
        "orders_overview": (F.lit("total"), "total_orders"),
        "period_summary": (F.lit("revenue"), "current_revenue"),
        "orders_per_minute": (
            F.substring_index(format_utc_timestamp("minute_start"), ":", 2),
            "revenue",
        ),
        "popular_items": (F.col("name"), "quantity"),
        "popular_categories": (F.col("category"), "quantity"),
        "status_latency": (F.col("status"), "p50_seconds"),
        "stuck_orders": (F.col("order_id"), "seconds_in_status"),
        "delayed_in_area": (F.col("order_id"), "delivery_lat"),
    }
    metrics_by_panel = {
        panel: displayed[panel].select(
            label.alias("label"), F.expr(f"double({metric}) AS figure")
        )
        for panel, (label, metric) in headline_columns.items()
    }
    return union_with_label(metrics_by_panel, "panel")
