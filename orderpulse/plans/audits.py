"""Audit jobs for data quality issues and records dropped by the streaming jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderpulse.analytics import catalog, quality
from orderpulse.operators.columns import union_with_label
from orderpulse.serving.tables import LogViews
from orderpulse.sources.events import parse_statuses


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's stated total with the sum of its items."""
    return quality.check_totals(LogViews(spark, data_dir).table("order_events"))


def charged_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose charged price differs from the catalog price at order time."""
    logs = LogViews(spark, data_dir)
    return catalog.find_price_deviations(
        logs.distinct_orders("items"), logs.table("product_changes")
    )


def dropped_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items dropped during enrichment, with the reason."""
    logs = LogViews(spark, data_dir)
    return catalog.find_dropped_entries(
        logs.table("order_events"), logs.table("product_changes")
    )


def late_orders_past_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving orders that the live window stores fully or partially dropped."""
    return quality.find_orders_past_grace(LogViews(spark, data_dir).orders)


def grace_period_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: Sequence[float] = (0, 10, 60, 300, 3600, 14400)
) -> DataFrame:
    """Count the orders that the live window stores would drop under each grace period."""
    grace_periods = [timedelta(seconds=seconds) for seconds in grace_seconds]
    return quality.evaluate_grace_periods(
        LogViews(spark, data_dir).orders, grace_periods
    )


def order_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders resent with a different payload, where it matters which version deduplication keeps."""
    return quality.find_conflicting_duplicates(LogViews(spark, data_dir).order_events)


def user_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each account change against the previous one to detect gaps in change data capture (CDC)."""
    logs = LogViews(spark, data_dir)
    return quality.audit_changes(
        logs.table("shop_users"), logs.table("user_changes"), "user_id"
    )


def status_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and statuses that never reach the enriched order table, with the reason."""
    logs = LogViews(spark, data_dir)
    return quality.find_unmatched_events(logs.order_events, logs.status_events)


def delivery_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose delivery state differs between the status stream and the courier's tracker."""
    logs = LogViews(spark, data_dir)
    return quality.find_delivery_conflicts(
        logs.status_events, parse_statuses(logs.table("delivery_pings"))
    )


def order_address_check(
    spark: SparkSession, data_dir: str, *, max_metres: float = 200.0
) -> DataFrame:
    """Find orders whose delivery location does not match the account's address at order time."""
    logs = LogViews(spark, data_dir)
    orders_df = logs.distinct_orders("user_id", "delivery_lat", "delivery_lon")
    return quality.find_address_mismatches(
        orders_df, logs.table("shop_users"), logs.table("user_changes"), max_metres
    )


def stream_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, invalid timestamps, duplicates and lateness for the three event streams."""
    logs = LogViews(spark, data_dir)
    pings_df = parse_statuses(logs.table("delivery_pings"))
    return quality.compute_stream_health(
        {"orders": logs.order_events, "statuses": logs.status_events, "pings": pings_df}
    )


def heavy_hitter_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the trackers, accounts and products that are heavy hitters in their streams."""
    logs = LogViews(spark, data_dir)
    orders_df = logs.table("order_events")
    key_spaces = {
        "ping_order": logs.table("delivery_pings").selectExpr("order_id AS key_value"),
        "order_user": orders_df.selectExpr("string(user_id) AS key_value"),
        "item_product": orders_df.selectExpr("explode(items.product_id) AS key_value"),
    }
    return quality.find_heavy_hitters(key_spaces, min_share)


def topic_peek(
    spark: SparkSession, data_dir: str, *, positions: Sequence[int] = (0, 80)
) -> DataFrame:
    """Return the raw records at the given zero-based positions in each topic."""
    logs = LogViews(spark, data_dir)
    catalog_df = logs.table("catalog_messages").selectExpr("*", "'products' AS topic")
    records_df = union_with_label(
        {"events": logs.table("topic_messages"), "catalog": catalog_df}, "source"
    )
    selected_df = quality.get_records_at_positions(
        records_df, ["source", "topic"], positions
    )
    return selected_df.select(
        "source", "topic", "record_no", "seq", "msg_key", "msg_value"
    )
