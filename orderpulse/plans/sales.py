"""Reports on orders, products and customers over the full history."""

from pyspark.sql import DataFrame, SparkSession

from orderpulse.analytics import catalog, sales
from orderpulse.operators.hopping import HoppingWindows
from orderpulse.plans.defaults import resolve_output_dir
from orderpulse.serving.rows import deduplicate_orders, explode_order_items
from orderpulse.serving.tables import LogViews
from orderpulse.storage.snapshots import publish_snapshot
from orderpulse.streaming.stores import ORDER_SUMS


def unnest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one row per item. An order without items yields one row with ``item_no`` 0."""
    items = explode_order_items(LogViews(spark, data_dir).order_events, keep_empty=True)
    return items.select(
        "seq",
        "item_no",
        "order_id",
        "user_id",
        "ts",
        "product_id",
        "quantity",
        "item_price",
    )


def hopping_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill order count and revenue for every 60-second hopping window, including late-arriving orders."""
    return HoppingWindows().totals(LogViews(spark, data_dir).orders, ORDER_SUMS)


def period_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dashboard's minute-over-minute comparison for the full history."""
    return sales.compute_period_summaries(LogViews(spark, data_dir).orders).drop(
        "revenue_delta", "avg_value_delta"
    )


def popular_items_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by order line count for each hour."""
    return sales.rank_hourly_popular_items(LogViews(spark, data_dir).order_items)


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version with its validity interval (SCD Type 2)."""
    return catalog.build_version_history(
        LogViews(spark, data_dir).table("product_changes")
    )


def enrich_items_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order item to the product version valid as of the order's creation time."""
    logs = LogViews(spark, data_dir)
    return catalog.get_items_as_of_order(logs.orders, logs.table("product_changes"))


def product_sales_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time sales for each product in the current catalog, including products with no sales."""
    logs = LogViews(spark, data_dir)
    return catalog.aggregate_product_sales(
        logs.table("order_events"), logs.table("product_changes")
    )


def category_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue and revenue share by category as of order time, using deduplicated orders."""
    logs = LogViews(spark, data_dir)
    return catalog.aggregate_hourly_category_revenue(
        logs.distinct_orders("items"), logs.table("product_changes")
    )


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's order count, spend and favourite product, using deduplicated orders."""
    logs = LogViews(spark, data_dir)
    return sales.compute_user_summaries(
        logs.distinct_orders("user_id", "price", "items"), logs.table("shop_users")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 2
) -> DataFrame:
    """Find frequently co-purchased product pairs with their confidence and lift, using deduplicated orders."""
    return sales.find_frequent_product_pairs(
        deduplicate_orders(LogViews(spark, data_dir).table("order_events"), "items"),
        min_baskets,
    )


def distinct_users_rollup_approx(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write hourly user sketches and roll them up into approximate distinct counts per hour, per day and overall."""
    hourly_sketches = sales.build_hourly_user_sketches(LogViews(spark, data_dir).orders)
    snapshot = publish_snapshot(
        spark, resolve_output_dir(spark, output_dir), {"hourly_users": hourly_sketches}
    )
    return sales.roll_up_distinct_users(snapshot["hourly_users"])
