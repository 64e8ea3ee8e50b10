"""Queries for customers and support: order tracking, status history and orders by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import format_utc_timestamp
from orderpulse.operators.ordered import OrderedGroups, row_number
from orderpulse.operators.ranking import get_top_n_per_group, get_top_n
from orderpulse.serving.rows import deduplicate_orders
from orderpulse.serving.tables import ServingTables
from orderpulse.storage.scratch import materialize


def order_details(
    orders: DataFrame,
    order_items: DataFrame,
    order_history: DataFrame,
    current_positions: DataFrame,
) -> DataFrame:
    """Build tracking details for each order: delivery location, products, statuses (newest first) and courier position.

    ``orders`` must be deduplicated, and ``order_items`` and ``order_history`` must exclude rows from the duplicates.
    """
    line_sql = "struct(item_no, product_name, product_price, product_image, order_item_quantity)"
    product_sql = """struct(l.product_name AS name, l.product_price AS price, l.product_image AS image,
        l.order_item_quantity AS quantity)"""
    products = order_items.groupBy("order_id").agg(
        F.expr(
            f"transform(sort_array(collect_list({line_sql})), l -> {product_sql}) AS products"
        )
    )
    status_sql = "struct(ts, status_seq, struct(time_text, status) AS shown)"
    statuses = (
        order_history.withColumn("time_text", format_utc_timestamp("ts"))
        .groupBy("order_id")
        .agg(F.expr(f"sort_array(collect_list({status_sql}), false).shown AS statuses"))
    )
    couriers = current_positions.withColumn(
        "courier_time", format_utc_timestamp("ts")
    ).selectExpr(
        "order_id",
        "courier_time",
        "delivery_lat AS courier_lat",
        "delivery_lon AS courier_lon",
    )
    return (
        orders.select("order_id", "user_id", "delivery_lat", "delivery_lon")
        .join(couriers, "order_id", "left")
        .join(products, "order_id", "left")
        .join(statuses, "order_id", "left")
        .selectExpr(
            "order_id",
            "user_id",
            "delivery_lat",
            "delivery_lon",
            "coalesce(products, array()) AS products",
            "coalesce(statuses, array()) AS statuses",
            "courier_time",
            "courier_lat",
            "courier_lon",
        )
    )


def track_order(tables: ServingTables, order_id: str | None = None) -> DataFrame:
    """Return tracking details for ``order_id``, or for all orders if it is omitted.

    Uses the first record of each order. An unknown ``order_id`` returns no rows.
    """
    predicate = F.lit(True) if order_id is None else F.col("order_id") == order_id
    orders = deduplicate_orders(
        tables.orders.filter(predicate), "user_id", "delivery_lat", "delivery_lon"
    )
    items = tables.order_items.filter(predicate).join(orders, "seq", "left_semi")
    history = tables.order_history.filter(predicate).join(
        orders.selectExpr("seq AS order_seq"), "order_seq", "left_semi"
    )
    return order_details(
        orders, items, history, tables.current_positions.filter(predicate)
    )


def status_history(order_history: DataFrame) -> DataFrame:
    """Return all stored versions of each order, numbered newest first so that the current version is 1."""
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    sort_keys = {
        "age": "~unix_micros(ts)",
        "status_age": "~status_seq",
        "order_age": "~order_seq",
    }
    versions = order_history.selectExpr(
        "order_id",
        "status",
        "ts",
        *(f"{expr} AS {name}" for name, expr in sort_keys.items()),
    )
    versions = materialize(versions, "versions")
    numbered = OrderedGroups(versions, ["order_id"], list(sort_keys)).scan(
        versions, version_no=row_number()
    )
    return numbered.select(
        "order_id",
        "version_no",
        "status",
        format_utc_timestamp("ts").alias("time_text"),
    )


def user_orders(
    current_orders: DataFrame, limit: int = 50, user_id: int | None = None
) -> DataFrame:
    """Return the ``limit`` most recently updated orders per user, optionally filtered to ``user_id``."""
    predicate = (
        F.isnotnull("user_id") if user_id is None else F.col("user_id") == user_id
    )
    orders = current_orders.filter(predicate).select(
        "user_id", "order_id", "price", "ts"
    )
    latest = get_top_n_per_group(
        orders, ["user_id"], [F.desc("ts"), F.asc("order_id")], limit
    )
    return latest.select(
        "user_id",
        "rank_no",
        "order_id",
        "price",
        format_utc_timestamp("ts").alias("time_text"),
    )


def recent_users(orders: DataFrame, limit: int = 50) -> DataFrame:
    """Return the users who placed the ``limit`` most recent orders. A user can appear more than once."""
    latest = get_top_n(
        orders.select("user_id", "ts", "seq"), [F.desc("ts"), F.desc("seq")], limit
    )
    return latest.select("rank_no", "user_id", "ts")
