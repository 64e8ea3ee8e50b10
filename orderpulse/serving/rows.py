"""Transformations from typed events to serving table rows, shared by the streaming jobs and the batch views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.domain import JOIN_GRACE_PERIOD, JOIN_WINDOW
from orderpulse.functions.geo import point
from orderpulse.functions.items import total_quantity
from orderpulse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    is_within_interval,
)
from orderpulse.operators.asof import as_of_join
from orderpulse.operators.intervals import interval_semi_join
from orderpulse.operators.latest import get_first_by_key, get_latest_by_key
from orderpulse.operators.skew import HotKeys, salted_join
from orderpulse.parallel import run_concurrently

# Version ordering for the two upsert tables: an order's current row has the highest values in these columns.
ORDER_VERSION_COLUMNS = ("ts", "status_seq", "order_seq")
POSITION_VERSION_COLUMNS = ("ts", "seq")

HAS_POSITION = "delivery_lat IS NOT NULL AND delivery_lon IS NOT NULL"
ENRICHED_ORDER_COLUMNS = (
    "order_seq",
    "status_seq",
    "order_id",
    "user_id",
    "price",
    "items",
    "status",
    "ts",
)
STATUS_COLUMNS = ("order_id", "status", "ts")


def build_order_rows(orders: DataFrame) -> DataFrame:
    """Build the orders table from orders with a valid timestamp, adding item totals and time buckets."""
    return orders.filter("ts IS NOT NULL").select(
        "seq",
        "order_id",
        "user_id",
        "price",
        "items",
        "delivery_lat",
        "delivery_lon",
        F.expr("array_size(items) AS products_ordered"),
        total_quantity().alias("total_quantity"),
        "ts",
        floor_time("ts", MINUTE).alias("ts_minute"),
        floor_time("ts", HOUR).alias("ts_hour"),
    )


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Keep the first record of each order by ``seq``, returning ``order_id``, ``seq`` and ``columns``."""
    return get_first_by_key(
        orders.select("order_id", "seq", *columns), ["order_id"], ["seq"]
    )


def explode_order_items(orders: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode ``items`` into rows with ``item_no`` (1-based), ``product_id``, ``quantity`` and ``item_price``.

    If ``keep_empty`` is set, an order without items produces one row with ``item_no`` 0.
    """
    order_columns = [name for name in orders.columns if name != "items"]
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return orders.selectExpr(
        *order_columns, f"{explode_fn}(items) AS (_place, _entry)"
    ).selectExpr(
        *order_columns,
        "coalesce(_place + 1, 0) AS item_no",
        "_entry.product_id",
        "_entry.quantity",
        "_entry.price AS item_price",
    )


def product_struct_sql(*fields: str) -> str:
    """Return SQL for a ``product`` struct of ``fields`` from the CDC after-image. The struct is null for deletes."""
    return f"nvl2(row_after, struct({', '.join(f'row_after.{name}' for name in fields)}), NULL) AS product"


def join_product_changes_as_of_arrival(
    items: DataFrame, product_changes: DataFrame, *fields: str
) -> DataFrame:
    """Add ``change``, the latest product change as of the order's arrival time, or null if there is none.

    ``change.product`` contains the requested ``fields``.
    """
    versions = product_changes.selectExpr(
        "product_id",
        "arrived_at AS valid_from",
        "seq AS priority",
        f"struct({product_struct_sql(*fields)}) AS change",
    )
    return as_of_join(
        items, versions, "product_id", "arrived_at", "change", ["seq", "item_no"]
    )


def build_order_lines(
    orders: DataFrame, product_changes: DataFrame, *fields: str
) -> DataFrame:
    """Explode order items and add a ``product`` struct of ``fields``, dropping unknown and deleted products.

    The as-of join on arrival time matches what a live lookup would have returned and is deterministic on replay.
    """
    items = join_product_changes_as_of_arrival(
        explode_order_items(orders), product_changes, *fields
    )
    return (
        items.withColumn("product", F.expr("change.product"))
        .filter("product IS NOT NULL")
        .drop("change")
    )


def build_item_rows(orders: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Build the order items table, with one row per enriched order line."""
    fields = ("name", "category", "image", "price")
    return build_order_lines(orders, product_changes, *fields).selectExpr(
        "seq",
        "item_no",
        "order_id",
        "ts",
        "product_id",
        *(f"product.{name} AS product_{name}" for name in fields),
        "quantity AS order_item_quantity",
    )


def is_within_grace_period() -> Column:
    """Return whether an order or status event arrived within the grace period, or null if its timestamp is invalid."""
    return F.expr(
        f"unix_micros(arrived_at) - unix_micros(ts) <= {to_micros(JOIN_GRACE_PERIOD)}"
    )


def prepare_orders_for_join(orders: DataFrame) -> DataFrame:
    """Select and rename the order columns used in the order-status join."""
    return orders.selectExpr(
        "seq AS order_seq", "order_id", "user_id", "price", "items", "ts AS order_ts"
    )


def prepare_statuses_for_join(statuses: DataFrame) -> DataFrame:
    """Select and rename the status columns used in the order-status join."""
    return statuses.selectExpr("seq AS status_seq", "order_id", "status", "ts")


def find_hot_order_ids(orders: DataFrame, statuses: DataFrame) -> list[HotKeys]:
    """Find hot keys (order IDs with too many rows for one task) on the order side and the status side of a join."""
    join_inputs = {"order_seq": orders, "status_seq": statuses}

    def find_hot_keys(seq_column: str) -> HotKeys:
        return HotKeys.find(
            join_inputs[seq_column].withColumnRenamed("seq", seq_column),
            ["order_id"],
            [seq_column],
        )

    return run_concurrently(orders.sparkSession, find_hot_keys, join_inputs)


def join_order_statuses(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build the enriched order history by joining each order record to its statuses within the join window."""
    orders, statuses, hot_orders, hot_statuses = _prepare_join_inputs(orders, statuses)
    in_window = is_within_interval("order_ts", "ts", JOIN_WINDOW)
    return salted_join(
        statuses, orders, hot_statuses, "inner", in_window, hot_orders
    ).select(*ENRICHED_ORDER_COLUMNS)


def current_pairs(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the latest :func:`join_order_statuses` row for each order without computing the full join.

    An order with n records and m statuses produces n x m joined rows. Selecting the latest status with a matching
    order record, then the latest order record matching that status, takes O(n + m) time.
    """
    orders, statuses, hot_orders, hot_statuses = _prepare_join_inputs(orders, statuses)
    latest_statuses = _get_latest_matched_status(orders, statuses, hot_statuses)
    joined = salted_join(
        orders,
        latest_statuses,
        hot_orders,
        "inner",
        is_within_interval("order_ts", "ts", JOIN_WINDOW),
    )
    return get_latest_by_key(
        joined.select(*ENRICHED_ORDER_COLUMNS), latest_statuses.columns, ["order_seq"]
    )


def current_statuses(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the ``order_id``, ``status`` and ``ts`` columns of :func:`current_pairs`.

    Requires only one pass over the order IDs and timestamps.
    """
    orders = prepare_orders_for_join(orders.filter(is_within_grace_period()))
    statuses = prepare_statuses_for_join(statuses.filter(is_within_grace_period()))
    hot_statuses = HotKeys.find(statuses, ["order_id"], ["status_seq"])
    return _get_latest_matched_status(orders, statuses, hot_statuses).select(
        *STATUS_COLUMNS
    )


def build_position_rows(pings: DataFrame) -> DataFrame:
    """Build the delivery position history from pings with a valid timestamp and coordinates."""
    return pings.filter(f"ts IS NOT NULL AND {HAS_POSITION}").select(
        "order_id",
        "seq",
        "ts",
        "delivery_lat",
        "delivery_lon",
        point("delivery_lat", "delivery_lon").alias("location"),
        "status",
    )


def _get_latest_matched_status(
    orders: DataFrame, statuses: DataFrame, hot_statuses: HotKeys
) -> DataFrame:
    matched = interval_semi_join(
        statuses,
        orders.selectExpr("order_id", "order_ts AS ts"),
        hot_statuses,
        JOIN_WINDOW,
    )
    return get_latest_by_key(matched, ["order_id"], ["ts", "status_seq"])


def _prepare_join_inputs(
    orders: DataFrame, statuses: DataFrame
) -> tuple[DataFrame, DataFrame, HotKeys, HotKeys]:
    orders = orders.filter(is_within_grace_period())
    statuses = statuses.filter(is_within_grace_period())
    return (
        prepare_orders_for_join(orders),
        prepare_statuses_for_join(statuses),
        *find_hot_order_ids(orders, statuses),
    )
