"""Product catalog history and point-in-time analysis of order line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numbers import total
from orderpulse.functions.times import HOUR, floor_time, from_millis
from orderpulse.operators.asof import as_of_join
from orderpulse.operators.latest import get_latest_by_key
from orderpulse.operators.ordered import OrderedGroups, lead
from orderpulse.operators.skew import lookup_join
from orderpulse.serving.rows import (
    explode_order_items,
    product_struct_sql,
    join_product_changes_as_of_arrival,
)


def get_current_catalog(product_changes: DataFrame) -> DataFrame:
    """Return the latest version of each product in the change log, excluding deleted products."""
    latest = get_latest_by_key(
        product_changes.select("product_id", "seq", "row_after"),
        ["product_id"],
        ["seq"],
    )
    return latest.filter("row_after IS NOT NULL").select("product_id", "row_after.*")


def build_version_history(product_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history. Each version is valid until the next change; deletes leave gaps."""
    timestamped = product_changes.filter("ts_ms IS NOT NULL").select(
        "product_id", "ts_ms", "seq", "row_after"
    )
    changes = get_latest_by_key(timestamped, ["product_id", "ts_ms"], ["seq"])
    periods = OrderedGroups(timestamped, ["product_id"], ["ts_ms"], ["seq"]).scan(
        changes, next_ms=lead("ts_ms")
    )
    return periods.filter("row_after IS NOT NULL").select(
        "product_id",
        from_millis("ts_ms").alias("valid_from"),
        from_millis("next_ms").alias("valid_to"),
        *(f"row_after.{name}" for name in ("name", "category", "price", "image")),
    )


def join_entries_to_versions(
    orders: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Return all line items with ``version_from`` and ``product`` as of the order's ``ts``.

    ``product`` is null if the product ID was unknown or deleted at that time.
    """
    versions = product_changes.withColumn(
        "valid_from", from_millis("ts_ms")
    ).selectExpr(
        "product_id",
        "valid_from",
        "struct(ts_ms, seq) AS priority",
        f"struct(valid_from AS version_from, {product_struct_sql('name', 'category', 'price')}) AS version",
    )
    line_items = explode_order_items(orders)
    return as_of_join(
        line_items, versions, "product_id", "ts", "version", ["seq", "item_no"]
    ).select(*line_items.columns, "version.*")


def get_items_as_of_order(orders: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Return line items with the product version valid at order time, regardless of when either arrived."""
    line_items = join_entries_to_versions(
        orders.select("seq", "order_id", "ts", "items"), product_changes
    )
    return line_items.filter("product IS NOT NULL").selectExpr(
        "seq",
        "item_no",
        "order_id",
        "ts",
        "product_id",
        "quantity",
        "version_from",
        "product.name",
        "product.category",
        "product.price AS product_price",
    )


def find_price_deviations(
    orders: DataFrame, product_changes: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return line items whose price differs from the catalog price at order time by more than ``tolerance``."""
    return (
        join_entries_to_versions(orders, product_changes)
        .filter(F.expr("abs(item_price - product.price)") > tolerance)
        .selectExpr(
            "order_id",
            "item_no",
            "ts",
            "product_id",
            "quantity",
            "item_price AS charged_price",
            "product.price AS catalog_price",
            "quantity * (item_price - product.price) AS overcharge",
        )
    )


def aggregate_hourly_category_revenue(
    orders: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Aggregate revenue by hour and product category as of order time. Unknown products have a null category."""
    line_items = join_entries_to_versions(
        orders.withColumn("items", F.array_compact("items")), product_changes
    )
    totals = line_items.groupBy(
        floor_time("ts", HOUR).alias("hour_start"), "product.category"
    ).agg(
        F.expr("count(DISTINCT order_id) AS order_count"),
        total("quantity").alias("quantity"),
        total("quantity * item_price").alias("revenue"),
    )
    # Each window partition has one row per category, so its size is bounded by the catalog's category count.
    return totals.selectExpr(
        "*",
        "try_divide(revenue, sum(revenue) OVER (PARTITION BY hour_start)) AS revenue_share",
    )


def aggregate_product_sales(orders: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Aggregate all-time sales for each product in the current catalog, with zeros for unsold products."""
    sales = (
        explode_order_items(orders.select("order_id", "items"))
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("sum(quantity) AS quantity"),
            F.expr("sum(quantity * item_price) AS revenue"),
        )
    )
    products = get_current_catalog(product_changes).select(
        "product_id", "name", "category"
    )
    return products.join(sales, "product_id", "left").fillna(0)


def find_dropped_entries(orders: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Return line items dropped by arrival-time enrichment, with the reason for each."""
    line_items = explode_order_items(
        orders.select("seq", "order_id", "items", "arrived_at")
    )
    dropped = join_product_changes_as_of_arrival(line_items, product_changes).filter(
        "change.product IS NULL"
    )
    known_products = product_changes.selectExpr(
        "product_id", "true AS ever_known"
    ).distinct()
    reason_sql = """CASE WHEN product_id IS NULL THEN 'no_product_id'
                     WHEN ever_known IS NULL THEN 'unknown_product'
                     WHEN change IS NULL THEN 'not_yet_known'
                     ELSE 'deleted' END"""
    return lookup_join(
        dropped, known_products, ["product_id"], ["seq", "item_no"], "left"
    ).selectExpr(
        "seq",
        "item_no",
        "order_id",
        "product_id",
        "quantity",
        f"{reason_sql} AS reason",
    )
