"""Orders and revenue over time, per product and per customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numbers import total
from orderpulse.functions.sketches import build_hll_sketch
from orderpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    timestamp_literal,
    shift_time,
)
from orderpulse.operators.cooccurrence import count_item_pairs
from orderpulse.operators.ranking import get_top_n_per_group
from orderpulse.serving.panels import (
    popularity_sort_order,
    compare_periods,
    aggregate_order_lines,
)
from orderpulse.serving.rows import explode_order_items


def compute_period_summaries(orders: DataFrame) -> DataFrame:
    """Compute the dashboard's minute-over-minute comparison at each minute boundary with orders in either period."""
    per_minute = orders.groupBy(ceil_time("ts", MINUTE).alias("minute_end")).agg(
        F.expr("count(*) AS orders"), total("price").alias("revenue")
    )
    # Each bucket is the current period at its end time and the previous period one minute later.
    periods = per_minute.withColumn(
        "as_of", F.explode(F.array("minute_end", shift_time("minute_end", MINUTE)))
    )
    totals = periods.groupBy("as_of").agg(
        *(
            total(f"IF(as_of {comparison} minute_end, {measure}, NULL)").alias(
                f"{period}_{measure}"
            )
            for period, comparison in (("current", "="), ("previous", ">"))
            for measure in ("orders", "revenue")
        )
    )
    return compare_periods(totals)


def rank_hourly_popular_items(order_items: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` products per hour by number of order lines."""
    product_cols = ["name", "image"]
    totals = aggregate_order_lines(
        order_items, product_cols, floor_time("ts", HOUR).alias("hour_start")
    )
    return get_top_n_per_group(
        totals, ["hour_start"], popularity_sort_order(product_cols), count
    ).select(
        "hour_start", "rank_no", *product_cols, "line_count", "order_count", "quantity"
    )


def compute_user_summaries(orders: DataFrame, shop_users: DataFrame) -> DataFrame:
    """Compute order count, revenue and top product by quantity for each user with at least one order."""
    order_items = explode_order_items(
        orders.filter("user_id IS NOT NULL"), keep_empty=True
    )
    # Count order-level measures on the first item only, so a single pass over the items computes all aggregates.
    per_product = order_items.groupBy("user_id", "product_id").agg(
        F.expr("count_if(item_no <= 1) AS order_count"),
        F.expr("sum(IF(item_no <= 1, price, NULL)) AS revenue"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        total("quantity").alias("quantity"),
    )
    per_user = per_product.groupBy("user_id").agg(
        F.expr("sum(order_count) AS order_count"),
        total("revenue").alias("revenue"),
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
        F.expr(
            "min(nvl2(product_id, struct(-quantity, product_id), NULL)) AS favourite"
        ),
    )
    return per_user.join(
        shop_users.selectExpr("user_id", "true AS listed"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "listed IS NOT NULL AS has_account",
        "order_count",
        "revenue",
        "revenue / order_count AS avg_order_value",
        "first_ts",
        "last_ts",
        "favourite.product_id AS favourite_product_id",
    )


def find_frequent_product_pairs(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with lift and per-direction confidence."""
    pairs = count_item_pairs(
        orders.selectExpr("items.product_id AS products"), "products"
    )
    return pairs.filter(F.col("together") >= min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS basket_count",
        "together / count_a AS confidence_a_to_b",
        "together / count_b AS confidence_b_to_a",
        "double(together) * basket_total / (double(count_a) * count_b) AS lift",
    )


def build_hourly_user_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of user IDs for each hour."""
    return orders.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        F.expr("count(*) AS order_count"), build_hll_sketch("user_id").alias("users")
    )


def estimate_distinct_users_between(
    sketches: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the order count and estimated distinct users for hours starting in ``[since, until)``."""
    hour = F.col("hour_start")
    return sketches.filter(
        (hour >= timestamp_literal(since)) & (hour < timestamp_literal(until))
    ).agg(*_build_sketch_aggregates())


def roll_up_distinct_users(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and estimated distinct users by hour, by day and overall."""
    buckets = sketches.withColumns(
        {
            "hour": F.col("hour_start"),
            "day": floor_time("hour_start", DAY),
            "all": F.expr("timestamp(NULL)"),
        }
    )
    return (
        buckets.unpivot(
            ["order_count", "users"],
            ["hour", "day", "all"],
            "granularity",
            "bucket_start",
        )
        .groupBy("granularity", "bucket_start")
        .agg(*_build_sketch_aggregates())
    )


def _build_sketch_aggregates() -> list[Column]:
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return [
        total("order_count").alias("order_count"),
        approx_users.alias("approx_users"),
    ]
