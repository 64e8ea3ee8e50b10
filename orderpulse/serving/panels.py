"""Operations dashboard panels, computed from the serving tables relative to a reference time ``now``."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.domain import (
    BEING_COOKED,
    DELIVERED,
    IN_TRANSIT,
    KITCHEN_STATUSES,
    OUT_FOR_DELIVERY,
    STUCK_AFTER,
)
from orderpulse.functions.numbers import ratio_or_zero, total
from orderpulse.functions.times import HOUR, MINUTE, timestamp_literal, seconds_between
from orderpulse.operators.percentiles import summarize_distribution
from orderpulse.operators.ranking import get_top_n
from orderpulse.operators.spatial import filter_in_polygon

WAIT_PERCENTILES = (50, 75, 90, 99)


def recent_orders(
    orders: DataFrame, now: datetime, period: timedelta = 2 * MINUTE
) -> DataFrame:
    """Return orders from the last ``period``. An empty result indicates that ingestion has stalled."""
    return orders.filter(_is_after(now - period)).drop("ts_minute", "ts_hour")


def orders_overview(
    orders: DataFrame, now: datetime, period: timedelta = MINUTE
) -> DataFrame:
    """Compute total orders, plus order count and revenue for the current and previous ``period``, in one pass."""
    windows = {
        "current": _is_after(now - period),
        "previous": _is_after(now - 2 * period) & ~_is_after(now - period),
    }
    aggregations = [F.expr("count(*) AS total_orders")]
    for window in windows:
        aggregations.append(F.expr(f"count_if(is_{window}) AS {window}_orders"))
        aggregations.append(
            total(f"IF(is_{window}, price, NULL)").alias(f"{window}_revenue")
        )
    return orders.withColumns(
        {f"is_{window}": condition for window, condition in windows.items()}
    ).agg(*aggregations)


def period_summary(
    orders: DataFrame, now: datetime, period: timedelta = MINUTE
) -> DataFrame:
    """Compare order count, revenue and average order value between the current and previous ``period``."""
    totals = orders_overview(orders.filter(_is_after(now - 2 * period)), now, period)
    return compare_periods(totals.drop("total_orders"))


def compare_periods(totals: DataFrame) -> DataFrame:
    """Add average order values and period-over-period deltas to current and previous order counts and revenue."""
    averages = {
        f"{window}_avg_value": ratio_or_zero(f"{window}_revenue", f"{window}_orders")
        for window in ("current", "previous")
    }
    columns = [
        name
        for name in totals.columns
        if not name.startswith(("current_", "previous_"))
    ]
    for metric in ("orders", "revenue", "avg_value"):
        current = f"current_{metric}"
        previous = f"previous_{metric}"
        columns += [current, previous, f"{current} - {previous} AS {metric}_delta"]
    return totals.withColumns(averages).selectExpr(*columns)


def orders_per_minute(
    orders: DataFrame, now: datetime, period: timedelta = HOUR
) -> DataFrame:
    """Compute order count, revenue and average order value per minute over the last ``period``, newest first."""
    return (
        orders.filter(_is_after(now - period))
        .groupBy(F.expr("ts_minute AS minute_start"))
        .agg(F.expr("count(*) AS order_count"), total("price").alias("revenue"))
        .selectExpr("*", "revenue / order_count AS avg_order_value")
        .orderBy(F.desc("minute_start"))
        .limit(period // MINUTE)
    )


def popular_items(
    order_items: DataFrame, now: datetime, period: timedelta = MINUTE, limit: int = 5
) -> DataFrame:
    """Return the top products by order line count over the last ``period``, grouped by name and image."""
    return _rank_by_order_count(
        order_items.filter(_is_after(now - period)), ["name", "image"], limit
    )


def popular_categories(
    order_items: DataFrame, now: datetime, period: timedelta = MINUTE, limit: int = 5
) -> DataFrame:
    """Return the top categories by order line count over the last ``period``."""
    return _rank_by_order_count(
        order_items.filter(_is_after(now - period)), ["category"], limit
    )


def aggregate_order_lines(
    order_items: DataFrame, product_fields: Sequence[str], *buckets: Column
) -> DataFrame:
    """Compute line count, distinct order count and total quantity, grouped by ``buckets`` and ``product_fields``."""
    return order_items.groupBy(
        *buckets, *(F.expr(f"product_{name} AS {name}") for name in product_fields)
    ).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        total("order_item_quantity").alias("quantity"),
    )


def popularity_sort_order(product_fields: Sequence[str]) -> list[Column]:
    """Return sort columns: line count descending, then product fields to keep ties stable across refreshes."""
    return [F.desc("line_count"), *map(F.asc_nulls_last, product_fields)]


def status_latency(current_orders: DataFrame, now: datetime) -> DataFrame:
    """Summarize time in the current status for orders still in the kitchen, using exact percentiles."""
    stats = summarize_distribution(
        _compute_wait_times(current_orders, now),
        ["status"],
        "seconds",
        WAIT_PERCENTILES,
    )
    rank = F.nullif(
        F.array_position(F.lit(list(KITCHEN_STATUSES)), F.col("status")), F.lit(0)
    )
    return (
        stats.withColumn("lifecycle_rank", rank.cast("int"))
        .selectExpr(
            "status",
            "lifecycle_rank",
            "row_count AS order_count",
            *(
                f"{name}_seconds"
                for name in ("min", "p50", "avg", "p75", "p90", "p99", "max")
            ),
        )
        .orderBy(F.asc_nulls_last("lifecycle_rank"), "status")
    )


def status_latency_approx(
    current_orders: DataFrame, now: datetime, accuracy: int = 2000
) -> DataFrame:
    """Approximate :func:`status_latency` in one pass, using sketches with a rank error of at most n / ``accuracy``."""
    quantiles = [percentile / 100 for percentile in WAIT_PERCENTILES]
    return (
        _compute_wait_times(current_orders, now)
        .groupBy("status")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("min(seconds) AS min_seconds"),
            F.expr("max(seconds) AS max_seconds"),
            F.percentile_approx("seconds", quantiles, accuracy).alias("percentiles"),
        )
        .selectExpr(
            "status",
            "order_count",
            "min_seconds",
            *(
                f"percentiles[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(WAIT_PERCENTILES)
            ),
            "max_seconds",
        )
    )


def stuck_orders(
    current_orders: DataFrame,
    now: datetime,
    status: str = BEING_COOKED,
    threshold: timedelta = STUCK_AFTER,
) -> DataFrame:
    """Return orders that have been in ``status`` for longer than ``threshold``, oldest first."""
    return (
        current_orders.filter(
            (F.col("status") == status)
            & (F.col("ts") < timestamp_literal(now - threshold))
        )
        .select(
            "order_id",
            "price",
            "ts",
            seconds_between("ts", now).alias("seconds_in_status"),
        )
        .orderBy("ts", "order_id")
    )


def delayed_in_area(current_positions: DataFrame, area: str) -> DataFrame:
    """Return in-transit deliveries inside the WKT polygon ``area``, oldest position first."""
    in_transit = current_positions.filter(F.col("status") == IN_TRANSIT)
    return (
        filter_in_polygon(in_transit, area, "delivery_lat", "delivery_lon")
        .select("order_id", "ts", "delivery_lat", "delivery_lon")
        .orderBy("ts", "order_id")
    )


def _is_after(cutoff: datetime) -> Column:
    return F.col("ts") > timestamp_literal(cutoff)


def _rank_by_order_count(
    order_items: DataFrame, product_fields: Sequence[str], limit: int
) -> DataFrame:
    ranked = get_top_n(
        aggregate_order_lines(order_items, product_fields),
        popularity_sort_order(product_fields),
        limit,
    )
    return ranked.selectExpr(
        "rank_no",
        *product_fields,
        "order_count",
        "quantity",
        "quantity / order_count AS quantity_per_order",
    )


def _compute_wait_times(current_orders: DataFrame, now: datetime) -> DataFrame:
    in_kitchen = current_orders.filter(
        ~F.col("status").isin(OUT_FOR_DELIVERY, DELIVERED)
    )
    return in_kitchen.select("status", seconds_between("ts", now).alias("seconds"))
