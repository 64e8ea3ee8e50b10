"""Streaming jobs that enrich, aggregate and monitor the event streams."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import BEING_COOKED, POLL_INTERVAL, STUCK_AFTER
from orderpulse.functions.numbers import total
from orderpulse.functions.times import MINUTE, SECOND, parse_iso_timestamp
from orderpulse.operators.columns import union_with_label
from orderpulse.operators.hopping import HoppingWindows
from orderpulse.parallel import run_concurrently
from orderpulse.plans.defaults import DEFAULT_NOW, resolve_output_dir
from orderpulse.schemas import ITEMS_TYPE
from orderpulse.sources.dataset import Dataset
from orderpulse.sources.events import typed_orders, typed_pings, parse_statuses
from orderpulse.sources.topics import FileTopic, from_messages
from orderpulse.streaming import enrichment, rollups
from orderpulse.streaming.alerts import StuckOrderAlerts, UndeliveredOrders
from orderpulse.streaming.applications import StreamProcessor
from orderpulse.streaming.deduplication import OrderDeduplicator
from orderpulse.streaming.job import wall_clock
from orderpulse.streaming.release import DueEventRelease
from orderpulse.streaming.stores import (
    OrderWindows,
    OverviewFeed,
    RunningTotal,
    build_overview_from_stores,
)


def run_stream_processor(
    spark: SparkSession,
    data_dir: str,
    *,
    input_names: Mapping[str, str] | None = None,
    items_topic: str = "enriched-order-items",
    orders_topic: str = "enriched-orders",
    every: timedelta | None = None,
    retention: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the three order state stores and both enrichments together, and return a row count and sum per output.

    ``input_names`` overrides the input table names. If ``every`` is set, the job keeps running at that interval
    after processing the backlog. If ``retention`` is set, the order-status join evicts state outside that period.
    """
    source = Dataset(spark, data_dir, input_names)
    root = resolve_output_dir(spark, output_dir)
    items, orders = (
        FileTopic(spark, f"{root}/topics/{name}")
        for name in (items_topic, orders_topic)
    )
    inputs = typed_orders(source.stream("order_events")), parse_statuses(
        source.stream("status_events")
    )
    app = StreamProcessor(
        root, *inputs, lambda: source.table("product_changes"), items, orders
    ).run(every, retention)
    windows = app.windows.store.read()
    outputs = {
        "order_count_store": (windows, "order_count"),
        "revenue_store": (windows, "revenue"),
        "total_orders_store": (app.total.current(), "total_orders"),
        "enriched_order_items": (
            from_messages(items.read(), enrichment.ENRICHED_ITEM_SCHEMA),
            "orderItem.quantity",
        ),
        "enriched_orders": (
            from_messages(orders.read(), enrichment.ENRICHED_ORDER_SCHEMA),
            "price",
        ),
    }
    summaries = {
        name: df.agg(
            F.expr("count(*) AS row_count"), total(f"double({measure})").alias("total")
        )
        for name, (df, measure) in outputs.items()
    }
    return union_with_label(summaries, "output_name")


def order_window_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    size: timedelta = MINUTE,
    advance: timedelta = SECOND,
    grace: timedelta = MINUTE,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain order count and revenue per hopping window. Late orders are excluded from closed windows."""
    job = OrderWindows(
        spark,
        resolve_output_dir(spark, output_dir),
        HoppingWindows(size, advance, grace),
    )
    return job.run(_orders(spark, data_dir)).store.read()


def running_order_total(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count and price total of all orders received."""
    job = RunningTotal(spark, resolve_output_dir(spark, output_dir))
    return job.run(Dataset(spark, data_dir).stream("order_events")).current()


def orders_overview_from_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the window stores and the running total, then build the overview from that state alone."""
    root = resolve_output_dir(spark, output_dir)
    windows = OrderWindows(spark, f"{root}/windows")
    running_total = RunningTotal(spark, f"{root}/total")
    run_concurrently(
        spark, lambda job: job.run(_orders(spark, data_dir)), (windows, running_total)
    )
    return build_overview_from_stores(windows, running_total, now)


def live_overview_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    tick: timedelta = 2 * SECOND,
    follow: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the current and previous minute's totals to a feed at every tick of the order stream.

    The job stops after processing the order backlog. If ``follow`` is set, it continues on wall-clock time, even
    when no orders arrive, and clients can read the feed table while it runs.
    """
    job = OverviewFeed(spark, resolve_output_dir(spark, output_dir), tick)
    job.run(_orders(spark, data_dir))
    if follow:
        job.follow(_orders(spark, data_dir), wall_clock(tick))
    return job.readings.read()


def enrich_order_items(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish order items enriched with product data as of order arrival, and return the decoded messages."""
    source = Dataset(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    topic = FileTopic(spark, f"{root}/enriched-order-items")
    job = enrichment.ItemEnricher(
        spark, root, lambda: source.table("product_changes"), topic
    )
    job.run(source.stream("order_events"))
    return from_messages(topic.read(), enrichment.ENRICHED_ITEM_SCHEMA).selectExpr(
        "headers.seq",
        "int(headers.item_no) AS item_no",
        "orderId AS order_id",
        "createdAt AS created_at",
        "orderItem.productId AS product_id",
        "orderItem.quantity",
        "orderItem.price AS item_price",
        *(f"product.{name}" for name in ("name", "description", "category", "image")),
        "product.price AS product_price",
    )


def enrich_orders_with_status(
    spark: SparkSession,
    data_dir: str,
    *,
    settled_before: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish orders joined to their status events within a two-hour window, and return the decoded messages.

    ``settled_before`` acts as a watermark: no more matches are expected before it, so their join state is evicted.
    """
    root = resolve_output_dir(spark, output_dir)
    job = enrichment.OrderEnricher(
        spark, root, FileTopic(spark, f"{root}/enriched-orders")
    )
    job.run(_orders(spark, data_dir), _read_status_stream(spark, data_dir))
    if settled_before is not None:
        job.forget_before(settled_before)
    return (
        from_messages(job.output.read(), enrichment.ENRICHED_ORDER_SCHEMA)
        .withColumn("ts", parse_iso_timestamp("createdAt"))
        .selectExpr(
            "headers.order_seq",
            "headers.status_seq",
            "id AS order_id",
            "userId AS user_id",
            "price",
            f"cast(items AS {ITEMS_TYPE}) AS items",
            "status",
            "ts",
        )
    )


def publish_placed_statuses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the initial status of each incoming order and return the decoded messages."""
    root = resolve_output_dir(spark, output_dir)
    job = enrichment.PlacedStatusPublisher(
        spark, root, FileTopic(spark, f"{root}/statuses")
    )
    job.run(Dataset(spark, data_dir).stream("order_events"))
    statuses = from_messages(job.output.read(), enrichment.ORDER_STATUS_SCHEMA)
    return statuses.selectExpr(
        "headers.seq", "id AS order_id", "updatedAt AS updated_at", "status"
    )


def release_due_events(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    follow: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit the statuses and pings that are due at each poll. ``released_at`` is null for pending events.

    The job polls once, at ``now``. If ``follow`` is set, it then continues polling on wall-clock time.
    """
    source = Dataset(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    inputs = {"statuses": "status_events", "pings": "delivery_pings"}
    jobs = {
        name: DueEventRelease(spark, f"{root}/{name}", first_poll=now)
        for name in inputs
    }
    for poll_time in chain([now], wall_clock(POLL_INTERVAL) if follow else []):
        run_concurrently(
            spark,
            lambda name: jobs[name].run(source.stream(inputs[name])).poll(poll_time),
            inputs,
        )
    events = {}
    for name, job in jobs.items():
        released = job.output.read().selectExpr(
            "*", "timestamp_micros(headers.due_at) AS released_at"
        )
        events[name] = released.unionByName(
            job.waiting(), allowMissingColumns=True
        ).selectExpr(
            "headers.seq",
            "msg_key AS order_id",
            "timestamp_micros(headers.ts) AS ts",
            "released_at",
        )
    return union_with_label(events, "source")


def stream_order_rollups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain order totals per minute and per hour, updating earlier buckets when orders arrive late."""
    return (
        rollups.OrderRollups(spark, resolve_output_dir(spark, output_dir))
        .run(_orders(spark, data_dir))
        .buckets.read()
    )


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order stream, keeping the first-sent version of each order."""
    job = OrderDeduplicator(spark, resolve_output_dir(spark, output_dir))
    return job.run(_orders(spark, data_dir)).passed.read()


def stream_popular_categories(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the five most ordered categories for each minute."""
    source = Dataset(spark, data_dir)
    job = rollups.CategoryLeaderboard(
        spark,
        resolve_output_dir(spark, output_dir),
        lambda: source.table("product_changes"),
    )
    return job.run(_orders(spark, data_dir)).leaders.read()


def stream_area_traffic(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of pings and in-transit deliveries per area in five-minute windows."""
    source = Dataset(spark, data_dir)
    job = rollups.AreaTraffic(
        spark, resolve_output_dir(spark, output_dir), source.table("delivery_areas")
    )
    return job.run(typed_pings(source.stream("delivery_pings"))).windows.read()


def product_reach_approx(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact volumes and approximate distinct order and user counts per product."""
    job = rollups.ProductReach(spark, resolve_output_dir(spark, output_dir))
    return job.run(Dataset(spark, data_dir).stream("order_events")).products.read()


def stream_stuck_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    status: str = BEING_COOKED,
    threshold: timedelta = STUCK_AFTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain alerts for orders in ``status`` longer than ``threshold``, and return those raised as of ``now``."""
    job = StuckOrderAlerts(
        spark, resolve_output_dir(spark, output_dir), status, threshold
    )
    return job.run(_read_status_stream(spark, data_dir)).raised(now)


def stream_undelivered_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Report orders whose delivery confirmation has timed out as of ``now``. Each order is reported once."""
    job = UndeliveredOrders(spark, resolve_output_dir(spark, output_dir))
    job.run(_orders(spark, data_dir), _read_status_stream(spark, data_dir)).settle(now)
    return job.reports.read()


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_orders(Dataset(spark, data_dir).stream("order_events"))


def _read_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_statuses(Dataset(spark, data_dir).stream("status_events"))
