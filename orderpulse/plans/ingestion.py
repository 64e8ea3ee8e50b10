"""Streaming jobs that decode topics, apply database CDC events and populate the serving tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import RETENTION
from orderpulse.functions.times import to_utc_date
from orderpulse.operators.columns import union_with_label
from orderpulse.plans.defaults import DELAY_AREA, DEFAULT_NOW, resolve_output_dir
from orderpulse.serving import dashboard
from orderpulse.serving.store import ServingStore, normalize_item_columns
from orderpulse.serving.tables import LogViews, get_tables_by_name
from orderpulse.sources.dataset import Dataset
from orderpulse.sources.events import typed_orders, typed_pings, parse_statuses
from orderpulse.sources.messages import EventTopics, decode_events
from orderpulse.sources.topics import FileTopic
from orderpulse.storage.scratch import materialize
from orderpulse.storage.snapshots import publish_snapshot
from orderpulse.streaming.applications import ServingStack
from orderpulse.streaming.changelog import CatalogDecoder, ProductReplica, UserReplica
from orderpulse.streaming.decoding import EventDecoder, PingDecoder
from orderpulse.streaming.enrichment import ItemEnricher
from orderpulse.streaming.ingestion import (
    ItemIngest,
    OrderIngest,
    OrderStateUpsert,
    PositionUpsert,
)


def raw_to_serving_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    every: timedelta | None = None,
    retention: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw messages to the four serving tables and return each table's size and time range.

    If ``every`` is set, the job keeps running at that interval after processing the backlog. In that mode it also
    enforces ``retention``, if provided.
    """
    store = (
        _build_serving_stack(spark, data_dir, resolve_output_dir(spark, output_dir))
        .run(every, retention)
        .store
    )
    count_exprs = ("count(*) AS row_count", "count(DISTINCT order_id) AS order_count")
    summaries = {
        name: df.selectExpr(*count_exprs, "min(ts) AS first_ts", "max(ts) AS last_ts")
        for name, df in get_tables_by_name(store.snapshot()).items()
    }
    return union_with_label(summaries, "table_name")


def raw_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    area: str = DELAY_AREA,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the raw message backlog, then refresh the dashboard from the stored serving tables."""
    root = resolve_output_dir(spark, output_dir)
    tables = _build_serving_stack(spark, data_dir, root).run().store.snapshot()
    return dashboard.get_headline_metrics(
        dashboard.refresh(tables, now, area, f"{root}/dashboard")
    )


def decode_order_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "orders",
    output_dir: str | None = None,
) -> DataFrame:
    """Decode the order topic into a table of typed orders, quarantining invalid messages."""
    job = EventDecoder(
        spark,
        resolve_output_dir(spark, output_dir),
        ["orders"],
        EventTopics(orders=topic),
    )
    job.run(Dataset(spark, data_dir).stream("topic_messages"))
    return job.logs["orders"].read().drop("created_at", "arrived_at")


def decode_status_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "statuses",
    output_dir: str | None = None,
) -> DataFrame:
    """Decode the status topic into a table of typed status changes, quarantining invalid messages."""
    job = EventDecoder(
        spark,
        resolve_output_dir(spark, output_dir),
        ["statuses"],
        EventTopics(statuses=topic),
    )
    return (
        job.run(Dataset(spark, data_dir).stream("topic_messages"))
        .logs["statuses"]
        .read()
    )


def ingest_ping_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "pings",
    output_dir: str | None = None,
) -> DataFrame:
    """Decode the courier topic into a position history. ``is_current`` marks each order's latest position."""
    job = PingDecoder(spark, resolve_output_dir(spark, output_dir), topic)
    positions = job.run(Dataset(spark, data_dir).stream("topic_messages")).positions
    current_flags = positions.current.read().selectExpr("seq", "true AS is_current")
    return (
        positions.history.read()
        .join(current_flags, "seq", "left")
        .selectExpr(
            "seq",
            "order_id",
            "ts",
            "status",
            "location",
            "is_current IS NOT NULL AS is_current",
        )
    )


def decode_catalog_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the catalog's raw CDC envelopes to a products table, quarantining invalid messages."""
    job = CatalogDecoder(spark, resolve_output_dir(spark, output_dir))
    return job.run(Dataset(spark, data_dir).stream("catalog_messages")).current()


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine undecodable event messages with the failure reason. If ``strict``, fail on malformed JSON."""
    decoded = decode_events(
        Dataset(spark, data_dir).table("topic_messages"), strict=strict
    )
    rejected = (
        decoded.filter("reason IS NOT NULL")
        .select("topic", "seq", "reason", "msg_key", "msg_value")
        .distinct()
    )
    return publish_snapshot(
        spark, resolve_output_dir(spark, output_dir), {"quarantine": rejected}
    )["quarantine"]


def product_table_from_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the products table from the catalog changelog."""
    job = ProductReplica(spark, resolve_output_dir(spark, output_dir))
    return job.run(Dataset(spark, data_dir).stream("product_changes")).current()


def merge_user_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Seed a replica of the users table and merge the user changelog into it."""
    source = Dataset(spark, data_dir)
    users = source.table("shop_users")
    job = (
        UserReplica(spark, resolve_output_dir(spark, output_dir))
        .seed(users)
        .run(source.stream("user_changes"))
    )
    return job.current().selectExpr(*users.columns, "seq AS last_seq")


def ingest_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the order stream to the orders table, with event time, item totals and time buckets."""
    store = ServingStore(spark, resolve_output_dir(spark, output_dir))
    OrderIngest(store).run(
        typed_orders(Dataset(spark, data_dir).stream("order_events"))
    )
    return store.orders.read()


def ingest_order_items_enriched(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish enriched order items to a topic, then flatten its messages into the order items table."""
    source = Dataset(spark, data_dir)
    store = ServingStore(spark, resolve_output_dir(spark, output_dir))
    topic = FileTopic(spark, f"{store.path}/enriched-order-items")
    enricher = ItemEnricher(
        spark,
        f"{store.path}/jobs/enricher",
        lambda: source.table("product_changes"),
        topic,
    )
    enricher.run(source.stream("order_events"))
    ItemIngest(store).run(topic.stream())
    return normalize_item_columns(store.order_items.read())


def upsert_orders_enriched(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each order with its latest status, record the history and return the current rows."""
    source = Dataset(spark, data_dir)
    store = ServingStore(spark, resolve_output_dir(spark, output_dir))
    orders = source.stream("order_events")
    statuses = source.stream("status_events")
    OrderStateUpsert(store).run(typed_orders(orders), parse_statuses(statuses))
    return store.order_states.current.read().drop("order_seq", "status_seq")


def upsert_delivery_positions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each delivery's latest position, record the history and return the current rows."""
    store = ServingStore(spark, resolve_output_dir(spark, output_dir))
    PositionUpsert(store).run(
        typed_pings(Dataset(spark, data_dir).stream("delivery_pings"))
    )
    return store.positions.current.read()


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    retention: timedelta = RETENTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the serving tables if empty, remove expired rows and return row counts by table and date.

    Expired rows written by an earlier run are only logically deleted, and the job fails with a list of the
    directories to remove.
    """
    store = ServingStore(spark, resolve_output_dir(spark, output_dir))
    store.backfill(LogViews(spark, data_dir))

    def count_rows_by_date(alias: str) -> DataFrame:
        all_rows = union_with_label(
            get_tables_by_name(store.snapshot(), history=True), "table_name", ["ts"]
        )
        return all_rows.groupBy(
            "table_name", to_utc_date("ts").alias("event_date")
        ).agg(F.count("*").alias(alias))

    counts_before = materialize(count_rows_by_date("rows_before"), "counts")
    store.sweep(now, retention)
    return counts_before.join(
        count_rows_by_date("rows_kept"), ["table_name", "event_date"], "left"
    ).fillna(0)


def _build_serving_stack(spark: SparkSession, data_dir: str, root: str) -> ServingStack:
    source = Dataset(spark, data_dir)
    return ServingStack(
        spark, root, source.stream("topic_messages"), source.stream("catalog_messages")
    )
