"""Tests for the intermediate behavior of streaming jobs: state, clocks, quarantine tables and published messages."""

import itertools
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest

from orderpulse import settings
from orderpulse.functions.times import DAY, HOUR, MINUTE, SECOND
from orderpulse.plans import ingestion, streams
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.plans.registry import JOBS
from orderpulse.serving.store import ServingStore
from orderpulse.sources.dataset import Dataset
from orderpulse.sources.events import typed_orders, typed_pings, parse_statuses
from orderpulse.sources.topics import FileTopic
from orderpulse.storage.tables import Table
from orderpulse.streaming.applications import ServingStack
from orderpulse.streaming.changelog import CatalogDecoder
from orderpulse.streaming.decoding import EventDecoder
from orderpulse.streaming.enrichment import ItemEnricher
from orderpulse.streaming.ingestion import ItemIngest, OrderIngest, PositionUpsert
from orderpulse.streaming.release import DueEventRelease
from orderpulse.streaming.status_join import OrderStatusJoin
from orderpulse.streaming.stores import OverviewFeed
from tests import awkward_data
from tests.comparison import assert_same_rows, run_reference_query
from tests.support import physical_plan, collect_sorted_rows


class EventProducer:
    """Appends synthetic events to input tables, one file per table per call."""

    def __init__(self, spark, base_dir):
        self._folder = base_dir / "data"
        self._seq = itertools.count()
        self.data_dir = awkward_data.write_tables(self._folder, {})
        self.output = str(base_dir / "output")
        self.source = Dataset(spark, self.data_dir)

    def send(self, **tables):
        tables_with_seq = {
            name: [{"seq": next(self._seq), **row} for row in rows]
            for name, rows in tables.items()
        }
        awkward_data.write_tables(
            self._folder, tables_with_seq, f"part-{next(self._seq)}"
        )


@pytest.fixture
def producer(spark, tmp_path):
    return EventProducer(spark, tmp_path)


def eventually(condition):
    """Poll ``condition`` until it is truthy or two minutes have elapsed, and return its last result."""
    deadline = time.monotonic() + 120
    while not (result := condition()) and time.monotonic() < deadline:
        time.sleep(0.3)
    return result


def make_order_event(order_id, ts, arrived_at=None, **fields):
    return {
        "order_id": order_id,
        "created_at": ts.isoformat(),
        "arrived_at": arrived_at or ts,
        **fields,
    }


def status(order_id, ts, label, arrived_at=None):
    return {
        "order_id": order_id,
        "updated_at": ts.isoformat(),
        "status": label,
        "arrived_at": arrived_at or ts,
    }


def test_join_preserves_matches_across_large_arrival_time_jumps(any_session, tmp_path):
    producer = EventProducer(any_session, tmp_path)
    for order_id, ts, arrived_at in (
        ("on time", DEFAULT_NOW, DEFAULT_NOW),
        ("too late", DEFAULT_NOW, DEFAULT_NOW + 9 * HOUR),
        ("next week", DEFAULT_NOW + 7 * DAY, DEFAULT_NOW + 7 * DAY),
        ("behind", DEFAULT_NOW - 5.5 * HOUR, DEFAULT_NOW - 2 * HOUR),
        ("on time", DEFAULT_NOW + 2 * HOUR, DEFAULT_NOW + 6 * HOUR),
    ):
        producer.send(
            order_events=[make_order_event(order_id, ts, arrived_at)],
            status_events=[status(order_id, ts, "X", arrived_at)],
        )
        joined_df = streams.enrich_orders_with_status(
            any_session, producer.data_dir, output_dir=producer.output
        )
    assert collect_sorted_rows(joined_df.groupBy("order_id").count()) == [
        ("behind", 1),
        ("next week", 1),
        ("on time", 4),
    ]
    assert_same_rows(
        joined_df, streams.enrich_orders_with_status(any_session, producer.data_dir)
    )


def test_join_salts_new_hot_keys_and_evicts_expired_state(strained, tmp_path):
    producer = EventProducer(strained, tmp_path)
    emitted_batches = []

    class OrderStatusJoinSpy(OrderStatusJoin):
        def emit(self, joined_df, batch_id):
            emitted_batches.append(
                (joined_df.count(), "_left_lane" in physical_plan(joined_df))
            )

    def send_and_join(**tables):
        producer.send(**tables)
        orders_df, statuses_df = (
            producer.source.stream(table) for table in ("order_events", "status_events")
        )
        return OrderStatusJoinSpy(strained, producer.output).run(
            typed_orders(orders_df), parse_statuses(statuses_df)
        )

    send_and_join(
        order_events=[
            make_order_event("old", DEFAULT_NOW - 2 * DAY),
            make_order_event("a", DEFAULT_NOW - 2 * HOUR),
        ]
    )
    job = send_and_join(status_events=[status("a", DEFAULT_NOW, "X")] * 50)
    assert emitted_batches == [(0, False), (50, True)]
    job.forget_before(DEFAULT_NOW)
    assert collect_sorted_rows(
        job.waiting.read().filter("is_order").select("order_id")
    ) == [("a",)]


@pytest.mark.parametrize(
    "job", ["stream_dedupe_orders", "order_window_stores", "live_overview_feed"]
)
def test_files_with_reversed_mtimes_are_read_in_log_order_in_bounded_steps(
    spark, tmp_path, job
):
    orders = awkward_data.tables()["order_events"]
    for file_index in range(3):
        awkward_data.write_tables(
            tmp_path,
            {"order_events": orders[50 * file_index : 50 * file_index + 50]},
            f"part-{file_index}",
        )
        os.utime(
            tmp_path / "order_events.parquet" / f"part-{file_index}.parquet",
            (0, time.time() - 100 * file_index),
        )
    session = spark.newSession()
    session.conf.set(settings.MAX_FILES_PER_TRIGGER_KEY, "1")
    session.conf.set(
        settings.ROWS_PER_STEP_KEY, "15" if job == "stream_dedupe_orders" else "60"
    )
    assert_same_rows(
        JOBS[job](session, str(tmp_path)), run_reference_query(job, str(tmp_path))
    )


@pytest.mark.parametrize(
    ("job", "table", "spans_read"),
    [
        (
            "enrich_orders_with_status",
            "waiting",
            [(-11 * HOUR, -7 * HOUR), (-2 * HOUR, 2 * HOUR)],
        ),
        (
            "stream_popular_categories",
            "orders",
            [(-9 * HOUR, -9 * HOUR), (0 * HOUR, 0 * HOUR)],
        ),
        (
            "stream_stuck_alerts",
            "moves",
            [(-9 * HOUR, -9 * HOUR + 10 * MINUTE), (0 * HOUR, 10 * MINUTE)],
        ),
    ],
)
def test_late_row_rereads_only_affected_time_range(
    spark, producer, monkeypatch, job, table, spans_read
):
    def send_and_run(hours_ago):
        event_times = {str(hours): DEFAULT_NOW - hours * HOUR for hours in hours_ago}
        producer.send(
            order_events=[
                make_order_event(order_id, ts, items=[{"product_id": "7"}])
                for order_id, ts in event_times.items()
            ],
            status_events=[
                status(order_id, ts, label)
                for order_id, ts in event_times.items()
                for label in ("BEING_COOKED", "X")
            ],
        )
        JOBS[job](spark, producer.data_dir, output_dir=producer.output)

    def read_spans_spy(self, spans):
        df = original_read_spans(self, spans)
        if self.path.endswith(table):
            timestamps_read.update(
                ts for (ts,) in collect_sorted_rows(df.select(self.time_column))
            )
        return df

    producer.send(
        product_changes=[
            {
                "product_id": "7",
                "row_after": {"category": "soup"},
                "arrived_at": DEFAULT_NOW - DAY,
            }
        ]
    )
    send_and_run(range(14))
    timestamps_read = set()
    original_read_spans = Table.read_spans
    monkeypatch.setattr(Table, "read_spans", read_spans_spy)
    send_and_run([0, 9])
    stored_time_offsets = [-hours * HOUR for hours in range(14)]
    assert timestamps_read == {
        DEFAULT_NOW + offset
        for offset in stored_time_offsets
        if any(start <= offset <= end for start, end in spans_read)
    }


def test_max_files_per_trigger_does_not_reorder_decoded_join_inputs(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(settings.MAX_FILES_PER_TRIGGER_KEY, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = ingestion.raw_to_serving_tables(session, awkward_dir)
    assert_same_rows(
        result_df, run_reference_query("raw_to_serving_tables", awkward_dir)
    )


def test_items_use_catalog_as_of_arrival_and_are_published_nested_and_stored_flat(
    spark, producer
):
    topic = FileTopic(spark, f"{producer.output}/topic")
    store = ServingStore(spark, f"{producer.output}/store")
    enricher = ItemEnricher(
        spark, producer.output, lambda: producer.source.table("product_changes"), topic
    )
    for ts, product in (
        (DEFAULT_NOW, {"name": "Soup"}),
        (DEFAULT_NOW + HOUR, {"name": "Stew"}),
        (DEFAULT_NOW + 2 * HOUR, None),
    ):
        producer.send(
            product_changes=[
                {"product_id": "7", "row_after": product, "arrived_at": ts}
            ],
            order_events=[
                make_order_event("a", ts, items=[{"product_id": "7", "quantity": 2}])
            ],
        )
        enricher.run(producer.source.stream("order_events"))

    first_message = topic.read().orderBy("headers.seq").first()
    assert first_message.msg_key == "7"
    assert json.loads(first_message.msg_value) == {
        "orderId": "a",
        "createdAt": DEFAULT_NOW.isoformat(),
        "product": {
            "id": "7",
            "name": "Soup",
            "description": None,
            "category": None,
            "image": None,
            "price": None,
        },
        "orderItem": {"productId": "7", "quantity": 2, "price": None},
    }
    ItemIngest(store).run(topic.stream())
    on_disk_df = spark.read.parquet(store.order_items.path)
    assert collect_sorted_rows(
        on_disk_df.select("`product.name`", "`orderItem.quantity`")
    ) == [("Soup", 2), ("Stew", 2)]


def test_every_row_is_either_stored_or_quarantined(spark, awkward_dir, tmp_path):
    source = Dataset(spark, awkward_dir)
    store = ServingStore(spark, str(tmp_path))
    for job, parse_events, source_table, target_table in (
        (OrderIngest(store), typed_orders, "order_events", store.orders),
        (PositionUpsert(store), typed_pings, "delivery_pings", store.positions.history),
    ):
        quarantined_df = job.run(
            parse_events(source.stream(source_table))
        ).quarantine.read()
        assert not quarantined_df.isEmpty()
        assert_same_rows(
            target_table.read().select("seq").union(quarantined_df.select("seq")),
            source.table(source_table).select("seq"),
        )

    decoder = EventDecoder(spark, f"{tmp_path}/decoder").run(
        source.stream("topic_messages")
    )
    assert_same_rows(
        decoder.quarantine.read(),
        run_reference_query("quarantine_bad_messages", awkward_dir),
    )


def test_late_events_raise_resolve_retract_and_reraise_alert(spark, producer):
    def send_and_collect_alerts(seconds_ago, label):
        producer.send(
            status_events=[
                status("a", DEFAULT_NOW - seconds_ago * SECOND, label, DEFAULT_NOW)
            ]
        )
        alerts_df = streams.stream_stuck_alerts(
            spark, producer.data_dir, output_dir=producer.output
        )
        return collect_sorted_rows(
            alerts_df.selectExpr("resolved_at IS NOT NULL", "seconds_in_status")
        )

    assert send_and_collect_alerts(300, "BEING_COOKED") == [(False, 300)]
    assert send_and_collect_alerts(100, "DELIVERED") == [(True, 200)]
    assert send_and_collect_alerts(240, None) == []
    assert send_and_collect_alerts(301, "BEING_COOKED") == [(True, 61)]


def test_pending_events_are_released_once_as_clock_advances(spark, producer):
    producer.send(
        status_events=[
            status("due", DEFAULT_NOW - SECOND, "X"),
            status("held", DEFAULT_NOW, "X", DEFAULT_NOW - HOUR),
        ]
    )

    def run_release_at(now):
        events_df = streams.release_due_events(
            spark, producer.data_dir, now=now, output_dir=producer.output
        )
        return collect_sorted_rows(events_df.select("order_id", "released_at"))

    assert (
        run_release_at(DEFAULT_NOW)
        == run_release_at(DEFAULT_NOW + 9 * SECOND)
        == [("due", DEFAULT_NOW), ("held", None)]
    )
    assert (
        run_release_at(DEFAULT_NOW + 10 * SECOND)
        == run_release_at(DEFAULT_NOW + HOUR)
        == [("due", DEFAULT_NOW), ("held", DEFAULT_NOW + 10 * SECOND)]
    )


def test_follow_mode_releases_pending_events_without_new_input(
    spark, producer, monkeypatch
):
    producer.send(
        status_events=[
            status("soon", DEFAULT_NOW, "X"),
            status("later", DEFAULT_NOW + HOUR, "X", DEFAULT_NOW),
        ]
    )
    monkeypatch.setattr(streams, "wall_clock", lambda every: [DEFAULT_NOW + every])
    events_df = streams.release_due_events(
        spark, producer.data_dir, follow=True, output_dir=producer.output
    )
    assert collect_sorted_rows(events_df.select("order_id", "released_at")) == [
        ("later", None),
        ("soon", DEFAULT_NOW + 10 * SECOND),
    ]


def test_release_serializes_messages_after_filtering_without_caching(
    spark, producer, monkeypatch
):
    plans = []

    def make_sink_spy(sink):
        def write(self, messages_df, name):
            plans.append(physical_plan(messages_df))
            sink(self, messages_df, name)

        return write

    monkeypatch.setattr(FileTopic, "publish", make_sink_spy(FileTopic.publish))
    monkeypatch.setattr(Table, "write", make_sink_spy(Table.write))
    producer.send(
        status_events=[
            status("due", DEFAULT_NOW - SECOND, "X"),
            status("held", DEFAULT_NOW, "X"),
        ]
    )
    job = DueEventRelease(spark, producer.output, first_poll=DEFAULT_NOW).run(
        producer.source.stream("status_events")
    )
    assert collect_sorted_rows(job.output.read().select("msg_key")) == [("due",)]
    assert collect_sorted_rows(job.waiting().select("msg_key")) == [("held",)]
    assert len(plans) == 2
    for plan in plans:
        post_filter_plan, _, filter_subplan = plan.partition("Filter ")
        assert "InMemory" not in plan
        assert (
            "StructsToJson" in post_filter_plan
            and "StructsToJson" not in filter_subplan
        )


def test_feed_counts_orders_from_arrival_and_drops_to_zero_during_outage(
    spark, producer
):
    feed = OverviewFeed(spark, producer.output)

    def get_metrics(as_of):
        return collect_sorted_rows(feed.readings.read(as_of, as_of).drop("as_of"))

    def fake_clock():
        on_time_order = make_order_event("a", DEFAULT_NOW - 30 * SECOND, price=5.0)
        late_order = make_order_event(
            "b", DEFAULT_NOW - SECOND, DEFAULT_NOW + 30 * SECOND, price=2.0
        )
        producer.send(order_events=[on_time_order, late_order])
        yield DEFAULT_NOW + 31 * SECOND
        assert (
            get_metrics(DEFAULT_NOW)
            == get_metrics(DEFAULT_NOW + 28 * SECOND)
            == [(1, 5.0, 0, 0.0)]
        )
        assert get_metrics(DEFAULT_NOW + 30 * SECOND) == [(2, 7.0, 0, 0.0)]
        yield DEFAULT_NOW + 3 * MINUTE

    feed.follow(typed_orders(producer.source.stream("order_events")), fake_clock())
    assert get_metrics(DEFAULT_NOW + MINUTE) == [(0, 0.0, 2, 7.0)]
    assert get_metrics(DEFAULT_NOW + 2 * MINUTE) == [(0, 0.0, 0, 0.0)]
    assert feed.readings.read().count() == 105


def test_feed_output_is_bounded_after_large_clock_jump(spark, producer):
    producer.send(
        order_events=[
            make_order_event("a", DEFAULT_NOW),
            make_order_event("b", DEFAULT_NOW, DEFAULT_NOW + 100_000 * DAY),
        ]
    )
    metrics_df = streams.live_overview_feed(spark, producer.data_dir, tick=30 * MINUTE)
    assert metrics_df.count() == 2 * 48


def test_running_stack_loses_no_items_when_catalog_decoder_lags(
    spark, producer, monkeypatch
):
    def delayed_write(self, batch_df, batch_id):
        eventually(stack.store.orders.last_batch)
        original_write(self, batch_df, batch_id)

    def make_order_message(order_id):
        payload = {
            "id": order_id,
            "createdAt": DEFAULT_NOW.isoformat(),
            "items": [{"productId": order_id, "quantity": 1}],
        }
        return {
            "topic": "orders",
            "msg_value": json.dumps(payload),
            "arrived_at": DEFAULT_NOW,
        }

    original_write = CatalogDecoder.write
    monkeypatch.setattr(CatalogDecoder, "write", delayed_write)
    stack = ServingStack(
        spark,
        producer.output,
        *map(producer.source.stream, ("topic_messages", "catalog_messages")),
    )
    with monkeypatch.context() as no_delay_patch:
        no_delay_patch.setattr(CatalogDecoder, "write", original_write)
        producer.send(topic_messages=[make_order_message("6")])
        stack.run()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stack.run, every=SECOND)
        try:
            assert eventually(lambda: len(spark.streams.active) == 7)
            product_message = {
                "msg_key": '{"id": 7}',
                "msg_value": '{"op": "c", "after": {"name": "Soup"}}',
                "arrived_at": DEFAULT_NOW,
            }
            producer.send(
                catalog_messages=[product_message],
                topic_messages=[make_order_message("7")],
            )
            assert eventually(
                lambda: collect_sorted_rows(
                    stack.store.snapshot().order_items.select("product_name")
                )
            ) == [("Soup",)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()


def test_running_stack_ingests_new_messages_and_expires_old_rows(spark, producer):
    def send_order(order_id, age):
        ts = datetime.now(UTC) - age
        payload = json.dumps({"id": order_id, "createdAt": ts.isoformat()})
        producer.send(
            topic_messages=[{"topic": "orders", "msg_value": payload, "arrived_at": ts}]
        )
        return f"event_date={ts.date()}"

    def list_date_partitions():
        return {
            folder.name
            for folder in Path(stack.store.orders.path).glob("batch=*/event_date=*")
        }

    input_streams = (
        producer.source.stream(table)
        for table in ("topic_messages", "catalog_messages")
    )
    stack = ServingStack(spark, producer.output, *input_streams)
    old_partition = send_order("old", 3 * DAY)
    stack.run()
    assert list_date_partitions() == {old_partition}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stack.run, every=SECOND, retention=DAY)
        try:
            assert eventually(lambda: not list_date_partitions())
            assert stack.events.logs["orders"].last_batch() is None
            new_partition = send_order("new", SECOND)
            assert eventually(list_date_partitions) == {new_partition}
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
    assert collect_sorted_rows(stack.store.snapshot().orders.select("order_id")) == [
        ("new",)
    ]
