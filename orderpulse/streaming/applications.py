"""Applications that compose several streaming jobs into one pipeline."""

import warnings
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderpulse.functions.times import HOUR
from orderpulse.operators.hopping import HoppingWindows
from orderpulse.parallel import run_concurrently
from orderpulse.serving.store import ServingStore, IncompleteSweepError
from orderpulse.sources.messages import EventTopics
from orderpulse.sources.topics import FileTopic, Topic
from orderpulse.streaming.changelog import CatalogDecoder
from orderpulse.streaming.decoding import EventDecoder
from orderpulse.streaming.enrichment import ItemEnricher, OrderEnricher
from orderpulse.streaming.ingestion import (
    ItemIngest,
    OrderIngest,
    OrderStateUpsert,
    PositionUpsert,
)
from orderpulse.streaming.job import await_all, wall_clock
from orderpulse.streaming.stores import OrderWindows, RunningTotal

_Stage = Callable[[timedelta | None], Iterator[StreamingQuery]]


class StreamProcessor:
    """Maintains the window stores and running total of orders, and publishes the two enriched topics.

    ``orders`` and ``statuses`` are typed streams from any source, such as files or decoded Kafka topics.
    ``product_changes`` is called for every batch of items.
    """

    def __init__(
        self,
        root: str,
        orders: DataFrame,
        statuses: DataFrame,
        product_changes: Callable[[], DataFrame],
        items_output: Topic,
        orders_output: Topic,
        windows: HoppingWindows = HoppingWindows(),
    ):
        spark = orders.sparkSession
        self.windows = OrderWindows(spark, f"{root}/windows", windows)
        self.total = RunningTotal(spark, f"{root}/total")
        self.items = ItemEnricher(spark, f"{root}/items", product_changes, items_output)
        self.orders = OrderEnricher(spark, f"{root}/orders", orders_output)
        self._inputs = {
            self.windows: [orders],
            self.total: [orders],
            self.items: [orders],
        }
        self._inputs[self.orders] = [orders, statuses]

    def run(
        self, every: timedelta | None = None, retention: timedelta | None = None
    ) -> Self:
        """Process the backlog and return or, if ``every`` is set, repeat at that interval until a job fails.

        If ``retention`` is set, join state that could only produce pairs older than that is expired hourly.
        """
        next_cleanup_at = datetime.now(UTC)
        for now in [next_cleanup_at] if every is None else wall_clock(every):
            run_concurrently(
                self.windows.spark,
                lambda job: job.run(*self._inputs[job]),
                self._inputs,
            )
            if retention is not None and now >= next_cleanup_at:
                self.orders.forget_before(now - retention)
                next_cleanup_at = now + HOUR
        return self


class ServingStack:
    """Loads raw event and catalog messages into the four serving tables in ``store``.

    The first stage decodes the messages into typed logs, the second consumes those logs, and the third consumes the
    enriched items that the second publishes. Every job has its own checkpoint, so any of them can fail and resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        event_messages: DataFrame,
        catalog_messages: DataFrame,
        topics: EventTopics = EventTopics(),
    ):
        self._event_messages = event_messages
        self._catalog_messages = catalog_messages
        self._catalog_query: StreamingQuery | None = None
        self.store = ServingStore(spark, f"{root}/tables")
        self.events = EventDecoder(spark, f"{root}/events", topics=topics)
        self.catalog = CatalogDecoder(spark, f"{root}/catalog")
        self._states = OrderStateUpsert(self.store)
        self._enriched_items = FileTopic(spark, f"{root}/enriched-order-items")
        self._items = ItemEnricher(
            spark, f"{root}/items", self._whole_catalog, self._enriched_items
        )

    def run(
        self, every: timedelta | None = None, retention: timedelta | None = None
    ) -> Self:
        """Process the backlog stage by stage, then keep all stages running concurrently if ``every`` is set.

        The stages pause hourly for maintenance. They catch up in order, so that the intermediate logs are fully
        consumed and can be truncated. If ``retention`` is set, expired rows are deleted too.
        """
        self.store.create()
        stages: list[_Stage] = [
            self._start_decoders,
            self._start_ingestion,
            self._start_item_ingestion,
        ]
        while True:
            for stage in stages:
                await_all(stage(None))
            if every is None:
                return self
            self._tidy(retention)
            if await_all(
                (query for stage in stages for query in stage(every)), at_most=HOUR
            ):
                return self

    def _tidy(self, retention: timedelta | None) -> None:
        for log in (*self.events.logs.values(), self._enriched_items):
            log.trim()
        if retention is not None:
            now = datetime.now(UTC)
            self._states.forget_before(now - retention)
            try:
                self.store.sweep(now, retention)
            except IncompleteSweepError as exc:
                warnings.warn(str(exc), RuntimeWarning, stacklevel=1)

    def _whole_catalog(self) -> DataFrame:
        """Return the catalog changes once the decoder has caught up, so that no item misses its product."""
        self._catalog_query.processAllAvailable()
        return self.catalog.changes.read()

    def _start_decoders(self, every: timedelta | None) -> Iterator[StreamingQuery]:
        yield self.events.start(self._event_messages, every=every)
        self._catalog_query = self.catalog.start(self._catalog_messages, every=every)
        yield self._catalog_query

    def _start_ingestion(self, every: timedelta | None) -> Iterator[StreamingQuery]:
        orders, statuses, pings = (
            self.events.logs[event_type] for event_type in EventTopics._fields
        )
        yield self._states.start(orders.stream(), statuses.stream(), every=every)
        yield self._items.start(orders.stream(), every=every)
        yield OrderIngest(self.store).start(orders.stream(), every=every)
        yield PositionUpsert(self.store).start(pings.stream(), every=every)

    def _start_item_ingestion(
        self, every: timedelta | None
    ) -> Iterator[StreamingQuery]:
        yield ItemIngest(self.store).start(self._items.output.stream(), every=every)
