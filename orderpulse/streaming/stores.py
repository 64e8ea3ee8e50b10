"""Streaming order aggregates that other applications can query while the stream is running."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.numbers import total
from orderpulse.functions.times import DAY, to_micros, shift_time
from orderpulse.operators.hopping import HoppingWindows, with_stream_time
from orderpulse.operators.intervals import get_time_span
from orderpulse.storage.bookmarks import Bookmark
from orderpulse.storage.tables import CounterTable, ResultTable, Table
from orderpulse.streaming.job import StreamJob
from orderpulse.streaming.ordered import OrderedJob

ORDER_SUMS = {"order_count": "1L", "revenue": "coalesce(price, 0)"}


class RunningTotal(StreamJob):
    """Running count and total price of all orders received."""

    output_mode = "complete"
    has_state = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._total = ResultTable(
            spark, f"{root}/total", "total_orders bigint, total_price double", keys=[]
        )

    def plan(self, orders: DataFrame) -> DataFrame:
        return orders.agg(
            F.expr("count(*) AS total_orders"), total("price").alias("total_price")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._total.write(batch_df, batch_id)

    def current(self) -> DataFrame:
        """Return the current totals as exactly one row, with zeros before the first order."""
        return self._total.read().agg(
            *(total(name).alias(name) for name in ("total_orders", "total_price"))
        )


class OrderWindows(OrderedJob):
    """Order count and revenue per hopping window, computed from typed orders.

    Stream time advances per row and is persisted between steps in a bookmark, so a late order is dropped
    from exactly the windows that were closed when it was read.
    """

    def __init__(
        self, spark: SparkSession, root: str, windows: HoppingWindows = HoppingWindows()
    ):
        super().__init__(
            spark, root, "seq bigint, ts timestamp, price double, arrived_at timestamp"
        )
        self.windows = windows
        self.store = CounterTable(
            spark,
            f"{root}/windows",
            "window_start timestamp, window_end timestamp, order_count bigint, revenue double",
            keys=["window_start", "window_end"],
            time_column="window_start",
        )
        self._stream_time = Bookmark(spark, f"{root}/stream_time", None)

    def plan(self, orders: DataFrame) -> DataFrame:
        return orders.filter("ts IS NOT NULL").select(
            "seq", "ts", "price", "arrived_at"
        )

    def apply(self, df: DataFrame, step: int, backlog: DataFrame) -> None:
        time_span = get_time_span(df, "ts")
        prev_stream_time = self._stream_time.read().value
        stream_time_df = with_stream_time(df, prev_stream_time, time_span.rows)
        self.store.write(
            self.windows.totals(stream_time_df, ORDER_SUMS, drop_late=True), step
        )
        # Update the bookmark last, so a step that fails before storing its windows retries from the same stream time.
        if time_span.rows and (
            prev_stream_time is None or time_span.last > prev_stream_time
        ):
            self._stream_time.write(time_span.last)

    def first_window(self, since: datetime, until: datetime) -> DataFrame:
        """Return the earliest stored window starting in the inclusive range, or an empty DataFrame if there is none."""
        return self.store.read(since, until).orderBy("window_start").limit(1)


class OverviewFeed(OrderWindows):
    """Window stores that also append a snapshot of the current and previous periods at every ``tick``.

    The feed's clock is the maximum ``arrived_at`` so far. A tick is emitted once that clock has passed it and reflects
    the stores as of that tick, so a backfill produces the same snapshots as live processing. Ticks without orders
    report zero. Ticks are omitted only when the clock skips whole days, and only after the first skipped day. While
    the stream is idle, :meth:`tick_until` advances the clock.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tick: timedelta = timedelta(seconds=2),
        windows: HoppingWindows = HoppingWindows(),
    ):
        if tick % windows.advance or windows.size % windows.advance:
            raise ValueError(
                "the tick and the window size must be multiples of the window advance"
            )
        super().__init__(spark, root, windows)
        self._tick = to_micros(tick)
        # Each batch uses its last tick as the batch ID, so the table itself tracks publishing progress.
        self.readings = Table(
            spark,
            f"{root}/readings",
            """as_of timestamp, current_orders bigint, current_revenue double, previous_orders bigint,
            previous_revenue double""",
            time_column="as_of",
        )

    def apply(self, df: DataFrame, step: int, backlog: DataFrame) -> None:
        arrival = "unix_micros(arrived_at)"
        ((count, start, end),) = df.selectExpr(
            "count(*)", f"min_by({arrival}, seq)", f"max({arrival})"
        ).collect()
        if count:
            # Publish snapshots first, while the store still contains only the previous steps.
            self._publish(
                start,
                end,
                with_stream_time(
                    df, self._stream_time.read().value, count, seen="arrived_at"
                ),
            )
        super().apply(df, step, backlog)

    def tick_until(self, now: datetime) -> None:
        """Append snapshots for ticks before ``now``. The stream must have consumed all earlier arrivals."""
        self._publish(to_micros(now) - self._tick, to_micros(now), None)

    def follow(self, orders: DataFrame, clock: Iterable[datetime]) -> None:
        """For each timestamp in ``clock``, process the available orders and publish snapshots up to that time."""
        for now in clock:
            self.run(orders).tick_until(now)

    def _publish(self, start: int, now: int, incoming: DataFrame | None) -> None:
        last_published = self.readings.last_batch()
        first_tick = (
            start + -start % self._tick
            if last_published is None
            else last_published + self._tick
        )
        last_tick = now - 1 - (now - 1) % self._tick
        if first_tick > last_tick:
            return
        clock_df = (
            self.spark.sql(f"SELECT timestamp_micros({last_tick}) AS seen")
            if incoming is None
            else incoming
        )
        snapshots = self._ticks(first_tick, last_tick, clock_df)
        for period, offset in (
            ("current", self.windows.size),
            ("previous", 2 * self.windows.size),
        ):
            windows = self.store.read(
                first_tick - to_micros(offset), last_tick - to_micros(offset)
            )
            if incoming is not None:
                orders = incoming.withColumn("earliest", shift_time("seen", -offset))
                windows = windows.union(
                    self.windows.totals(
                        orders, ORDER_SUMS, drop_late=True, not_before="earliest"
                    )
                )
            metrics = (
                f"order_count AS {period}_orders",
                f"revenue AS {period}_revenue",
            )
            period_df = windows.selectExpr(
                f"unix_micros(window_start) + {to_micros(offset)} AS tick", *metrics
            )
            snapshots = snapshots.unionByName(period_df, allowMissingColumns=True)
        due_df = snapshots.filter(
            f"tick BETWEEN {first_tick} AND {last_tick} AND pmod(tick, {self._tick}) = 0"
        )
        sums = (total(name).alias(name) for name in snapshots.columns[1:])
        self.readings.write(
            due_df.groupBy(F.expr("timestamp_micros(tick) AS as_of")).agg(*sums),
            last_tick,
        )

    def _ticks(self, first: int, last: int, clock_df: DataFrame) -> DataFrame:
        """Generate the ticks in range that fall on the day of ``first`` or of a ``seen`` time, or on the next day."""
        day, tick = to_micros(DAY), self._tick
        seen_tick = f"unix_micros(seen) + pmod(-unix_micros(seen), {tick})"
        return (
            clock_df.selectExpr(
                f"explode(array({first}L, {first + day}L, {seen_tick}, {seen_tick} + {day})) AS time"
            )
            .selectExpr(f"time - pmod(time, {day}) AS day")
            .distinct()
            .selectExpr(
                f"greatest(day + pmod(-day, {tick}), {first}) AS lo",
                f"least(day + {day - 1}, {last}) AS hi",
            )
            .selectExpr(
                f"explode(IF(lo <= hi, sequence(lo, hi, {tick}L), NULL)) AS tick"
            )
        )


def build_overview_from_stores(
    order_windows: OrderWindows, running_total: RunningTotal, now: datetime
) -> DataFrame:
    """Build the overview from the stores alone, at a cost independent of the number of orders.

    Each period uses the first stored window that starts within it, or null if there is none. Empty windows are not
    stored, so when orders are sparse that window can start well after the period does.
    """
    window_size = order_windows.windows.size
    metrics_df = running_total.current().select("total_orders")
    for period, end in (("previous", now - window_size), ("current", now)):
        window_df = order_windows.first_window(end - window_size, end).selectExpr(
            f"window_start AS {period}_start",
            f"order_count AS {period}_orders",
            f"revenue AS {period}_revenue",
        )
        metrics_df = window_df.unionByName(metrics_df, allowMissingColumns=True)
    return metrics_df.selectExpr(
        *(f"max({name}) AS {name}" for name in metrics_df.columns)
    )
