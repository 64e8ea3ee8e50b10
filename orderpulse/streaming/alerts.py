"""Streaming jobs that alert on stuck and undelivered orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import (
    BEING_COOKED,
    DELIVERED,
    JOIN_GRACE_PERIOD,
    JOIN_WINDOW,
    STUCK_AFTER,
)
from orderpulse.functions.times import (
    MINUTE,
    floor_time,
    from_micros,
    timestamp_literal,
    to_micros,
    seconds_between,
    is_within_interval,
)
from orderpulse.operators.intervals import get_covering_ranges, interval_anti_join
from orderpulse.operators.skew import HotKeys, lookup_join
from orderpulse.serving.rows import is_within_grace_period
from orderpulse.storage.tables import ResultTable, Table
from orderpulse.streaming.job import (
    StreamJob,
    union_rows_and_state,
    split_rows_and_state,
)

_BUCKET_SIZE = 10 * MINUTE


class StuckOrderAlerts(StreamJob):
    """Maintains one alert per order that entered ``status``, from typed status events that may arrive out of order.

    An alert is open until the order transitions to another status, and is withdrawn if that happens within
    ``threshold``. The state store tracks when each order first entered the status. Its other events are stored in
    a table, because a late event can move the entry time earlier and make any of them the resolving event. The
    state also lists the ten-minute buckets containing those events, so a batch reads at most two buckets per
    order, regardless of how long ago it entered the status.
    """

    output_mode = "update"
    has_state = True
    reads_batch_repeatedly = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        status: str = BEING_COOKED,
        threshold: timedelta = STUCK_AFTER,
    ):
        super().__init__(spark, root)
        self._status, self._threshold = status, threshold
        self._moves = Table(
            spark,
            f"{root}/moves",
            "order_id string, ts timestamp, seq bigint",
            time_column="ts",
        )
        self.alerts = ResultTable(
            spark,
            f"{root}/alerts",
            "order_id string, entered_at timestamp, resolved_at timestamp, withdrawn boolean",
            keys=["order_id"],
        )

    def plan(self, statuses_df: DataFrame) -> DataFrame:
        events_df = statuses_df.filter("ts IS NOT NULL").withColumn(
            "enters", F.col("status").eqNullSafe(self._status)
        )
        state_df = events_df.groupBy("order_id").agg(
            F.expr("min(IF(enters, struct(ts, seq), NULL)) AS entry"),
            F.collect_set(
                F.when(~F.col("enters"), floor_time("ts", _BUCKET_SIZE))
            ).alias("buckets"),
        )
        return union_rows_and_state(
            events_df.filter("NOT enters").select("order_id", "ts", "seq"), state_df
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        transitions_df, state_df = split_rows_and_state(batch_df)
        self._moves.write(transitions_df, batch_id)
        state_df = state_df.filter("entry IS NOT NULL")
        # The resolving event is in the entry's bucket or, if all transitions there precede the entry, in the next one.
        candidate_buckets = F.filter(
            F.sort_array("buckets"),
            lambda start: start >= floor_time("entry.ts", _BUCKET_SIZE),
        )
        buckets_df = state_df.select(
            F.explode(F.slice(candidate_buckets, 1, 2)).alias("start")
        )
        time_ranges = [
            (first, last + to_micros(_BUCKET_SIZE) - 1)
            for first, last in get_covering_ranges(buckets_df, "start", _BUCKET_SIZE)
        ]
        state_df = state_df.drop("buckets")
        history_df = lookup_join(
            self._moves.read_spans(time_ranges), state_df, ["order_id"], ["seq"]
        )
        exits_df = (
            history_df.filter("struct(ts, seq) > entry")
            .groupBy("order_id")
            .agg(F.expr("min(ts) AS resolved_at"))
        )
        alerts_df = state_df.join(exits_df, "order_id", "left").withColumn(
            "entered_at", F.expr("entry.ts")
        )
        resolved_within_threshold = is_within_interval(
            "entered_at", "resolved_at", self._threshold
        ).eqNullSafe(True)
        self.alerts.write(
            alerts_df.withColumn("withdrawn", resolved_within_threshold), batch_id
        )

    def raised(self, now: datetime) -> DataFrame:
        """Return the alerts raised as of ``now``, including resolved ones. Events after ``now`` are ignored."""
        resolved_at = F.col("resolved_at")
        return (
            self.alerts.read()
            .filter(
                ~F.col("withdrawn")
                & (F.col("entered_at") < timestamp_literal(now - self._threshold))
            )
            .withColumn("until", F.least(resolved_at, timestamp_literal(now)))
            .select(
                "order_id",
                "entered_at",
                F.when(resolved_at <= timestamp_literal(now), resolved_at).alias(
                    "resolved_at"
                ),
                seconds_between("entered_at", "until").alias("seconds_in_status"),
            )
        )


class UndeliveredOrders(StreamJob):
    """Reports orders with no delivery confirmation within the join window, from typed orders and statuses.

    An outer stream-stream join would emit an order only when later events advance the watermark, which never
    happens if the status stream has failed. Instead, the stream only stores orders and confirmations by event
    time, and :meth:`settle` evaluates them against wall-clock time.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        order_schema = (
            "seq bigint, order_id string, ts timestamp, user_id bigint, price double"
        )
        self._events = Table(
            spark,
            f"{root}/events",
            f"{order_schema}, is_order boolean",
            time_column="ts",
        )
        self.reports = Table(spark, f"{root}/reports", order_schema)

    def plan(self, orders_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
        placed_df = orders_df.filter(is_within_grace_period()).selectExpr(
            *self.reports.schema.names, "true AS is_order"
        )
        delivered_df = statuses_df.filter(
            is_within_grace_period() & (F.col("status") == DELIVERED)
        )
        return placed_df.unionByName(
            delivered_df.selectExpr("order_id", "ts", "false AS is_order"),
            allowMissingColumns=True,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.write(batch_df, batch_id)

    def settle(self, now: datetime) -> None:
        """Report undelivered orders whose join window and grace period have elapsed since the last call.

        The stream must have consumed everything that arrived before ``now``. The cutoff is used as the batch id,
        so rows and progress are committed atomically and no order is reported twice.
        """
        cutoff = now - JOIN_WINDOW - JOIN_GRACE_PERIOD
        last_cutoff_micros = self.reports.last_batch()
        since = None if last_cutoff_micros is None else from_micros(last_cutoff_micros)
        orders_df = self._events.read(since, cutoff).filter(
            F.col("is_order") & (F.col("ts") < timestamp_literal(cutoff))
        )
        delivered_df = self._events.read(
            since and since - JOIN_WINDOW, cutoff + JOIN_WINDOW
        ).filter("NOT is_order")
        hot_keys = HotKeys.find(orders_df, ["order_id"], ["seq"])
        self.reports.write(
            interval_anti_join(orders_df, delivered_df, hot_keys, JOIN_WINDOW),
            to_micros(cutoff),
        )
