"""Delayed delivery of events, which are buffered until they are due."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import POLL_INTERVAL
from orderpulse.functions.times import timestamp_literal, to_micros, next_time_boundary
from orderpulse.sources.events import parse_statuses
from orderpulse.sources.topics import MESSAGE_SCHEMA, FileTopic, to_messages
from orderpulse.storage import folders
from orderpulse.storage.tables import Table
from orderpulse.streaming.job import StreamJob

# Maps status and ping log columns to message field names.
_MESSAGE_FIELDS = {
    "order_id": "id",
    "updated_at": "updatedAt",
    "delivery_lat": "deliveryLat",
    "delivery_lon": "deliveryLon",
    "status": "status",
}


class DueEventRelease(StreamJob):
    """Publishes each raw status or ping once, at the first poll strictly after both its event and arrival times.

    No timers are used. The stream computes each event's poll time, publishes events whose poll has already run, and
    buffers the rest in a table by due time; :meth:`poll` then publishes a time range of that table. ``first_poll``
    initializes the clock of a new job and is ignored on resume.

    Batches are not cached, as the messages are over ten times the size of the source files. Due and pending events
    are each filtered from the source before JSON serialization, so every message is still built only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first_poll: datetime,
        interval: timedelta = POLL_INTERVAL,
    ):
        super().__init__(spark, root)
        self._interval = interval
        self._held = Table(
            spark,
            f"{root}/held",
            f"{MESSAGE_SCHEMA}, due_at timestamp",
            time_column="due_at",
        )
        self.output = FileTopic(spark, f"{root}/released")
        # Recover the last poll time from the output, so that publishing and advancing the clock are one atomic step.
        poll_times = [
            int(label.removeprefix("poll-"))
            for label in self.output.labels()
            if label.startswith("poll-")
        ]
        self._clock = max(
            poll_times,
            default=int(
                folders.get_or_create_text(
                    spark, root, "first_poll", str(to_micros(first_poll))
                )
            ),
        )

    def plan(self, events: DataFrame) -> DataFrame:
        valid_df = parse_statuses(events).filter("ts IS NOT NULL")
        return valid_df.withColumn(
            "due_at", next_time_boundary("greatest(ts, arrived_at)", self._interval)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_due = F.col("due_at") <= timestamp_literal(self._clock)
        self.output.publish(
            _build_messages(batch_df.filter(is_due)), f"batch-{batch_id}"
        )
        pending_df = _build_messages(batch_df.filter(~is_due))
        self._held.write(
            pending_df.selectExpr("*", "timestamp_micros(headers.due_at) AS due_at"),
            batch_id,
        )

    def poll(self, now: datetime) -> None:
        """Publish the buffered events that are due by ``now``. Call this after the stream has caught up."""
        if to_micros(now) > self._clock:
            due_df = self.waiting().filter(F.col("due_at") <= timestamp_literal(now))
            self.output.publish(due_df.drop("due_at"), f"poll-{to_micros(now)}")
            self._clock = to_micros(now)

    def waiting(self) -> DataFrame:
        """Return the pending messages with their ``due_at``."""
        return self._held.read(since=self._clock + 1)


def _build_messages(events: DataFrame) -> DataFrame:
    fields = ", ".join(
        f"{name} AS {_MESSAGE_FIELDS[name]}"
        for name in events.columns
        if name in _MESSAGE_FIELDS
    )
    return to_messages(
        events,
        "order_id",
        F.expr(f"struct({fields})"),
        seq="seq",
        ts="unix_micros(ts)",
        due_at="unix_micros(due_at)",
    )
