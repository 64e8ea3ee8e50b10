"""Jobs that decode raw event topics into typed tables."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse import schemas
from orderpulse.parallel import run_concurrently
from orderpulse.serving.rows import POSITION_VERSION_COLUMNS, build_position_rows
from orderpulse.serving.store import VersionedTable
from orderpulse.sources.messages import QUARANTINE_SCHEMA, EventTopics, decode_events
from orderpulse.storage.tables import LogTable, Table
from orderpulse.streaming.job import StreamJob

_DECODED_SCHEMAS = {
    "orders": f"""seq bigint, order_id string, created_at string, ts timestamp, user_id bigint, price double,
        items {schemas.ITEMS_TYPE}, delivery_lat double, delivery_lon double, arrived_at timestamp""",
    "statuses": "seq bigint, order_id string, ts timestamp, status string, arrived_at timestamp",
    "pings": """seq bigint, order_id string, ts timestamp, delivery_lat double, delivery_lon double,
        status string, arrived_at timestamp""",
}


class _BaseDecoder(StreamJob):
    """Decodes event messages and quarantines invalid ones with their raw value.

    Redelivered messages are deduplicated by topic and ``seq``, however late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        event_types: Sequence[str] | None,
        topics: EventTopics,
        strict: bool,
    ):
        super().__init__(spark, root)
        self._kinds = event_types
        self._topics = topics
        self._strict = strict
        self.quarantine = Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self._seen = Table(spark, f"{root}/seen", "topic string, seq bigint")

    def plan(self, messages: DataFrame) -> DataFrame:
        if self._kinds:
            messages = messages.filter(
                F.col("topic").isin(
                    [getattr(self._topics, event_type) for event_type in self._kinds]
                )
            )
        columns = {
            name
            for event_type in self._kinds or _DECODED_SCHEMAS
            for name in StructType.fromDDL(_DECODED_SCHEMAS[event_type]).names
        }
        raw_if_invalid = (
            f"nvl2(reason, {name}, NULL) AS {name}" for name in ("msg_key", "msg_value")
        )
        decoded_df = decode_events(
            messages, self._topics, self._strict
        ).withColumnRenamed("time_text", "created_at")
        return decoded_df.selectExpr(
            "topic", "reason", *raw_if_invalid, *sorted(columns)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.dropDuplicates(["topic", "seq"]).persist()
        new_df = deduplicated_df
        try:
            if self._seen.last_batch() is not None:
                new_df = self._first_deliveries(deduplicated_df).persist()
            outputs = self._outputs(new_df.filter("reason IS NULL"))
            outputs[self.quarantine] = new_df.filter("reason IS NOT NULL")
            run_concurrently(
                self.spark, lambda table: table.write(outputs[table], batch_id), outputs
            )
            # Record the offsets last, so that a retried batch does not drop its own rows as duplicates.
            self._seen.write(new_df, batch_id)
        finally:
            new_df.unpersist()
            deduplicated_df.unpersist()

    @abstractmethod
    def _outputs(self, valid_df: DataFrame) -> dict[Table | VersionedTable, DataFrame]:
        """Map each output table to the rows to write to it."""

    def _first_deliveries(self, batch_df: DataFrame) -> DataFrame:
        """Drop already processed messages. ``seq`` increases, so Parquet statistics prune the scan to recent files."""
        # Each topic has its own offsets. Unknown topics share one range, which keeps the predicate small.
        known_topic = F.when(F.col("topic").isin(*self._topics), F.col("topic"))
        in_range = F.lit(False)
        for topic, min_seq, max_seq in (
            batch_df.groupBy(known_topic).agg(F.min("seq"), F.max("seq")).collect()
        ):
            same_topic = (
                ~F.col("topic").isin(*self._topics)
                if topic is None
                else F.col("topic") == topic
            )
            in_range |= same_topic & F.col("seq").between(min_seq, max_seq)
        return batch_df.join(
            self._seen.read().filter(in_range), ["topic", "seq"], "left_anti"
        )


class EventDecoder(_BaseDecoder):
    """Decodes event messages into one typed log per event type, which downstream jobs can read as a stream.

    ``event_types`` restricts the job to a subset of ``orders``, ``statuses`` and ``pings``; by default it reads
    everything and quarantines messages from unknown topics. With ``strict``, malformed JSON fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        event_types: Sequence[str] | None = None,
        topics: EventTopics = EventTopics(),
        strict: bool = False,
    ):
        super().__init__(spark, root, event_types, topics, strict)
        self.logs = {
            event_type: LogTable(
                spark, f"{root}/{event_type}", _DECODED_SCHEMAS[event_type]
            )
            for event_type in event_types or _DECODED_SCHEMAS
        }

    def _outputs(self, valid_df: DataFrame) -> dict[Table | VersionedTable, DataFrame]:
        return {
            log: valid_df.filter(F.col("topic") == getattr(self._topics, event_type))
            for event_type, log in self.logs.items()
        }


class PingDecoder(_BaseDecoder):
    """Decodes the courier topic directly into a table of each order's current position and position history."""

    def __init__(
        self, spark: SparkSession, root: str, topic: str = "pings", strict: bool = False
    ):
        super().__init__(spark, root, ["pings"], EventTopics(pings=topic), strict)
        self.positions = VersionedTable(
            spark,
            f"{root}/positions",
            schemas.DELIVERY_STATUSES_SCHEMA,
            POSITION_VERSION_COLUMNS,
        )

    def _outputs(self, valid_df: DataFrame) -> dict[Table | VersionedTable, DataFrame]:
        return {self.positions: build_position_rows(valid_df)}
