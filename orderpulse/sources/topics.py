"""Topics of keyed JSON messages, backed by files or a Kafka cluster.

A message has ``msg_key``, ``msg_value`` and ``headers``. The headers identify the input rows it was derived from.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.settings import get_trigger_limits
from orderpulse.storage import folders

MESSAGE_SCHEMA = "msg_key string, msg_value string, headers map<string, bigint>"

_MAX_KAFKA_PARTITIONS = 2**14


def to_messages(df: DataFrame, key: str, value: Column, **headers: str) -> DataFrame:
    """Build one message per row. ``value`` is a struct serialized to JSON with nulls; key and headers are SQL."""
    header_entries = ", ".join(
        f"'{name}', bigint({value_sql})" for name, value_sql in headers.items()
    )
    return df.select(
        F.expr(f"string({key}) AS msg_key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("msg_value"),
        F.expr(f"cast(map({header_entries}) AS map<string, bigint>) AS headers"),
    )


def from_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages published by this library into their key, raw value, headers and JSON fields."""
    body = F.from_json("msg_value", schema, {"mode": "FAILFAST"})
    return messages_df.withColumn("body", F.explode(F.array(body))).select(
        "msg_key", "msg_value", "headers", "body.*"
    )


class Topic(Protocol):
    """The topic interface used by the streaming jobs."""

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Append messages. ``label`` identifies the batch and stays the same when it is retried after a crash."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


class FileTopic:
    """A file-backed topic. Publishing is exactly-once: a batch whose label already exists is skipped."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def labels(self) -> list[str]:
        """Return the labels of all published batches."""
        names = folders.list_names(self.spark, self.path)
        return [
            name.removeprefix("sent-") for name in names if name.startswith("sent-")
        ]

    def publish(self, messages_df: DataFrame, label: str) -> None:
        if not folders.exists(self.spark, f"{self.path}/sent-{label}"):
            with folders.staged(self.spark, self.path, f"sent-{label}") as staging_path:
                messages_df.write.parquet(staging_path)

    def read(self) -> DataFrame:
        if not self.labels():
            return self.spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._deliveries)

    def read_delivery(self, label: str) -> DataFrame:
        """Read the messages published under ``label``."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            folders.escape_glob(f"{self.path}/sent-{label}")
        )

    def trim(self) -> None:
        """Delete the batches this process published. Call when the writer is idle and all readers have caught up."""
        for label in self.labels():
            folders.remove_if_owned(self.spark, f"{self.path}/sent-{label}")

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**get_trigger_limits(self.spark))
            .parquet(self._deliveries)
        )

    @property
    def _deliveries(self) -> str:
        return f"{folders.escape_glob(self.path)}/sent-*"


class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    Spark's Kafka sink is at-least-once, so a consumer may see duplicates after a crash. Duplicates have
    identical headers. Reads also return ``topic``, ``seq`` and ``arrived_at``, as the decoders expect.
    """

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ):
        self.spark = spark
        self.name = name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "includeHeaders": "true",
            **options,
        }

    def publish(self, messages_df: DataFrame, label: str) -> None:
        to_kafka_records(messages_df).write.save(
            format="kafka", mode="append", topic=self.name, **self._options
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._subscription)
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self._subscription)
        )

    @property
    def _subscription(self) -> dict[str, str]:
        return {"subscribe": self.name, "startingOffsets": "earliest", **self._options}


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects."""
    return messages_df.selectExpr(
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        "transform(map_entries(headers), h -> struct(h.key AS key, binary(string(h.value)) AS value)) AS headers",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. ``seq`` is unique per topic and increases within a partition."""
    deduplicated_headers = (
        "filter(headers, (h, i) -> array_position(headers.key, h.key) = i + 1)"
    )
    return records_df.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS seq",
        "topic",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        f"transform_values(map_from_entries({deduplicated_headers}), (k, v) -> try_cast(string(v) AS bigint)) AS headers",
        "timestamp AS arrived_at",
    )
