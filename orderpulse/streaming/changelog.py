"""Table replicas maintained from the database's change data capture (CDC) logs."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.sources.messages import QUARANTINE_SCHEMA, decode_catalog
from orderpulse.storage.tables import Table, UpsertTable
from orderpulse.streaming.job import StreamJob

_PRODUCT_FIELDS = (
    "name: string, description: string, category: string, price: double, image: string"
)
_USER_FIELDS = """first_name: string, last_name: string, email: string, residence: string, lat: decimal(10,8),
    lon: decimal(10,8), created_at: timestamp, updated_at: timestamp"""

# Snapshot rows sort before every log offset.
_SEED_SEQ = -(2**63)


class Replica(StreamJob):
    """Upserts CDC records (key, ``seq``, ``row_after``) into a table replica, keeping the highest ``seq`` per key.

    A null ``row_after`` deletes the row. The tombstone is retained, so an older change that arrives late or is
    redelivered cannot restore the row.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, key_type: str, fields: str
    ):
        super().__init__(spark, root)
        self._key = key
        self._change_schema = (
            f"{key} {key_type}, seq bigint, row_after struct<{fields}>"
        )
        self._rows = UpsertTable(
            spark, f"{root}/rows", self._change_schema, keys=[key], order=["seq"]
        )

    def seed(self, snapshot: DataFrame) -> Self:
        """Load an initial snapshot, whose rows are superseded by any change. Only the first call has an effect."""
        self._rows.write(
            snapshot.selectExpr(
                self._key, f"{_SEED_SEQ} AS seq", "struct(*) AS row_after"
            ),
            -1,
        )
        return self

    def plan(self, changes: DataFrame) -> DataFrame:
        return changes.select(self._key, "seq", "row_after")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.write(batch_df, batch_id)

    def current(self) -> DataFrame:
        """Return the non-deleted rows, each with the ``seq`` of its latest change (null for snapshot rows)."""
        active_df = self._rows.read().filter("row_after IS NOT NULL")
        return active_df.selectExpr(
            self._key, f"nullif(seq, {_SEED_SEQ}) AS seq", "row_after.*"
        )


class UserReplica(Replica):
    """Replica of the user accounts table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "user_id", "bigint", _USER_FIELDS)


class ProductReplica(Replica):
    """Replica of the product catalog."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "product_id", "string", _PRODUCT_FIELDS)


class CatalogDecoder(ProductReplica):
    """Replicates the catalog from raw CDC envelopes, logging valid changes and quarantining invalid ones."""

    reads_batch_repeatedly = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.changes = Table(
            spark, f"{root}/changes", f"{self._change_schema}, arrived_at timestamp"
        )
        self.quarantine = Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def plan(self, messages: DataFrame) -> DataFrame:
        return decode_catalog(messages)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("reason IS NULL")
        super().write(valid_df, batch_id)
        self.changes.write(valid_df, batch_id)
        self.quarantine.write(
            batch_df.filter("reason IS NOT NULL").withColumn(
                "topic", F.lit("products")
            ),
            batch_id,
        )
