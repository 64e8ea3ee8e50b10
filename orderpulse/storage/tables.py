"""Idempotent ``foreachBatch`` sinks on plain Parquet.

Each micro-batch is written to one folder named after its batch id, so a batch replayed after a crash is
skipped if its folder exists. Keyed tables are merge-on-read: they store only the keys that a batch changed,
which makes the cost of a write independent of the table size. Consecutive small folders are periodically
compacted into one. Only one process may write to a table.
"""

import copy
import math
import threading
from collections.abc import Sequence
from typing import NamedTuple, Self
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.functions.times import DAY, TimestampLike, to_micros, to_utc_date
from orderpulse.operators.latest import get_latest_by_key
from orderpulse.settings import preferred_settings, get_trigger_limits
from orderpulse.storage import folders

_BATCH_PREFIX = "batch="
_DATE_PREFIX = "event_date="
_FAN_IN = 16
# A table's first batch is usually a large backlog, so it starts at a higher level to avoid compaction with small ones.
_BACKLOG_LEVEL = 2

# Inclusive (start, end) bounds; None means unbounded on that side.
_TimeRange = tuple[TimestampLike | None, TimestampLike | None]


class _Part(NamedTuple):
    """A folder holding batches ``first`` to ``last`` at compaction level ``level``.

    Expiring rows adds a ``revision``, which holds only the retained rows of the ``cut_day`` partition. Later
    partitions are still read from the original folder; earlier ones are no longer read.
    """

    first: int
    last: int
    level: int = 0
    revision: int = 0
    cut_day: int | None = None

    @property
    def label(self) -> str:
        return "_".join(str(value) for value in self if value is not None)

    @property
    def name(self) -> str:
        return _BATCH_PREFIX + self.label

    @property
    def original(self) -> "_Part":
        return _Part(self.first, self.last, self.level)


class Table:
    """An append-only table.

    With a ``time_column`` it is partitioned by UTC date and its files are sorted by ``sort_by`` (default: that
    column), so time-range reads benefit from both partition pruning and row group skipping.
    """

    # Appended rows are compacted at most twice; larger folders would not make reads any faster.
    _max_level: float = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.time_column = time_column
        self._sort_by = list(sort_by) or [time_column]
        self._frozen_parts: list[_Part] | None = None
        self._changing = threading.Lock()

    def create(self) -> None:
        """Create the table if it is missing; fail if it was created with another schema."""
        schema_json = self.schema.json()
        if (
            folders.get_or_create_text(
                self.spark, self.path, "_schema.json", schema_json
            )
            != schema_json
        ):
            raise ValueError(f"{self.path} holds a table with another schema")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch, unless it has already been written. Batch ids must be increasing."""
        with self._changing:
            parts = self._live_parts()
            if not parts or batch_id > parts[-1].last:
                self._compact(parts)
                self._store(
                    self._prepare(df, batch_id),
                    _Part(batch_id, batch_id, 0 if parts else _BACKLOG_LEVEL),
                )

    def read(
        self, since: TimestampLike | None = None, until: TimestampLike | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table, optionally only from ``since`` to ``until`` (inclusive).

        Later writes do not affect the DataFrame. It stays readable for 16 more batches, or until rows expire.
        """
        return self.read_spans([(since, until)])

    def read_spans(self, time_ranges: Sequence[_TimeRange]) -> DataFrame:
        """Like :meth:`read`, but for multiple time ranges, skipping the gaps between them."""
        parts = self._live_parts()
        df = self._scan(parts, time_ranges)
        return self._combine(df) if len(parts) > 1 else df

    def frozen(self, before_batch: float = math.inf) -> Self:
        """Return a snapshot for reading, pinned to the table's current state or its state before the current batch."""
        snapshot = copy.copy(self)
        snapshot._frozen_parts = [
            part for part in self._parts() if part.last < before_batch
        ]
        return snapshot

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the batch currently being processed."""
        return self._scan(
            [part for part in self._live_parts() if part.first == part.last == batch_id]
        )

    def last_batch(self) -> int | None:
        """Return the id of the last batch written, if any."""
        return max((part.last for part in self._parts()), default=None)

    def expire(self, cutoff: TimestampLike) -> None:
        """Drop rows with a timestamp before ``cutoff``.

        Earlier date partitions are dropped whole, later ones are untouched, and only the cutoff date is rewritten.
        Superseded folders are deleted if this process wrote them; :meth:`obsolete_folders` lists the others.
        """
        if self.time_column is None:
            raise ValueError(f"{self.path} has no time column to expire by")
        day = _to_epoch_day(cutoff)
        rest_of_day = [(cutoff, (day + 1) * to_micros(DAY) - 1)]
        with self._changing:
            for part in self._parts_with_rows_before(cutoff):
                self._store(
                    self._scan([part], rest_of_day),
                    part._replace(revision=part.revision + 1, cut_day=day),
                )
            self._remove_obsolete()
            self._remove_emptied()

    def obsolete_folders(self) -> list[str]:
        """List superseded folders that are no longer read, so an operator can clean them up."""
        live_parts = self._live_parts()
        originals = self._originals(live_parts)
        obsolete = [
            f"{self.path}/{part.name}"
            for part in self._parts()
            if part not in live_parts and part not in originals
        ]
        for original, cut_day in originals.items():
            partitions = self._date_folders(original)
            superseded = [
                folder for folder, day in partitions.items() if day <= cut_day
            ]
            obsolete += (
                superseded
                if len(superseded) < len(partitions)
                else [f"{self.path}/{original.name}"]
            )
        return sorted(obsolete)

    def _prepare(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self._combine(df.to(self.schema))

    def _combine(self, df: DataFrame) -> DataFrame:
        return df

    def _parts(self) -> list[_Part]:
        if self._frozen_parts is not None:
            return self._frozen_parts
        names = (
            name
            for name in folders.list_names(self.spark, self.path)
            if name.startswith(_BATCH_PREFIX)
        )
        return [
            _Part(*map(int, name.removeprefix(_BATCH_PREFIX).split("_")))
            for name in names
        ]

    def _live_parts(self) -> list[_Part]:
        """Return the parts that cover each batch exactly once, preferring wider batch ranges and later revisions."""
        live_parts: list[_Part] = []
        for part in sorted(
            self._parts(), key=lambda part: (part.first, -part.last, -part.revision)
        ):
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _originals(self, parts: Sequence[_Part]) -> dict[_Part, int]:
        """Map the original of each revised part, if it still exists, to the last day no longer read from it."""
        revised_parts = [part for part in parts if part.cut_day is not None]
        existing_parts = set(self._parts()) if revised_parts else set()
        return {
            part.original: part.cut_day
            for part in revised_parts
            if part.original in existing_parts
        }

    def _date_folders(self, part: _Part) -> dict[str, int]:
        """Map each of a part's date partition folders to its epoch day."""
        folder = f"{self.path}/{part.name}"
        return {
            f"{folder}/{name}": int(
                np.datetime64(unquote(name.removeprefix(_DATE_PREFIX)), "D").astype(int)
            )
            for name in folders.list_names(self.spark, folder)
            if name.startswith(_DATE_PREFIX)
        }

    def _parts_with_rows_before(self, cutoff: TimestampLike) -> list[_Part]:
        parts = self._live_parts()
        if not parts:
            return []
        expired_df = self._files(parts).filter(
            self._within([(None, to_micros(cutoff) - 1)], with_dates=True)
        )
        labels = {row.batch for row in expired_df.select("batch").distinct().collect()}
        return [
            part
            for part in parts
            if part.label in labels or part.original.label in labels
        ]

    def _files(self, parts: Sequence[_Part]) -> DataFrame:
        schema = (
            StructType(list(self.schema.fields))
            .add("batch", "string")
            .add("event_date", "date")
        )
        originals = self._originals(parts)
        paths = [
            f"{folders.escape_glob(self.path)}/{part.name}"
            for part in [*parts, *originals]
        ]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if not originals:
            return df
        predicates = (
            f"(batch != '{part.label}' OR unix_date(event_date) > {day})"
            for part, day in originals.items()
        )
        return df.filter(" AND ".join(predicates))

    def _scan(
        self,
        parts: Sequence[_Part],
        time_ranges: Sequence[_TimeRange] = ((None, None),),
    ) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self._files(parts)
            .filter(self._within(time_ranges, with_dates=True))
            .drop("batch", "event_date")
        )

    def _within(
        self, time_ranges: Sequence[_TimeRange], *, with_dates: bool = False
    ) -> str:
        """Build a SQL predicate matching any of the time ranges; ``with_dates`` also filters the partition column."""

        def bound_sql(operator: str, ts: TimestampLike | None) -> str:
            if ts is None:
                return "true"
            predicate = (
                f"{self.time_column} {operator} timestamp_micros({to_micros(ts)})"
            )
            return (
                f"{predicate} AND event_date {operator} date_from_unix_date({_to_epoch_day(ts)})"
                if with_dates
                else predicate
            )

        return (
            " OR ".join(
                f"{bound_sql('>=', since)} AND {bound_sql('<=', until)}"
                for since, until in time_ranges
            )
            or "false"
        )

    def _store(self, df: DataFrame, part: _Part) -> None:
        partition_columns = []
        if self.time_column:
            partition_columns = ["event_date"]
            df = df.withColumn("event_date", to_utc_date(self.time_column))
            df = df.sortWithinPartitions("event_date", *self._sort_by)
        with preferred_settings(df.sparkSession), folders.staged(
            self.spark, self.path, part.name
        ) as staging_path:
            df.write.parquet(staging_path, partitionBy=partition_columns)

    def _compact(self, parts: Sequence[_Part]) -> None:
        """Compact the last 16 parts into one part of the next level whenever they all have the same level."""
        candidates = parts[-_FAN_IN:]
        if (
            len(candidates) == _FAN_IN
            and candidates[0].level == candidates[-1].level < self._max_level
        ):
            if candidates[0].level == 0:
                # Cleanup of the previous compaction is deferred until now to give in-flight readers time to finish.
                self._remove_obsolete()
            compacted_part = _Part(
                candidates[0].first, candidates[-1].last, candidates[0].level + 1
            )
            self._store(self._combine(self._scan(candidates)), compacted_part)
            self._compact([*parts[:-_FAN_IN], compacted_part])

    def _remove_obsolete(self) -> None:
        for folder in self.obsolete_folders():
            folders.remove_if_owned(self.spark, folder)

    def _remove_emptied(self) -> None:
        """Delete empty revisions that shadow no other part. The last part is kept, as it records the last batch id."""
        live_parts = self._live_parts()
        shadowed_parts = set(self._parts()) - set(live_parts)
        for part in live_parts[:-1]:
            shadows_other_part = any(
                part.first <= other.first <= part.last for other in shadowed_parts
            )
            if (
                part.revision
                and not shadows_other_part
                and not self._date_folders(part)
            ):
                folders.remove_if_owned(self.spark, f"{self.path}/{part.name}")


class LogTable(Table):
    """An append-only table that other jobs consume as a stream, and which is therefore never compacted."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        part = _Part(batch_id, batch_id)
        if not folders.exists(self.spark, f"{self.path}/{part.name}"):
            self._store(self._prepare(df, batch_id), part)

    def read_batches(self, first: int, last: int) -> DataFrame:
        """Read the rows written by batches ``first`` to ``last`` (inclusive)."""
        return self._scan(
            [part for part in self._live_parts() if first <= part.first <= last]
        )

    def trim(self) -> None:
        """Delete the batches this process wrote. Call when the writer is idle and all readers have caught up."""
        for part in self._parts():
            folders.remove_if_owned(self.spark, f"{self.path}/{part.name}")

    def stream(self) -> DataFrame:
        """Read the table as a stream, starting from its first batch."""
        reader = self.spark.readStream.schema(self.schema).options(
            **get_trigger_limits(self.spark)
        )
        return reader.parquet(
            f"{folders.escape_glob(self.path)}/{_BATCH_PREFIX}*",
            recursiveFileLookup=True,
        )


class UpsertTable(Table):
    """A table that keeps the row with the greatest ``order`` values for each key, regardless of write order."""

    _max_level = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        keys: Sequence[str],
        order: Sequence[str],
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self._keys, self._order = keys, order

    def read_spans(self, time_ranges: Sequence[_TimeRange]) -> DataFrame:
        # A row after a range still supersedes rows within it, so the upper bounds cannot be pushed down to the scan.
        return (
            super()
            .read_spans([(since, None) for since, _ in time_ranges])
            .filter(self._within(time_ranges))
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return get_latest_by_key(df, self._keys, self._order)


class ResultTable(UpsertTable):
    """A table that keeps the row from the latest batch for each key. Keys must be unique within a batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        keys: Sequence[str],
        **layout,
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, batch_id bigint",
            keys=keys,
            order=["batch_id"],
            **layout,
        )

    def read_spans(self, time_ranges: Sequence[_TimeRange]) -> DataFrame:
        return super().read_spans(time_ranges).drop("batch_id")

    def _prepare(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id)).to(self.schema)


class CounterTable(Table):
    """A table of running totals per key. Writing a row adds its non-key columns to the stored totals."""

    _max_level = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        keys: Sequence[str],
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self._keys = keys

    def _combine(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in self.schema.names
            if name not in self._keys
        ]
        return df.groupBy(*self._keys).agg(*sum_exprs).to(self.schema)


def _to_epoch_day(ts: TimestampLike) -> int:
    return to_micros(ts) // to_micros(DAY)
