"""Skew-resistant window functions for groups of any size.

A Spark window sorts an entire group in one task. This module range-partitions each hot group into slices at
estimated quantiles of its sort order and runs the window per slice. State needed from other slices of the group
(the row before the boundary, the running total) is aggregated to one row per slice and broadcast back. The
result is identical to that of a plain window, which is all that runs when there are no hot groups.

Spark sizes shuffle tasks by compressed bytes and caps their number at the shuffle partition count. A large scan
derives the task count from its row count instead, so the rows sorted per task do not grow with the input.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.skew import HotKeys, probe, get_sample_rate
from orderpulse.settings import get_rows_per_task, get_shuffle_partitions

SLICE_COLUMN = "slice_no"

_NUM_TASKS_METADATA_KEY = "tasks"
_SAMPLES_PER_SLICE = 24
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class ScanFunction:
    """A window function decomposed so that it can be evaluated per slice.

    ``function`` is applied twice: to ``value`` over the rows of a slice, and to each slice's ``summary`` over
    the slices of the group. ``merge`` combines those two results, in that order.
    """

    value: str
    function: str
    frame: str
    summary: str
    merge: str

    @property
    def frame_across_slices(self) -> str:
        """Window frame over slice summaries. Cumulative frames exclude the current slice, which is already counted."""
        return _PRECEDING_FRAME if self.frame == _CUMULATIVE_FRAME else self.frame


def lag(value: str) -> ScanFunction:
    """Return the previous row's value, or null for the first row of a group. ``value`` must be non-null."""
    return ScanFunction(
        value, "lag", "", "max_by({value}, {position})", "coalesce({0}, {1})"
    )


def lead(value: str) -> ScanFunction:
    """Return the next row's value, or null for the last row of a group. ``value`` must be non-null."""
    return ScanFunction(
        value, "lead", "", "min_by({value}, {position})", "coalesce({0}, {1})"
    )


def running_sum(value: str) -> ScanFunction:
    """Return the cumulative sum up to and including the current row. ``value`` must be non-null."""
    return ScanFunction(
        value, "sum", _CUMULATIVE_FRAME, "sum({value})", "{0} + coalesce({1}, 0)"
    )


def row_number() -> ScanFunction:
    """Return the 1-based row number within the group."""
    return running_sum("1L")


def running_max(value: str) -> ScanFunction:
    """Return the maximum non-null value up to and including the current row."""
    return ScanFunction(
        value, "max", _CUMULATIVE_FRAME, "max({value})", "greatest({0}, {1})"
    )


def max_before(value: str) -> ScanFunction:
    """Return the maximum non-null value of the preceding rows."""
    return ScanFunction(
        value, "max", _PRECEDING_FRAME, "max({value})", "greatest({0}, {1})"
    )


def group_sum(value: str) -> ScanFunction:
    """Return the sum over the entire group."""
    return ScanFunction(
        value, "sum", _UNBOUNDED_FRAME, "sum({value})", "coalesce({1}, {0})"
    )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Without keys, all rows form one group.

    ``order`` must be unique within a group. Slice boundaries are estimated from ``reference_df``, which can be
    the DataFrame to scan or a cheaper one with a similar distribution; ``row_id`` lists columns of it that
    identify a row and need no parsing. Groups with fewer than ``min_rows`` rows are never split.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] | None = None,
        min_rows: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        spark = reference_df.sparkSession
        self._probe_rate = get_sample_rate(spark, min_rows)
        row_id = row_id or [*keys, *order]
        projected_df = reference_df.select(*dict.fromkeys([*keys, *order, *row_id]))
        # Cache the sample so hot key detection and boundary estimation share one pass over the input.
        sample_df = probe(projected_df, row_id, self._probe_rate).persist()
        try:
            self._hot = HotKeys.find(sample_df, keys, row_id, min_rows)
            self._tasks = _estimate_num_tasks(spark, self._hot.total_rows)
            if self._tasks and self._tasks > get_shuffle_partitions(spark):
                self._hot = HotKeys.find(sample_df, keys, row_id, min_rows, self._tasks)
            self._cuts = self._find_cuts(sample_df) if self._hot.pieces else []
        finally:
            sample_df.unpersist()

    def scan(self, df: DataFrame, **scans: ScanFunction) -> DataFrame:
        """Add one column per scan function, plus ``slice_no``, which increases with each group's sort order."""
        row_window = _window([*self._keys, SLICE_COLUMN], self._order)
        sliced_df = self._with_slice(df)
        scanned_df = self._spread(sliced_df).selectExpr(
            "*",
            *(
                f"{s.function}({s.value}) OVER ({row_window} {s.frame}) AS {name}"
                for name, s in scans.items()
            ),
        )
        if not self._hot.pieces:
            return scanned_df
        # Safe to broadcast: one row per slice, and the slice count is bounded by the task count, not the row count.
        carry_df = F.broadcast(self._carried(sliced_df, scans))
        join_condition = " AND ".join(
            f"{key} <=> _carried_{key}" for key in [*self._keys, SLICE_COLUMN]
        )
        merge_exprs = (
            f"{s.merge.format(name, f'_carried_{name}')} AS {name}"
            for name, s in scans.items()
        )
        return scanned_df.join(carry_df, F.expr(join_condition), "left").selectExpr(
            *sliced_df.columns, *merge_exprs
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        if self._tasks and self._cuts:
            return repartition_like_scan(
                df.withMetadata(SLICE_COLUMN, {_NUM_TASKS_METADATA_KEY: self._tasks}),
                [*self._keys, SLICE_COLUMN],
            )
        # Partition unsplit groups by their keys only, so later passes can reuse the partitioning.
        return (
            df.repartition(self._tasks, *self._keys)
            if self._tasks and self._keys
            else df
        )

    def _carried(
        self, sliced_df: DataFrame, scans: dict[str, ScanFunction]
    ) -> DataFrame:
        sort_key = f"struct({', '.join(self._order)})"
        summary_exprs = [
            F.expr(f"{s.summary.format(value=s.value, position=sort_key)} AS {name}")
            for name, s in scans.items()
        ]
        summary_window = _window(self._keys, [SLICE_COLUMN])
        carry_exprs = (
            f"{s.function}({name}) OVER ({summary_window} {s.frame_across_slices}) AS _carried_{name}"
            for name, s in scans.items()
        )
        return (
            sliced_df.filter(self._hot.is_hot)
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(*summary_exprs)
            .selectExpr(
                *(f"{key} AS _carried_{key}" for key in [*self._keys, SLICE_COLUMN]),
                *carry_exprs,
            )
        )

    def _find_cuts(self, sample_df: DataFrame) -> list[Column]:
        """Return evenly spaced boundaries from the sorted sample, as one literal array per binary search tree level."""
        hot_keys = self._hot
        stride = max(
            1, min(_SAMPLES_PER_SLICE, int(hot_keys.rows_per_piece * self._probe_rate))
        )
        bounds_df = (
            probe(
                sample_df.filter(hot_keys.is_hot),
                hot_keys.row_id,
                stride / hot_keys.rows_per_piece,
            )
            .selectExpr(f"{self._place} AS place")
            # Cap at twice the expected sample size to protect the single task below if the estimate is far off.
            .limit(2 * stride * sum(hot_keys.pieces.values()))
            .selectExpr(
                f"filter(sort_array(collect_list(place)), (p, i) -> pmod(i + 1, {stride}) = 0) AS cuts"
            )
        )
        # Use literals so the boundaries stay the same across plan re-evaluations and task retries.
        ((bounds_json,),) = bounds_df.select(F.to_json("cuts", _JSON_OPTIONS)).collect()
        bounds = json.loads(bounds_json)
        levels = (
            bounds[2**depth - 1 :: 2 ** (depth + 1)]
            for depth in reversed(range(len(bounds).bit_length()))
        )
        return [
            F.from_json(
                F.lit(json.dumps(level)),
                bounds_df.schema["cuts"].dataType,
                _JSON_OPTIONS,
            )
            for level in levels
        ]

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slices by binary search over the boundaries. One projection per level keeps the search in codegen."""
        sliced_df = df.selectExpr(
            "*",
            f"IF({self._hot.is_hot}, {self._place}, NULL) AS _place",
            f"0 AS {SLICE_COLUMN}",
        )
        for level in self._cuts:
            sliced_df = sliced_df.withColumn("_cut", F.get(level, SLICE_COLUMN))
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN, F.expr(f"2 * {SLICE_COLUMN} + IF(_cut < _place, 1, 0)")
            )
        return sliced_df.drop("_place", "_cut")

    @property
    def _place(self) -> str:
        return f"struct({self._hot.key_hash} AS key_hash, {', '.join(self._order)})"


def repartition_like_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, using the task count chosen by the scan that added ``slice_no``.

    The count is stored in that column's metadata. Small scans and scans that split no groups do not set it,
    in which case the DataFrame is returned unchanged.
    """
    num_tasks = df.schema[SLICE_COLUMN].metadata.get(_NUM_TASKS_METADATA_KEY)
    return df.repartition(num_tasks, *keys) if num_tasks and keys else df


def _estimate_num_tasks(spark: SparkSession, num_rows: float) -> int | None:
    """Return the task count for sorting ``num_rows`` rows, or None if the minimum Spark would choose is enough."""
    min_tasks = math.ceil(num_rows / get_rows_per_task(spark))
    partitions = get_shuffle_partitions(spark)
    return (
        max(min_tasks, partitions)
        if min_tasks > min(partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def _window(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"
