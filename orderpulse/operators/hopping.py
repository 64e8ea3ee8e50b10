"""Hopping windows with a grace period evaluated per row.

Spark's ``window(ts, size, slide)`` duplicates every row into each of its windows: 60 times for a one-minute window
with a one-second slide. This module pre-aggregates rows by the range of windows they contribute to and explodes
only those partial sums, so the fan-out scales with the time span rather than the row count.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import (
    TimestampLike,
    timestamp_literal,
    to_micros,
    shift_time,
)
from orderpulse.operators.ordered import SLICE_COLUMN, OrderedGroups, running_max
from orderpulse.settings import get_hot_key_min_rows


def with_stream_time(
    events_df: DataFrame,
    min_stream_time: TimestampLike | None = None,
    row_count: int | None = None,
    **extra_max_cols: str,
) -> DataFrame:
    """Add ``stream_time``, the running maximum of ``ts`` in ``seq`` order, bounded below by ``min_stream_time``.

    A watermark advances once per micro-batch, so the rows it drops depend on batch boundaries. Stream time
    advances with every row. Pass ``row_count``, if known, to skip slicing for small batches.
    Each extra ``name=column`` keyword adds the running maximum of ``column`` as ``name``.
    """
    max_cols = {"stream_time": "ts", **extra_max_cols}
    if row_count is not None and row_count < get_hot_key_min_rows(
        events_df.sparkSession
    ):
        # All rows share one partition; the dummy key avoids Spark's unpartitioned window warning on every batch.
        over_clause = "OVER (PARTITION BY isnull(seq) ORDER BY seq)"
        result_df = events_df.selectExpr(
            "*",
            *(
                f"max({column}) {over_clause} AS {name}"
                for name, column in max_cols.items()
            ),
        )
    else:
        scans = {name: running_max(column) for name, column in max_cols.items()}
        result_df = (
            OrderedGroups(events_df, [], ["seq"])
            .scan(events_df, **scans)
            .drop(SLICE_COLUMN)
        )
    if min_stream_time is None:
        return result_df
    return result_df.withColumn(
        "stream_time", F.greatest("stream_time", timestamp_literal(min_stream_time))
    )


@dataclass(frozen=True)
class HoppingWindows:
    """Windows of length ``size`` that start every ``advance`` and close ``grace`` after their end."""

    size: timedelta = timedelta(seconds=60)
    advance: timedelta = timedelta(seconds=1)
    grace: timedelta = timedelta(seconds=60)

    def __post_init__(self):
        if not timedelta(0) < self.advance <= self.size or self.grace < timedelta(0):
            raise ValueError(
                "windows need 0 < advance <= size and a grace that is not negative"
            )

    def totals(
        self,
        events_df: DataFrame,
        sum_exprs: Mapping[str, str],
        *,
        drop_late: bool = False,
        not_before: str | None = None,
    ) -> DataFrame:
        """Return one row per non-empty window, with ``window_start``, ``window_end`` and the named sums.

        With ``drop_late``, events need a ``stream_time`` column and are excluded from windows closed by that time.
        If ``not_before`` names a timestamp column, events are also excluded from windows that start before it.
        """
        first_start = (
            f"greatest({self._first_holding}, {self._first_open})"
            if drop_late
            else self._first_holding
        )
        if not_before:
            first_start = f"greatest({first_start}, {self._start_after(not_before, timedelta(microseconds=1))})"
        panes_df = events_df.groupBy(
            F.expr(f"{first_start} AS first_start"),
            F.expr(f"{self._last_holding} AS last_start"),
        ).agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        window_starts = f"IF(first_start <= last_start, sequence(first_start, last_start, {to_micros(self.advance)}L), NULL)"
        return (
            panes_df.withColumn("start", F.expr(f"explode({window_starts})"))
            .groupBy(F.expr("timestamp_micros(start) AS window_start"))
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_exprs))
            .select(
                "window_start",
                shift_time("window_start", self.size).alias("window_end"),
                *sum_exprs,
            )
        )

    def missed(self) -> Column:
        """Count the windows containing a row's ``ts`` that were already closed at its ``stream_time``."""
        advance_micros = to_micros(self.advance)
        missed_upper_bound = (
            f"least({self._first_open}, {self._last_holding} + {advance_micros})"
        )
        return F.expr(
            f"int(greatest({missed_upper_bound} - {self._first_holding}, 0) DIV {advance_micros})"
        )

    @property
    def _last_holding(self) -> str:
        return self._start_after("ts", self.advance)

    @property
    def _first_holding(self) -> str:
        return self._start_after("ts", self.size)

    @property
    def _first_open(self) -> str:
        return self._start_after("stream_time", self.size + self.grace)

    def _start_after(self, time_col: str, lookback: timedelta) -> str:
        """Return SQL for the first window start, in microseconds, strictly after ``time_col - lookback``."""
        advance_micros = to_micros(self.advance)
        shifted_micros = (
            f"(unix_micros({time_col}) - {to_micros(lookback) - advance_micros})"
        )
        return f"({shifted_micros} - pmod({shifted_micros}, {advance_micros}))"
