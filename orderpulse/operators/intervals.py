"""Time interval operators: time ranges, interval joins and merging of adjacent intervals."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import floor_time, to_micros, shift_time
from orderpulse.operators.ordered import SLICE_COLUMN, repartition_like_scan
from orderpulse.operators.skew import HotKeys, salted_join

_MAX_TIME_RANGES = 128


class TimeSpan(NamedTuple):
    """The non-null count of a timestamp column, with its minimum and maximum in epoch microseconds."""

    rows: int
    first: int | None
    last: int | None


def get_time_span(df: DataFrame, time_col: str) -> TimeSpan:
    """Return the non-null count, minimum and maximum of a timestamp column."""
    micros_expr = f"unix_micros({time_col})"
    return TimeSpan(
        *df.selectExpr(
            f"count({micros_expr})", f"min({micros_expr})", f"max({micros_expr})"
        ).collect()[0]
    )


def get_covering_ranges(
    df: DataFrame,
    time_col: str,
    bucket_size: timedelta,
    margin: timedelta = timedelta(0),
) -> list[tuple[int, int]]:
    """Return disjoint ranges, in microseconds, that cover every timestamp in ``time_col`` padded by ``margin``.

    Ranges are computed per time bucket and merged where they overlap, so one old outlier does not extend a range
    over the whole history. The bucket size grows until at most 128 buckets remain.
    """
    micros_expr = f"unix_micros({time_col})"
    bucket_micros = to_micros(bucket_size)
    while True:
        buckets = df.filter(f"{time_col} IS NOT NULL").groupBy(
            F.expr(f"{micros_expr} - pmod({micros_expr}, {bucket_micros})")
        )
        bucket_bounds = buckets.agg(
            F.expr(f"min({micros_expr})"), F.expr(f"max({micros_expr})")
        ).take(_MAX_TIME_RANGES + 1)
        if len(bucket_bounds) <= _MAX_TIME_RANGES:
            break
        bucket_micros *= 16
    ranges: list[tuple[int, int]] = []
    for _, start, end in sorted(bucket_bounds):
        start = start - to_micros(margin)
        end = end + to_micros(margin)
        ranges.append(
            (ranges.pop()[0] if ranges and start <= ranges[-1][1] else start, end)
        )
    return ranges


def interval_semi_join(
    left_df: DataFrame, right_df: DataFrame, hot_keys: HotKeys, tolerance: timedelta
) -> DataFrame:
    """Return left rows that have a right row with the same join keys and a ``ts`` within ``tolerance``, inclusive."""
    return _interval_join(left_df, right_df, hot_keys, tolerance, "left_semi")


def interval_anti_join(
    left_df: DataFrame, right_df: DataFrame, hot_keys: HotKeys, tolerance: timedelta
) -> DataFrame:
    """Return the left rows that :func:`interval_semi_join` excludes."""
    return _interval_join(left_df, right_df, hot_keys, tolerance, "left_anti")


def _interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    hot_keys: HotKeys,
    tolerance: timedelta,
    how: str,
) -> DataFrame:
    # Right rows at most twice the tolerance apart match one contiguous time range. Pre-aggregate them to one row
    # per key and bucket of that size, so left rows are never compared with individual right rows.
    ranges_df = right_df.groupBy(
        *hot_keys.keys, floor_time("ts", 2 * tolerance).alias("_bucket")
    ).agg(
        shift_time("min(ts)", -tolerance).alias("_reach_from"),
        shift_time("max(ts)", tolerance).alias("_reach_to"),
    )
    return salted_join(
        left_df,
        ranges_df,
        hot_keys,
        how,
        F.expr("ts >= _reach_from AND ts <= _reach_to"),
    )


def merge_adjacent_intervals(
    intervals_df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Merge each run of intervals in which one ends exactly where the next starts.

    Intervals must not overlap within a key. The input needs ``started_at``, ``ended_at`` and the ``slice_no``
    assigned by an ordered scan; a key's last interval may have a null end. The result contains the keys,
    ``started_at``, ``ended_at`` and one column per entry in ``measures``, which maps a column name to a SQL
    aggregate of that column. Aggregates must support re-aggregation of partial results, as a sum does.

    Runs are merged within each slice first. Only a slice's first and last runs can cross a slice boundary, so
    the second pass groups at most two rows per slice of a key. Both passes use the same parallelism as the scan.
    """
    slice_runs_df = _merge_runs(intervals_df, [*keys, SLICE_COLUMN], measures)
    slice_window = f"OVER (PARTITION BY {', '.join(keys)}, {SLICE_COLUMN})"
    is_boundary_run = f"started_at IN (min(started_at) {slice_window}, max(started_at) {slice_window})"
    tagged_df = slice_runs_df.withColumn(
        "_inner_run", F.expr(f"IF({is_boundary_run}, NULL, started_at)")
    )
    merge_keys = [*keys, "_inner_run"]
    return _merge_runs(
        repartition_like_scan(tagged_df, merge_keys), merge_keys, measures
    ).drop("_inner_run")


def _merge_runs(
    intervals_df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    # Gaps and islands: the start minus the total preceding duration is constant within a run and grows at each gap.
    preceding_duration = f"""sum(unix_micros(ended_at) - unix_micros(started_at)) OVER (
        PARTITION BY {', '.join(keys)} ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    agg_exprs = {
        "started_at": "min(started_at)",
        "ended_at": "max_by(ended_at, started_at)",
        **measures,
    }
    return (
        intervals_df.withColumn(
            "_run",
            F.expr(f"unix_micros(started_at) - coalesce({preceding_duration}, 0)"),
        )
        .groupBy(*keys, "_run")
        .agg(
            *(F.expr(f"{aggregate} AS {name}") for name, aggregate in agg_exprs.items())
        )
        .drop("_run")
    )
