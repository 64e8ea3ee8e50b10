"""Distributed Douglas-Peucker line simplification."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.skew import lookup_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

# Real tracks never recurse this deep. From this depth on, a pathological line that splits off one point per level is
# split at the farthest point of its middle half instead, which still satisfies the tolerance.
_MAX_UNBALANCED_DEPTH = 48


def simplify_lines(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    x: str,
    y: str,
    tolerance: float,
    max_task_points: int = 50_000,
) -> DataFrame:
    """Simplify each line so that every dropped point is within ``tolerance`` of the simplified line.

    A line consists of the points with equal ``keys``, sorted by the integer column ``order``, which must be unique
    within the line. Endpoints are always kept. Segments with more than ``max_task_points`` points are split by Spark,
    one recursion level per pass, and the rest are simplified within a task, so the result does not depend on the
    partitioning.
    """
    segment_keys = [*keys, "_from"]
    segments_df = _split_long_segments(
        df, keys, order, x, y, tolerance, max_task_points
    )
    is_line_start = f"row_number() OVER (PARTITION BY {', '.join(segment_keys)} ORDER BY {order}) = 1"
    lines_df = segments_df.withColumn(
        "_starts_line", F.expr(is_line_start)
    ).sortWithinPartitions(*segment_keys, order)

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_line(batches):
            keep_mask = _douglas_peucker(
                *(table[col].to_numpy() for col in (x, y, "_starts_line")), tolerance
            )
            yield from table.drop_columns("_starts_line").filter(keep_mask).to_batches()

    # A split point ends one segment and starts the next, so drop the duplicate from the second.
    return (
        lines_df.mapInArrow(simplify_partition, segments_df.schema)
        .filter(f"{order} != _from")
        .select(*df.columns)
    )


def _split_long_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    x: str,
    y: str,
    tolerance: float,
    max_task_points: int,
) -> DataFrame:
    """Split lines into segments of at most ``max_task_points`` points, keyed by starting split point in ``_from``."""
    segment_keys = [*keys, "_from"]
    point_struct = f"struct({order} AS at, {x} AS x, {y} AS y)"
    endpoint_aggs = (
        F.expr(f"min({point_struct}) AS _a"),
        F.expr(f"max({point_struct}) AS _b"),
    )
    pending_df = df.withColumn("_from", F.lit(-(2**63)))
    finished_dfs = []
    for depth in count():
        pending_df = materialize(pending_df, "segments")
        long_keys_df = materialize(
            pending_df.groupBy(*segment_keys)
            .count()
            .filter(f"count > {max_task_points}")
            .drop("count"),
            "long",
        )
        if long_keys_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, pending_df)
        finished_dfs.append(
            lookup_join(pending_df, long_keys_df, segment_keys, [order], "left_anti")
        )
        long_df = lookup_join(
            pending_df, long_keys_df, segment_keys, [order], "left_semi"
        )
        long_df = lookup_join(
            long_df,
            materialize(long_df.groupBy(*segment_keys).agg(*endpoint_aggs), "ends"),
            segment_keys,
            [order],
        )

        midpoint_offset = F.expr(f"abs(({order} - _a.at) / (_b.at - _a.at) - 0.5)")
        is_endpoint = F.expr(f"{order} IN (_a.at, _b.at)")
        distance = _distance_to_chord(x, y)
        candidate_distance = (
            distance
            if depth < _MAX_UNBALANCED_DEPTH
            else F.when(midpoint_offset <= 0.25, distance)
        )
        farthest = F.max(
            F.struct(~is_endpoint, candidate_distance, -midpoint_offset, order)
        )[order]
        splits_df = long_df.groupBy(*segment_keys).agg(
            F.when(F.max(distance) > _tighten_tolerance(tolerance), farthest).alias(
                "_split"
            )
        )
        segment_ids = f"IF({order} > _split, array(_split), IF({order} = _split, array(_from, _split), array(_from)))"
        pending_df = (
            lookup_join(
                long_df, materialize(splits_df, "splits"), segment_keys, [order]
            )
            .filter(F.isnotnull("_split") | is_endpoint)
            .select(*df.columns, F.expr(f"explode({segment_ids}) AS _from"))
        )


def _distance_to_chord(x: str, y: str) -> Column:
    dx = "(_b.x - _a.x)"
    dy = "(_b.y - _a.y)"
    px = f"({x} - _a.x)"
    py = f"({y} - _a.y)"
    projection = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    return F.expr(f"hypot({px} - {projection} * {dx}, {py} - {projection} * {dy})")


def _tighten_tolerance(tolerance: float) -> float:
    """Reduce the tolerance slightly so borderline points are kept and the guarantee holds despite rounding errors."""
    return tolerance * (1 - 1e-9)


def _rebatch_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that contain only complete lines."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_start = np.flatnonzero(table["_starts_line"].to_numpy()).max(initial=0)
        if last_start:
            yield table.slice(0, last_start)
        buffered = table.slice(last_start).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, is_line_start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep, splitting segments at their farthest point one recursion level per pass."""
    points = x + 1j * y
    keep_mask = is_line_start | np.roll(is_line_start, -1)
    keep_mask[[0, -1]] = True
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, pending)
        distance = _distance_to_segment(
            points[pending],
            points[anchors[segment_ids - 1]],
            points[anchors[segment_ids]],
        )
        _, offsets, counts = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        max_distance = np.repeat(np.maximum.reduceat(distance, offsets), counts)
        needs_split = max_distance > _tighten_tolerance(tolerance)
        # Break distance ties by taking the middle point, which keeps the recursion shallow on a zigzag.
        ties = np.flatnonzero(needs_split & (distance == max_distance))
        _, offsets, counts = np.unique(
            segment_ids[ties], return_index=True, return_counts=True
        )
        keep_mask[pending[ties[offsets + (counts - 1) // 2]]] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return keep_mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction = end - start
    projection = ((point - start) / np.where(direction == 0, 1, direction)).real.clip(
        0, 1
    )
    return np.abs(point - start - projection * direction)
