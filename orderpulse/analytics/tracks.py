"""Courier trajectory analytics based on GPS position history.

An order's track is its positions in time order, deduplicated by keeping the highest ``seq`` per timestamp. A tracker
left running can heavily skew the data towards one order, so all sequential operations on tracks use sliced scans.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.domain import COURIER_SPEED_KMH
from orderpulse.functions.geo import great_circle_m, grid_cell
from orderpulse.functions.numbers import total
from orderpulse.functions.times import MINUTE, seconds_between
from orderpulse.operators.intervals import merge_adjacent_intervals
from orderpulse.operators.ordered import SLICE_COLUMN, OrderedGroups, lead, max_before
from orderpulse.operators.simplify import simplify_lines
from orderpulse.operators.spatial import AreaIndex
from orderpulse.operators.zones import find_connected_zones

SLOW_METRES_PER_SECOND = 1.0


def build_track_points(positions: DataFrame) -> DataFrame:
    """Return deduplicated track points with ``next_ts``, the timestamp of the next point."""
    gps_fixes = _select_gps_fixes(positions)
    with_next_ts = OrderedGroups(gps_fixes, ["order_id"], ["ts", "seq"], ["seq"]).scan(
        gps_fixes, next_ts=lead("ts")
    )
    return with_next_ts.filter("next_ts IS NULL OR next_ts > ts")


def build_track_legs(positions: DataFrame) -> DataFrame:
    """Return track points with the previous point (``before``) and the ``metres`` and ``seconds`` since that point."""
    # Sorting by descending seq puts the row to keep first within each timestamp, and the maximum over its preceding
    # rows is the previously kept point. A single sort therefore both deduplicates and pairs consecutive points.
    gps_fixes = _select_gps_fixes(positions).selectExpr("*", "~seq AS highest_first")
    groups = OrderedGroups(gps_fixes, ["order_id"], ["ts", "highest_first"], ["seq"])
    return (
        groups.scan(gps_fixes, before=max_before("struct(ts, seq, lat, lon)"))
        .filter("before IS NULL OR before.ts < ts")
        .withColumns(
            {
                "metres": great_circle_m(("before.lat", "before.lon"), ("lat", "lon")),
                "seconds": seconds_between("before.ts", "ts"),
            }
        )
        .drop("highest_first")
    )


def compute_trip_stats(
    positions: DataFrame, max_speed_kmh: float = COURIER_SPEED_KMH
) -> DataFrame:
    """Compute duration, distance and signal gaps per track.

    Legs faster than ``max_speed_kmh`` are treated as GPS errors and excluded from distance and average speed.
    """
    legs = build_track_legs(positions).selectExpr(
        "*", f"metres / seconds * 3.6D > {max_speed_kmh}D AS is_jump"
    )
    valid_metres, valid_seconds = (
        f"IF(is_jump, NULL, {measure})" for measure in ("metres", "seconds")
    )
    return legs.groupBy("order_id").agg(
        F.expr("count(*) AS ping_count"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count_if(is_jump) AS jump_count"),
        total(valid_metres).alias("path_m"),
        F.expr(f"sum({valid_metres}) / sum({valid_seconds}) * 3.6D AS avg_kmh"),
        F.expr("max(seconds) AS max_gap_seconds"),
    )


def stops(
    positions: DataFrame,
    slow_speed: float = SLOW_METRES_PER_SECOND,
    min_duration: timedelta = MINUTE,
) -> DataFrame:
    """Find runs of consecutive legs below ``slow_speed`` (m/s) that last at least ``min_duration``."""
    slow_legs = _find_slow_legs(positions, slow_speed).selectExpr(
        "order_id",
        SLICE_COLUMN,
        "before.ts AS started_at",
        "ts AS ended_at",
        "1L AS legs",
        "before.lat",
        "before.lon",
    )
    aggregations = {
        "legs": "sum(legs)",
        "lat": "min_by(lat, started_at)",
        "lon": "min_by(lon, started_at)",
    }
    return (
        merge_adjacent_intervals(slow_legs, ["order_id"], aggregations)
        .withColumn("stop_seconds", seconds_between("started_at", "ended_at"))
        .filter(F.col("stop_seconds") >= min_duration.total_seconds())
        .selectExpr(
            "order_id",
            "started_at",
            "ended_at",
            "stop_seconds",
            "legs + 1 AS ping_count",
            "lat",
            "lon",
        )
    )


def area_visits(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Find each continuous visit of a track to an area. ``left_at`` is null if the track ends inside the area."""
    matched_points = AreaIndex(areas).join(
        build_track_points(positions), "lat", "lon", ["seq"]
    )
    # Each point covers the time until the next one, so consecutive points in an area form adjacent intervals.
    intervals = matched_points.selectExpr(
        "*",
        "ts AS started_at",
        "next_ts AS ended_at",
        "ts AS last_inside_at",
        "1L AS pings",
    )
    aggregations = {"last_inside_at": "max(last_inside_at)", "pings": "sum(pings)"}
    return merge_adjacent_intervals(
        intervals, ["order_id", "area_id"], aggregations
    ).selectExpr(
        "area_id",
        "order_id",
        "started_at AS entered_at",
        "last_inside_at",
        "ended_at AS left_at",
        "pings AS ping_count",
    )


def simplify_tracks(
    positions: DataFrame, tolerance_degrees: float = 0.0001
) -> DataFrame:
    """Reduce each track to the points needed to approximate it within ``tolerance_degrees``."""
    points = build_track_points(positions).selectExpr(
        "order_id", "unix_micros(ts) AS time", "seq", "lat", "lon"
    )
    simplified = simplify_lines(
        points, ["order_id"], "time", "lon", "lat", tolerance_degrees
    )
    return simplified.selectExpr(
        "order_id", "timestamp_micros(time) AS ts", "seq", "lat", "lon"
    )


def find_congestion_zones(
    positions: DataFrame, min_orders: int = 2, cells_per_degree: int = 1024
) -> DataFrame:
    """Find grid cells with slow legs from at least ``min_orders`` orders and group them into connected zones."""
    cells = (
        _find_slow_legs(positions, SLOW_METRES_PER_SECOND)
        .groupBy(
            grid_cell("lat", cells_per_degree).alias("cell_y"),
            grid_cell("lon", cells_per_degree).alias("cell_x"),
        )
        .agg(F.expr("count(DISTINCT order_id) AS order_count"))
    )
    return find_connected_zones(cells.filter(F.col("order_count") >= min_orders))


def _select_gps_fixes(positions: DataFrame) -> DataFrame:
    return positions.selectExpr(
        "order_id", "ts", "seq", "delivery_lat AS lat", "delivery_lon AS lon"
    )


def _find_slow_legs(positions: DataFrame, speed_threshold: float) -> DataFrame:
    return build_track_legs(positions).filter(
        f"metres / seconds < {float(speed_threshold)}D"
    )
