"""Delivery planning: travel time estimates, routes, estimate accuracy and hub placement."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.analytics.lifecycle import get_first_status_times
from orderpulse.domain import (
    COURIER_SPEED_KMH,
    DELIVERED,
    IN_TRANSIT,
    KITCHEN_POSITION,
    OUT_FOR_DELIVERY,
    Position,
)
from orderpulse.functions.geo import (
    destination_point,
    ellipsoid_m,
    great_circle_m,
    initial_bearing,
)
from orderpulse.functions.polygons import Box
from orderpulse.functions.times import HOUR, floor_time, seconds_between
from orderpulse.operators.kmeans import cluster_positions
from orderpulse.operators.percentiles import summarize_distribution
from orderpulse.operators.skew import lookup_join
from orderpulse.serving.rows import HAS_POSITION
from orderpulse.settings import get_shuffle_partitions
from orderpulse.sources.database import user_locations

_HOME_COLUMNS = ("lat", "lon")
_STEPS_PER_CHUNK = 4096


def estimate_travel_times(
    orders: DataFrame,
    shop_users: DataFrame,
    kitchen: Position = KITCHEN_POSITION,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Estimate each order's distance and travel time in minutes from the kitchen to the user's home."""
    order_keys = orders.select("seq", "order_id", "user_id")
    return (
        lookup_join(
            order_keys, user_locations(shop_users), ["user_id"], ["seq"], "left"
        )
        .select(
            *order_keys.columns,
            *_HOME_COLUMNS,
            ellipsoid_m(kitchen, _HOME_COLUMNS).alias("distance_m"),
        )
        .withColumn("distance_m", F.expr("IF(abs(lat) <= 90, distance_m, NULL)"))
        .withColumn("minutes_to_deliver", F.col("distance_m") / (speed_kmh * 1000 / 60))
    )


def estimate_arrival_times(
    orders: DataFrame,
    current_positions: DataFrame,
    now: datetime,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Return the remaining distance and ETA for each in-transit delivery.

    Both are null if the order or address is unknown. ``silent_seconds`` is the age of the position used.
    """
    addresses = orders.selectExpr(
        "order_id", "delivery_lat AS lat", "delivery_lon AS lon"
    )
    travel_micros = f"ceil(remaining_m / {speed_kmh / 3.6}D) * 1000000"
    return (
        current_positions.filter(F.col("status") == IN_TRANSIT)
        .join(addresses, "order_id", "left")
        .select(
            "order_id",
            "ts",
            seconds_between("ts", now).alias("silent_seconds"),
            great_circle_m(("delivery_lat", "delivery_lon"), _HOME_COLUMNS).alias(
                "remaining_m"
            ),
        )
        .withColumn(
            "expected_at",
            F.expr(f"timestamp_micros(unix_micros(ts) + {travel_micros})"),
        )
    )


def plan_routes(
    orders: DataFrame,
    statuses: DataFrame,
    shop_users: DataFrame,
    kitchen: Position = KITCHEN_POSITION,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Generate per-second waypoints to the user's home for each dispatched order. Expects deduplicated ``orders``."""
    departed = orders.select("order_id", "user_id").join(
        get_first_status_times(statuses, departure=OUT_FOR_DELIVERY), "order_id"
    )
    home_locations = user_locations(shop_users).filter(
        "abs(lat) <= 90 AND lon IS NOT NULL"
    )
    trips = (
        lookup_join(departed, home_locations, ["user_id"], ["order_id"])
        .withColumns(
            {
                "metres": great_circle_m(kitchen, _HOME_COLUMNS),
                "bearing": initial_bearing(kitchen, _HOME_COLUMNS),
            }
        )
        .selectExpr(
            "order_id",
            "departure",
            "metres",
            "bearing",
            f"int(metres / {speed_kmh / 3.6}D) + 1 AS last_step",
        )
    )
    # A mistyped address can produce a multi-day trip, so chunk and repartition trips before exploding to avoid skew.
    # Set the partition count explicitly, since Spark would size partitions by the small input, not the output.
    chunks = trips.selectExpr(
        "*", f"explode(sequence(0, last_step, {_STEPS_PER_CHUNK})) AS first_step"
    )
    steps = chunks.repartition(
        get_shuffle_partitions(orders.sparkSession), "order_id", "first_step"
    ).selectExpr(
        "*",
        f"explode(sequence(first_step, least(first_step + {_STEPS_PER_CHUNK - 1}, last_step))) AS step",
    )
    lat, lon = destination_point(kitchen, "bearing", "metres * step / last_step")
    return steps.select(
        "order_id",
        "step",
        F.expr("timestamp_micros(unix_micros(departure) + step * 1000000L) AS ts"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.expr(
            f"CASE WHEN step = last_step THEN '{DELIVERED}' WHEN step > 0 THEN '{IN_TRANSIT}' END AS status"
        ),
    )


def compute_hourly_estimate_errors(
    orders: DataFrame,
    statuses: DataFrame,
    kitchen: Position = KITCHEN_POSITION,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Compare fixed-speed estimates with actual travel times by departure hour. Expects deduplicated ``orders``."""
    trips = get_first_status_times(
        statuses, departure=OUT_FOR_DELIVERY, arrival=DELIVERED
    ).filter("arrival >= departure")
    errors = (
        orders.filter(HAS_POSITION)
        .join(trips, "order_id")
        .select(
            floor_time("departure", HOUR).alias("hour_start"),
            (
                great_circle_m(kitchen, ("delivery_lat", "delivery_lon"))
                / (speed_kmh / 3.6)
            ).alias("estimate_seconds"),
            seconds_between("departure", "arrival").alias("actual_seconds"),
        )
        .selectExpr("*", "actual_seconds - estimate_seconds AS error_seconds")
    )
    stats = summarize_distribution(
        errors,
        ["hour_start"],
        "error_seconds",
        (50, 90),
        ["estimate_seconds", "actual_seconds"],
    )
    return stats.selectExpr(
        "hour_start",
        "row_count AS delivery_count",
        "avg_estimate_seconds",
        "avg_actual_seconds",
        "p50_error_seconds",
        "p90_error_seconds",
    )


def place_hubs(orders: DataFrame, city_bbox: Box, num_hubs: int) -> DataFrame:
    """Choose hub locations by k-means clustering of the delivery addresses within ``city_bbox``."""
    addresses = orders.selectExpr("delivery_lat AS lat", "delivery_lon AS lon").filter(
        city_bbox.holds("lat", "lon")
    )
    hubs = cluster_positions(addresses, num_hubs, tolerance=1e-4)
    return hubs.selectExpr(
        "cluster_no AS hub_no", "lat", "lon", "point_count AS order_count"
    )
