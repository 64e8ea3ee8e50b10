"""Dispatch planning jobs and reports on couriers and delivery areas."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderpulse.analytics import areas, dispatch, tracks
from orderpulse.domain import COURIER_SPEED_KMH, KITCHEN_POSITION, Position
from orderpulse.functions.times import MINUTE
from orderpulse.plans.defaults import CITY_BOUNDS, DEFAULT_NOW, resolve_output_dir
from orderpulse.serving.rows import deduplicate_orders
from orderpulse.serving.tables import LogViews
from orderpulse.sources.events import with_coordinates


def delivery_eta(
    spark: SparkSession,
    data_dir: str,
    *,
    kitchen: Position = KITCHEN_POSITION,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Estimate the distance and travel time from the kitchen to the user's home for each order."""
    logs = LogViews(spark, data_dir)
    return dispatch.estimate_travel_times(
        logs.table("order_events"), logs.table("shop_users"), kitchen, speed_kmh
    )


def live_delivery_eta(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Return the remaining distance, ETA and age of the latest position for each in-transit delivery."""
    logs = LogViews(spark, data_dir)
    return dispatch.estimate_arrival_times(
        _get_delivery_addresses(logs), logs.current_positions, now, speed_kmh
    )


def delivery_route_points(
    spark: SparkSession,
    data_dir: str,
    *,
    kitchen: Position = KITCHEN_POSITION,
    speed_kmh: float = COURIER_SPEED_KMH,
) -> DataFrame:
    """Return the planned route of each dispatched order, with one point per second."""
    logs = LogViews(spark, data_dir)
    orders = deduplicate_orders(logs.table("order_events"), "user_id")
    return dispatch.plan_routes(
        orders, logs.statuses, logs.table("shop_users"), kitchen, speed_kmh
    )


def eta_error_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the fixed-speed ETA against actual travel times, by departure hour."""
    logs = LogViews(spark, data_dir)
    return dispatch.compute_hourly_estimate_errors(
        _get_delivery_addresses(logs), logs.statuses
    )


def dispatch_hub_placement(
    spark: SparkSession, data_dir: str, *, hubs: int = 8
) -> DataFrame:
    """Propose dispatch hub locations near the city's delivery addresses, with the order count per hub."""
    return dispatch.place_hubs(
        _get_delivery_addresses(LogViews(spark, data_dir)), CITY_BOUNDS, hubs
    )


def deliveries_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each in-transit delivery to every area containing its current position."""
    logs = LogViews(spark, data_dir)
    return areas.deliveries_in_areas(
        logs.current_positions, logs.table("delivery_areas")
    )


def revenue_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated orders, customers and revenue per area, based on delivery address."""
    logs = LogViews(spark, data_dir)
    orders = logs.distinct_orders("user_id", "price", "delivery_lat", "delivery_lon")
    return areas.aggregate_revenue_by_area(orders, logs.table("delivery_areas"))


def ping_grid_index(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the position history indexed by hour and grid cell, and return a listing of the index contents."""
    index = areas.GridIndex(spark, resolve_output_dir(spark, output_dir))
    index.add(LogViews(spark, data_dir).position_history)
    return index.directory()


def ping_hexagon_index(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the position history indexed by hour and global hex cell, and return a listing of the index contents."""
    index = areas.HexagonIndex(spark, resolve_output_dir(spark, output_dir), resolution)
    index.add(LogViews(spark, data_dir).position_history)
    return index.directory()


def delivery_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, distance driven, invalid GPS fixes and longest signal gap for each delivery."""
    return tracks.compute_trip_stats(LogViews(spark, data_dir).position_history)


def delivery_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    slow_speed: float = tracks.SLOW_METRES_PER_SECOND,
    min_duration: timedelta = MINUTE,
) -> DataFrame:
    """Return the location and duration of each courier stop."""
    return tracks.stops(
        LogViews(spark, data_dir).position_history, slow_speed, min_duration
    )


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier visit to a delivery area, with entry and exit times."""
    logs = LogViews(spark, data_dir)
    return tracks.area_visits(logs.position_history, logs.table("delivery_areas"))


def simplify_delivery_tracks(
    spark: SparkSession, data_dir: str, *, tolerance_degrees: float = 0.0001
) -> DataFrame:
    """Simplify each courier track to the points needed to stay within ``tolerance_degrees``."""
    return tracks.simplify_tracks(
        LogViews(spark, data_dir).position_history, tolerance_degrees
    )


def congestion_zones(
    spark: SparkSession, data_dir: str, *, min_orders: int = 2
) -> DataFrame:
    """Find grid cells where multiple couriers were delayed and group them into connected zones."""
    return tracks.find_congestion_zones(
        LogViews(spark, data_dir).position_history, min_orders
    )


def _get_delivery_addresses(logs: LogViews) -> DataFrame:
    return deduplicate_orders(
        with_coordinates(logs.table("order_events")), "delivery_lat", "delivery_lon"
    )
