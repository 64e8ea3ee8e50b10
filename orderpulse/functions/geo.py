"""Distances, bearings and grid cells. Coordinates are (lat, lon) pairs of column names or numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LatLon = tuple[str, str] | tuple[float, float]

EARTH_RADIUS_M = 6371008.8

# Semi-major axis and flattening of the WGS-84 ellipsoid.
_EQUATOR_RADIUS_M = 6378137.0
_FLATTENING = 1 / 298.257223563


def point(lat: str, lon: str) -> Column:
    """Build a point struct with longitude first, as in well-known text (WKT)."""
    return F.expr(f"named_struct('lon', {lon}, 'lat', {lat})")


def grid_cell(coordinate: str, cells_per_degree: int) -> Column:
    """Return the row or column index of a latitude or longitude in a regular grid."""
    return F.expr(f"int(floor({coordinate} * {cells_per_degree}))")


def great_circle_m(start: LatLon, end: LatLon) -> Column:
    """Return the haversine distance in metres using the Earth's mean radius, or null if a coordinate is null."""
    return F.expr(
        f"{EARTH_RADIUS_M}D * {_central_angle_sql(*_to_radians_sql(start), *_to_radians_sql(end))}"
    )


def ellipsoid_m(start: LatLon, end: LatLon) -> Column:
    """Return the distance in metres on the WGS-84 ellipsoid, using Lambert's formula for long lines.

    The error is a few parts per million, and stays below 0.2% even for antipodal points.
    """
    (lat1, lon1), (lat2, lon2) = _to_radians_sql(start), _to_radians_sql(end)
    reduced_lat1, reduced_lat2 = (
        f"atan({1 - _FLATTENING}D * tan({lat}))" for lat in (lat1, lat2)
    )
    angle = _central_angle_sql(reduced_lat1, lon1, reduced_lat2, lon2)
    mean_lat = f"({reduced_lat1} + {reduced_lat2}) / 2"
    half_diff = f"({reduced_lat2} - {reduced_lat1}) / 2"
    x = f"({angle} - sin({angle})) * pow(sin({mean_lat}) * cos({half_diff}) / greatest(cos({angle} / 2), 1e-7), 2)"
    y = f"({angle} + sin({angle})) * pow(cos({mean_lat}) * sin({half_diff}) / greatest(sin({angle} / 2), 1e-15), 2)"
    return F.expr(
        f"{_EQUATOR_RADIUS_M}D * ({angle} - {_FLATTENING / 2}D * ({x} + {y}))"
    )


def initial_bearing(start: LatLon, end: LatLon) -> Column:
    """Return the initial great-circle bearing from ``start`` to ``end``, in radians clockwise from north."""
    (lat1, lon1), (lat2, lon2) = _to_radians_sql(start), _to_radians_sql(end)
    east = f"sin({lon2} - {lon1}) * cos({lat2})"
    north = (
        f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({lon2} - {lon1})"
    )
    return F.expr(f"atan2({east}, {north})")


def destination_point(
    start: LatLon, bearing: str, distance_m: str
) -> tuple[Column, Column]:
    """Return the (lat, lon) at ``distance_m`` from ``start`` along the great circle with initial ``bearing``."""
    lat, lon = _to_radians_sql(start)
    angle = f"({distance_m}) / {EARTH_RADIUS_M}D"
    z = f"sin({lat}) * cos({angle}) + cos({lat}) * sin({angle}) * cos({bearing})"
    x = f"cos({lat}) * cos({angle}) - sin({lat}) * sin({angle}) * cos({bearing})"
    y = f"sin({angle}) * sin({bearing})"
    return (
        F.expr(f"degrees(atan2({z}, hypot({x}, {y})))"),
        F.expr(f"pmod(degrees({lon} + atan2({y}, {x})) + 180, 360) - 180"),
    )


def _to_radians_sql(coordinates: LatLon) -> list[str]:
    return [
        f"radians({value})" if isinstance(value, str) else f"radians({float(value)}D)"
        for value in coordinates
    ]


def _central_angle_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = f"pow(sin(({lat2} - {lat1}) / 2), 2) + cos({lat1}) * cos({lat2}) * pow(sin(({lon2} - {lon1}) / 2), 2)"
    # For antipodal points the haversine can exceed 1 by one ULP, which makes asin return NaN.
    return f"(2 * nanvl(asin(sqrt({haversine})), pi() / 2))"
