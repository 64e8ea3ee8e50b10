"""Well-known text (WKT) polygon parsing and planar point-in-polygon tests.

A polygon is stored as an array of edges ``(x1, y1, x2, y2)`` from all its rings, each with ``y1 <= y2``.
The even-odd rule needs no other information about rings, holes or winding order.
"""

import json
import re
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.functions.numbers import PLAIN_DECIMAL_PATTERN

# Possessive quantifiers prevent a regex stack overflow on polygons with many vertices.
_VERTEX_PATTERN = rf"\s*+{PLAIN_DECIMAL_PATTERN}\s++{PLAIN_DECIMAL_PATTERN}\s*+"
_RING_PATTERN = rf"\s*+\({_VERTEX_PATTERN}(?:,{_VERTEX_PATTERN}){{3,}}+\)\s*+"
_POLYGON_PATTERN = rf"\s*+POLYGON\s*+\({_RING_PATTERN}(?:,{_RING_PATTERN})*+\)\s*+"
_RING_BODY_PATTERN = r"\(([^()]*+)\)"

# Above this magnitude, floating-point error cannot flip the sign of a cross product of geographic coordinates.
_CROSS_PRODUCT_TOLERANCE = 1e-10
_MAX_UNROLLED_EDGES = 5


class Box(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds(self, lat: str, lon: str) -> Column:
        """Check whether the box contains a point, using range predicates that support Parquet pushdown."""
        return F.col(lat).between(self.south, self.north) & F.col(lon).between(
            self.west, self.east
        )


class Polygon:
    """A polygon parsed from a WKT string. Raises ``ValueError`` if the string is invalid."""

    def __init__(self, wkt: str):
        if not re.fullmatch(_POLYGON_PATTERN, wkt, re.ASCII):
            raise ValueError(
                f"expected POLYGON((lon lat, ...)) with four or more corners per ring, got {wkt!r}"
            )
        self._rings = [
            [tuple(map(float, vertex.split())) for vertex in body.split(",")]
            for body in re.findall(_RING_BODY_PATTERN, wkt)
        ]
        if any(ring[0] != ring[-1] for ring in self._rings):
            raise ValueError(
                f"every ring must end at the corner where it starts, got {wkt!r}"
            )

    def box(self) -> Box:
        """Return the bounding box of all rings."""
        lons, lats = zip(*(vertex for ring in self._rings for vertex in ring))
        return Box(min(lons), min(lats), max(lons), max(lats))

    def edges(self) -> Column:
        """Return the edges as a literal array column."""
        upward_edges = [
            a + b if a[1] <= b[1] else b + a
            for ring in self._rings
            for a, b in pairwise(ring)
        ]
        edges_json = json.dumps(
            [dict(zip(("x1", "y1", "x2", "y2"), edge)) for edge in upward_edges]
        )
        return F.from_json(
            F.lit(edges_json),
            "array<struct<x1: double, y1: double, x2: double, y2: double>>",
        )


def parse_polygon_edges(wkt: str) -> Column:
    """Parse a WKT column into an array of edges, or null if the value is not a valid polygon."""
    rings = f"""transform(regexp_extract_all({wkt}, r'{_RING_BODY_PATTERN}', 1), body ->
        transform(split(body, ','), corner ->
            cast(regexp_extract_all(corner, r'{PLAIN_DECIMAL_PATTERN}', 0) AS array<double>)))"""
    edges = """zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) ->
        IF(a[1] <= b[1], named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1]),
                         named_struct('x1', b[0], 'y1', b[1], 'x2', a[0], 'y2', a[1])))"""
    return F.expr(
        rf"""CASE WHEN {wkt} RLIKE r'^{_POLYGON_PATTERN}\z' AND forall({rings}, ring -> ring[0] = element_at(ring, -1))
             THEN flatten(transform({rings}, ring -> {edges})) END"""
    )


def contains(edges: str, lat: str, lon: str) -> Column:
    """Check whether a point is strictly inside a polygon; points on an edge or vertex are outside.

    Uses ray casting with an eastward ray. Spark interprets lambdas, so the common case (few edges, point not near
    the boundary) is also unrolled into plain expressions that support code generation.
    """
    unrolled = " + ".join(
        f"IF(size({edges}) > {i}, {_ray_crossing_sql(f'{edges}[{i}]', lat, lon, exact=False)}, 0)"
        for i in range(_MAX_UNROLLED_EDGES)
    )
    fallback = f"aggregate({edges}, 0, (n, e) -> n + {_ray_crossing_sql('e', lat, lon, exact=True)})"
    return F.expr(
        f"(coalesce(IF(size({edges}) <= {_MAX_UNROLLED_EDGES}, {unrolled}, NULL), {fallback}) & 1) <=> 1"
    )


def _ray_crossing_sql(edge: str, lat: str, lon: str, *, exact: bool) -> str:
    """Build SQL that returns 1 if the ray crosses the edge and 0 if it does not.

    The result is null if the point is on the edge or, unless ``exact`` is set, within tolerance of it.

    Source coordinates are decimal strings, and converting them to floating point can move a point slightly off a
    sloped edge. Near-boundary cases are therefore resolved with decimal arithmetic, exact to 15 places.
    """
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))

    def build_cross_product(diff: str) -> str:
        return f"({diff.format(x2, x1)} * {diff.format(lat, y1)} - {diff.format(y2, y1)} * {diff.format(lon, x1)})"

    float_cross = build_cross_product("({} - {})")
    decimal_cross = build_cross_product(
        "try_cast(try_cast({} AS decimal(18,15)) - try_cast({} AS decimal(18,15)) AS decimal(18,15))"
    )
    exact_crossing = f"CASE sign(coalesce(double({decimal_cross}), {float_cross})) WHEN 1 THEN int({lat} < {y2}) WHEN -1 THEN 0 END"
    return f"""CASE WHEN {lat} < {y1} OR {lat} > {y2} OR {lon} > greatest({x1}, {x2}) THEN 0
                    WHEN {lon} < least({x1}, {x2}) THEN int({lat} < {y2})
                    WHEN abs({float_cross}) > {_CROSS_PRODUCT_TOLERANCE} THEN int({float_cross} > 0 AND {lat} < {y2})
                    ELSE {exact_crossing if exact else 'NULL'} END"""
