"""Point-in-polygon operators: a filter for a single polygon and a grid-indexed spatial join for many."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.polygons import Polygon, contains, parse_polygon_edges
from orderpulse.operators.columns import with_columns_no_inline
from orderpulse.operators.skew import lookup_join
from orderpulse.storage.scratch import materialize

# Grid level n has 4**n cells per degree. Each area is indexed at the finest level where it is at most
# 16 cells across, so a continent needs no more index rows than a city block.
_MAX_GRID_LEVEL = 6
_CELLS_ACROSS = 16


def filter_in_polygon(points_df: DataFrame, wkt: str, lat: str, lon: str) -> DataFrame:
    """Return the points strictly inside a polygon. Raises ``ValueError`` if ``wkt`` is not a valid polygon."""
    polygon = Polygon(wkt)
    candidates_df = points_df.filter(polygon.box().holds(lat, lon))
    return (
        candidates_df.withColumn("_edges", polygon.edges())
        .filter(contains("_edges", lat, lon))
        .drop("_edges")
    )


class AreaIndex:
    """Grid index of areas (``area_id``, ``wkt``, ...) for spatial joins. Areas without a valid polygon are skipped.

    Each area is indexed by the grid cells it covers, and points are matched to areas with an equi-join on the
    cell. Only boundary cells need a point-in-polygon test, against the few edges that an eastward ray from that
    cell can intersect.
    """

    def __init__(self, areas_df: DataFrame):
        polygons_df = (
            with_columns_no_inline(areas_df, _edges=parse_polygon_edges("wkt"))
            .filter("_edges IS NOT NULL")
            .drop("wkt")
        )
        self.valid_areas = polygons_df.drop("_edges")
        bounds_df = _with_box_and_level(polygons_df)
        self._levels = [
            row.level for row in bounds_df.select("level").distinct().collect()
        ]
        self._cells = _covered_cells(bounds_df).select(
            *self.valid_areas.columns, "_cell", "_edges"
        )

    def stored(self) -> Self:
        """Materialize the index in scratch storage for reuse across joins."""
        self._cells = materialize(self._cells, "area-cells")
        return self

    def join(
        self, points_df: DataFrame, lat: str, lon: str, row_id: Sequence[str]
    ) -> DataFrame:
        """Join each point to every area that strictly contains it, adding the area's columns except ``wkt``."""
        cell_ids = ", ".join(
            _cell_id(
                str(level),
                f"floor({lat} * {4.0**level}D)",
                f"floor({lon} * {4.0**level}D)",
            )
            for level in sorted(self._levels)
        )
        point_cells_df = points_df.withColumn(
            "_cell", F.expr(f"explode(cast(array({cell_ids}) AS array<bigint>))")
        )
        candidates_df = lookup_join(point_cells_df, self._cells, ["_cell"], row_id)
        return candidates_df.filter(
            F.isnull("_edges") | contains("_edges", lat, lon)
        ).drop("_cell", "_edges")


def _with_box_and_level(polygons_df: DataFrame) -> DataFrame:
    def clamp(value: str, limit: int) -> Column:
        return F.expr(f"least(greatest({value}, -{limit}D), {limit}D)")

    bounds_df = with_columns_no_inline(
        polygons_df,
        west=clamp("array_min(concat(_edges.x1, _edges.x2))", 180),
        east=clamp("array_max(concat(_edges.x1, _edges.x2))", 180),
        south=clamp("array_min(_edges.y1)", 90),
        north=clamp("array_max(_edges.y2)", 90),
    )
    level = (
        f"floor(log(4, {_CELLS_ACROSS} / greatest(east - west, north - south, 1e-9)))"
    )
    return bounds_df.withColumn(
        "level", F.expr(f"int(least({level}, {_MAX_GRID_LEVEL}))")
    )


def _covered_cells(bounds_df: DataFrame) -> DataFrame:
    """Return the cells partly or fully inside each area. ``_edges`` is null for fully covered cells."""
    overlaps_grid_row = "floor(e.y1 * scale) <= y AND floor(e.y2 * scale) >= y"
    cells_df = (
        bounds_df.selectExpr("*", "pow(4, level) AS scale")
        .selectExpr(
            "*", "explode(sequence(floor(south * scale), floor(north * scale))) AS y"
        )
        .withColumn("_edges", F.expr(f"filter(_edges, e -> {overlaps_grid_row})"))
        .selectExpr(
            "*", "explode(sequence(floor(west * scale), floor(east * scale))) AS x"
        )
        .withColumn(
            "_edges",
            F.expr("filter(_edges, e -> floor(greatest(e.x1, e.x2) * scale) >= x)"),
        )
        .withColumn("_cell", F.expr(_cell_id("level", "y", "x")))
    )
    on_boundary = F.expr("exists(_edges, e -> floor(least(e.x1, e.x2) * scale) <= x)")
    centre_is_inside = contains(
        "_edges", "((y + 0.5D) / scale)", "((x + 0.5D) / scale)"
    )
    return cells_df.filter(on_boundary | centre_is_inside).withColumn(
        "_edges", F.when(on_boundary, F.col("_edges"))
    )


def _cell_id(level: str, y: str, x: str) -> str:
    return f"(({level} * {2**24}L + {y}) * {2**24}L + {x})"
