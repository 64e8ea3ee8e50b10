"""Geospatial analytics and indexing for orders and courier positions."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import IN_TRANSIT
from orderpulse.functions.geo import grid_cell
from orderpulse.functions.polygons import Box
from orderpulse.functions.times import HOUR, MINUTE, floor_time
from orderpulse.operators.hexagons import with_hexagon
from orderpulse.operators.spatial import AreaIndex
from orderpulse.schemas import DELIVERY_STATUSES_SCHEMA
from orderpulse.serving.rows import HAS_POSITION
from orderpulse.storage.scratch import materialize
from orderpulse.storage.tables import Table

_POSITION_COLUMNS = ("delivery_lat", "delivery_lon")


def deliveries_in_areas(current_positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per in-transit delivery and area containing its current position."""
    in_transit = current_positions.filter(F.col("status") == IN_TRANSIT).select(
        "order_id", "ts", *_POSITION_COLUMNS
    )
    matches = AreaIndex(areas).join(in_transit, *_POSITION_COLUMNS, ["order_id"])
    return matches.select("area_id", "order_id", "area_name", "ts", *_POSITION_COLUMNS)


def aggregate_revenue_by_area(orders: DataFrame, areas: DataFrame) -> DataFrame:
    """Return order count, distinct users and revenue per valid area, with zeros for areas without orders."""
    index = AreaIndex(areas)
    totals = (
        index.join(orders.filter(HAS_POSITION), *_POSITION_COLUMNS, ["order_id"])
        .groupBy("area_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT user_id) AS user_count"),
            F.expr("sum(price) AS revenue"),
        )
    )
    return index.valid_areas.join(totals, "area_id", "left").fillna(0)


class PositionIndex(ABC):
    """Position history clustered by hour and spatial cell.

    There is no separate index structure. The sort order gives each file a narrow range of timestamps and
    coordinates, so queries can skip most files using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str, cell_columns: dict[str, str]):
        self._order = ["hour_start", *cell_columns]
        cell_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in cell_columns.items()
        )
        schema = f"{DELIVERY_STATUSES_SCHEMA}, minute_start timestamp, hour_start timestamp, {cell_ddl}"
        self._table = Table(
            spark, path, schema, time_column="ts", sort_by=[*self._order, "ts"]
        )

    def add(self, positions: DataFrame) -> None:
        """Append positions whose ``seq`` is not already in the table."""
        last_batch = self._table.last_batch()
        if last_batch is not None:
            positions = materialize(
                positions.join(self._table.read().select("seq"), "seq", "left_anti"),
                "positions",
            )
            if positions.isEmpty():
                return
        indexed = self._with_cell(positions).withColumns(
            {
                "minute_start": floor_time("ts", MINUTE),
                "hour_start": floor_time("ts", HOUR),
            }
        )
        # Include `seq` in the range partitioning so hot keys (rush hour near the kitchen) can span multiple files.
        self._table.write(
            indexed.repartitionByRange(*self._order, "seq"),
            0 if last_batch is None else last_batch + 1,
        )

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        bbox: Box | None = None,
    ) -> DataFrame:
        """Read positions within a time range and bounding box. All bounds are inclusive and optional."""
        positions = self._table.read(since, until)
        return (
            positions
            if bbox is None
            else positions.filter(bbox.holds(*_POSITION_COLUMNS))
        )

    def directory(self) -> DataFrame:
        """Return the ping count, order count and time range for each hour and cell."""
        return (
            self.read()
            .groupBy(*self._order)
            .agg(
                F.expr("count(*) AS ping_count"),
                F.expr("count(DISTINCT order_id) AS order_count"),
                F.expr("min(ts) AS first_ts"),
                F.expr("max(ts) AS last_ts"),
            )
        )

    @abstractmethod
    def _with_cell(self, positions: DataFrame) -> DataFrame:
        """Add the cell columns."""


class GridIndex(PositionIndex):
    """Position index on a regular latitude-longitude grid."""

    def __init__(self, spark: SparkSession, path: str, cells_per_degree: int = 256):
        super().__init__(spark, path, {"cell_y": "int", "cell_x": "int"})
        self._cells_per_degree = cells_per_degree

    def _with_cell(self, positions: DataFrame) -> DataFrame:
        cell_y, cell_x = (
            grid_cell(coordinate, self._cells_per_degree)
            for coordinate in _POSITION_COLUMNS
        )
        return positions.withColumns({"cell_y": cell_y, "cell_x": cell_x})


class HexagonIndex(PositionIndex):
    """Position index on the global hexagonal grid. At resolution 5, a cell covers about 250 square kilometres."""

    def __init__(self, spark: SparkSession, path: str, resolution: int = 5):
        super().__init__(
            spark, path, {"hex_id": "bigint", "hex_lat": "double", "hex_lon": "double"}
        )
        self._resolution = resolution

    def _with_cell(self, positions: DataFrame) -> DataFrame:
        return with_hexagon(positions, *_POSITION_COLUMNS, self._resolution)
