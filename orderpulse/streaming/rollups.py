"""Aggregates that stay correct for arbitrarily late data: a late row updates the bucket it belongs to."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.domain import IN_TRANSIT
from orderpulse.functions.items import total_quantity
from orderpulse.functions.numbers import total
from orderpulse.functions.sketches import build_hll_sketch
from orderpulse.functions.times import HOUR, MINUTE, floor_time
from orderpulse.operators.intervals import get_covering_ranges
from orderpulse.operators.ranking import get_top_n_per_group
from orderpulse.operators.skew import lookup_join
from orderpulse.operators.spatial import AreaIndex
from orderpulse.serving import rows
from orderpulse.serving.panels import popularity_sort_order
from orderpulse.storage.tables import CounterTable, ResultTable
from orderpulse.streaming.job import StreamJob


class OrderRollups(StreamJob):
    """Aggregates typed orders into per-minute and per-hour totals. The state is one small row per bucket."""

    output_mode = "update"
    has_state = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.buckets = ResultTable(
            spark,
            f"{root}/buckets",
            """granularity string, bucket_start timestamp, order_count bigint, revenue double,
            avg_order_value double, total_quantity bigint""",
            keys=["granularity", "bucket_start"],
            time_column="bucket_start",
        )

    def plan(self, orders: DataFrame) -> DataFrame:
        return (
            orders.filter("ts IS NOT NULL")
            .select(
                "price",
                total_quantity().alias("quantity"),
                floor_time("ts", MINUTE).alias("minute"),
                floor_time("ts", HOUR).alias("hour"),
            )
            .unpivot(
                ["price", "quantity"], ["minute", "hour"], "granularity", "bucket_start"
            )
            .groupBy("granularity", "bucket_start")
            .agg(
                F.expr("count(*) AS order_count"),
                total("price").alias("revenue"),
                total("quantity").alias("total_quantity"),
            )
            .selectExpr("*", "revenue / order_count AS avg_order_value")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.buckets.write(batch_df, batch_id)


class ProductReach(StreamJob):
    """Totals lines and quantity per product, and estimates distinct orders and users with fixed-size HLL sketches."""

    output_mode = "update"
    has_state = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.products = ResultTable(
            spark,
            f"{root}/products",
            "product_id string, line_count bigint, quantity bigint, approx_orders bigint, approx_users bigint",
            keys=["product_id"],
        )

    def plan(self, orders: DataFrame) -> DataFrame:
        order_items = rows.explode_order_items(
            orders.select("order_id", "user_id", "items")
        ).filter("product_id IS NOT NULL")
        return order_items.groupBy("product_id").agg(
            F.expr("count(*) AS line_count"),
            total("quantity").alias("quantity"),
            F.hll_sketch_estimate(build_hll_sketch("order_id")).alias("approx_orders"),
            F.hll_sketch_estimate(build_hll_sketch("user_id")).alias("approx_users"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.products.write(batch_df, batch_id)


class CategoryLeaderboard(StreamJob):
    """Ranks the most ordered categories per minute from typed orders, with exact distinct order counts."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        product_changes: Callable[[], DataFrame],
        size: int = 5,
    ):
        super().__init__(spark, root)
        self._product_changes = product_changes
        self._size = size
        self._orders = _OrdersPerBucket(
            spark,
            f"{root}/orders",
            "minute_start",
            "category string",
            ["line_count", "quantity"],
        )
        self.leaders = ResultTable(
            spark,
            f"{root}/leaders",
            """minute_start timestamp, rank_no int, category string, line_count bigint, order_count bigint,
            quantity bigint""",
            keys=["minute_start", "rank_no"],
            time_column="minute_start",
        )

    def plan(self, orders: DataFrame) -> DataFrame:
        minute_start = floor_time("ts", MINUTE).alias("minute_start")
        return orders.filter("ts IS NOT NULL").select(
            "seq", "order_id", minute_start, "items", "arrived_at"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        order_lines = rows.build_order_lines(
            batch_df, self._product_changes(), "category"
        ).selectExpr(
            "minute_start",
            "product.category",
            "order_id",
            "1L AS line_count",
            "coalesce(quantity, 0) AS quantity",
        )
        totals = self._orders.add(order_lines, batch_id)
        self.leaders.write(
            get_top_n_per_group(
                totals,
                ["minute_start"],
                popularity_sort_order(["category"]),
                self._size,
            ),
            batch_id,
        )


class AreaTraffic(StreamJob):
    """Counts in-transit pings and distinct deliveries per map area and time window, from typed pings."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        areas: DataFrame,
        window_duration: timedelta = 5 * MINUTE,
    ):
        super().__init__(spark, root)
        self._areas = AreaIndex(areas).stored()
        self._window = window_duration
        self._orders = _OrdersPerBucket(
            spark, f"{root}/orders", "window_start", "area_id bigint", ["ping_count"]
        )
        self.windows = ResultTable(
            spark,
            f"{root}/windows",
            "area_id bigint, window_start timestamp, ping_count bigint, delivery_count bigint",
            keys=["area_id", "window_start"],
            time_column="window_start",
        )

    def plan(self, pings: DataFrame) -> DataFrame:
        return rows.build_position_rows(
            pings.filter(F.col("status") == IN_TRANSIT)
        ).select(
            "seq",
            "order_id",
            floor_time("ts", self._window).alias("window_start"),
            "delivery_lat",
            "delivery_lon",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        area_pings = self._areas.join(batch_df, "delivery_lat", "delivery_lon", ["seq"])
        totals = self._orders.add(
            area_pings.selectExpr("*", "1L AS ping_count"), batch_id
        )
        self.windows.write(
            totals.withColumnRenamed("order_count", "delivery_count"), batch_id
        )


class _OrdersPerBucket:
    """Stores sums per time bucket, group and order, so that distinct orders can be counted across batches.

    Lateness is unbounded, so these rows can never be evicted. They are therefore kept in a table rather than the
    state store, and each batch reads only the buckets it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_column: str,
        group_schema: str,
        sum_columns: Sequence[str],
    ):
        self._bucket = bucket_column
        self._sums = sum_columns
        self._keys = [bucket_column, *StructType.fromDDL(group_schema).names]
        schema = f"{bucket_column} timestamp, {group_schema}, order_id string, {', '.join(f'{name} bigint' for name in sum_columns)}"
        self._table = CounterTable(
            spark,
            path,
            schema,
            keys=[*self._keys, "order_id"],
            time_column=bucket_column,
        )

    def add(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch and return the sums and ``order_count`` of all groups in the affected buckets."""
        self._table.write(increments, batch_id)
        batch_df = self._table.read_batch(batch_id)
        order_totals = self._whole_buckets(batch_df) if batch_id else batch_df
        return order_totals.groupBy(*self._keys).agg(
            F.expr("count(*) AS order_count"),
            *(total(name).alias(name) for name in self._sums),
        )

    def _whole_buckets(self, batch_df: DataFrame) -> DataFrame:
        stored_df = self._table.read_spans(
            get_covering_ranges(batch_df, self._bucket, MINUTE)
        )
        affected_buckets = batch_df.select(self._bucket).distinct()
        return lookup_join(
            stored_df,
            affected_buckets,
            [self._bucket],
            [*self._keys, "order_id"],
            "left_semi",
        )
