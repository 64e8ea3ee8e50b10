"""Jobs that read events and publish messages: enriched items, enriched orders and initial statuses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.domain import PLACED_ORDER
from orderpulse.functions.times import format_iso_timestamp
from orderpulse.serving import rows
from orderpulse.sources.topics import Topic, to_messages
from orderpulse.streaming.job import StreamJob
from orderpulse.streaming.status_join import OrderStatusJoin

# Schemas of the published messages' JSON payloads.
_ORDER_ITEM_TYPE = "struct<productId: string, quantity: int, price: double>"
ENRICHED_ITEM_SCHEMA = f"""orderId string, createdAt string, orderItem {_ORDER_ITEM_TYPE},
    product struct<id: string, name: string, description: string, category: string, image: string, price: double>"""
ENRICHED_ORDER_SCHEMA = f"id string, userId bigint, status string, createdAt string, price double, items array<{_ORDER_ITEM_TYPE}>"
ORDER_STATUS_SCHEMA = "id string, updatedAt string, status string"


class PlacedStatusPublisher(StreamJob):
    """Publishes the initial status of every incoming order, keyed by order id and with the order's timestamp."""

    def __init__(self, spark: SparkSession, root: str, output: Topic):
        super().__init__(spark, root)
        self.output = output

    def plan(self, orders: DataFrame) -> DataFrame:
        payload = F.expr(
            f"struct(order_id AS id, created_at AS updatedAt, '{PLACED_ORDER}' AS status)"
        )
        return to_messages(orders, "order_id", payload, seq="seq")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.publish(batch_df, f"placed-{batch_id}")


class ItemEnricher(StreamJob):
    """Explodes orders into items and publishes each with its product details, keyed by product id.

    ``product_changes`` is called for every batch, so a running job picks up catalog updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        product_changes: Callable[[], DataFrame],
        output: Topic,
    ):
        super().__init__(spark, root)
        self._product_changes = product_changes
        self.output = output

    def plan(self, orders: DataFrame) -> DataFrame:
        return orders.select("seq", "order_id", "created_at", "items", "arrived_at")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        payload = F.expr(
            """struct(order_id AS orderId, created_at AS createdAt,
                struct(product_id AS id, product.*) AS product,
                struct(product_id AS productId, quantity, item_price AS price) AS orderItem)"""
        )
        order_lines = rows.build_order_lines(
            batch_df,
            self._product_changes(),
            "name",
            "description",
            "category",
            "image",
            "price",
        )
        self.output.publish(
            to_messages(
                order_lines, "product_id", payload, seq="seq", item_no="item_no"
            ),
            f"items-{batch_id}",
        )


class OrderEnricher(OrderStatusJoin):
    """Publishes one message per order-status pair, keyed by order id. ``createdAt`` is the status timestamp."""

    def __init__(self, spark: SparkSession, root: str, output: Topic):
        super().__init__(spark, root)
        self.output = output

    def emit(self, joined_df: DataFrame, batch_id: int) -> None:
        payload = F.expr(
            f"""struct(order_id AS id, user_id AS userId, status, createdAt, price,
                cast(items AS array<{_ORDER_ITEM_TYPE}>) AS items)"""
        )
        joined_df = joined_df.withColumn("createdAt", format_iso_timestamp("ts"))
        messages = to_messages(
            joined_df,
            "order_id",
            payload,
            order_seq="order_seq",
            status_seq="status_seq",
        )
        self.output.publish(messages, f"orders-{batch_id}")
