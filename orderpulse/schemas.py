"""Explicit schemas for the input and serving tables. The library never relies on schema inference."""

ITEMS_TYPE = "array<struct<product_id: string, quantity: int, price: double>>"
POINT_TYPE = "struct<lon: double, lat: double>"

_PRODUCT_ROW_TYPE = """struct<name: string, description: string, category: string, price: double, image: string,
    created_at: timestamp, updated_at: timestamp>"""
_USER_ROW_TYPE = """struct<first_name: string, last_name: string, email: string, residence: string,
    lat: decimal(10,8), lon: decimal(10,8), created_at: timestamp, updated_at: timestamp>"""

# In every log, `seq` is the record's sequence number and `arrived_at` is the time the broker received it.
INPUT_SCHEMAS = {
    "order_events": f"""seq bigint, order_id string, created_at string, user_id bigint, price double,
        items {ITEMS_TYPE}, delivery_lat string, delivery_lon string, arrived_at timestamp""",
    "status_events": "seq bigint, order_id string, updated_at string, status string, arrived_at timestamp",
    "delivery_pings": """seq bigint, order_id string, updated_at string, delivery_lat string,
        delivery_lon string, status string, arrived_at timestamp""",
    "products": """product_id bigint, name string, description string, category string, price float,
        image string, created_at timestamp, updated_at timestamp""",
    "product_changes": f"""seq bigint, product_id string, op string, row_before {_PRODUCT_ROW_TYPE},
        row_after {_PRODUCT_ROW_TYPE}, ts_ms bigint, arrived_at timestamp""",
    "shop_users": """user_id bigint, first_name string, last_name string, email string, residence string,
        lat decimal(10,8), lon decimal(10,8), created_at timestamp, updated_at timestamp""",
    "user_changes": f"""seq bigint, user_id bigint, op string, row_before {_USER_ROW_TYPE}, row_after {_USER_ROW_TYPE},
        ts_ms bigint, arrived_at timestamp""",
    "topic_messages": "seq bigint, topic string, msg_key string, msg_value string, arrived_at timestamp",
    "catalog_messages": "seq bigint, msg_key string, msg_value string, arrived_at timestamp",
    "import_lines": "file_name string, line_no bigint, file_kind string, line_text string",
    "delivery_areas": "area_id bigint, area_name string, wkt string",
}

ORDERS_SCHEMA = f"""seq bigint, order_id string, user_id bigint, price double, items {ITEMS_TYPE}, delivery_lat double,
    delivery_lon double, products_ordered int, total_quantity bigint, ts timestamp, ts_minute timestamp,
    ts_hour timestamp"""

# Column names are the dot-separated field paths of the nested enriched-item message.
ORDER_ITEMS_ENRICHED_SCHEMA = """seq bigint, item_no int, orderId string, `product.id` string, `product.name` string,
    `product.category` string, `product.image` string, `product.price` double, `orderItem.quantity` int,
    ts timestamp"""

ORDERS_ENRICHED_SCHEMA = f"""order_seq bigint, status_seq bigint, order_id string, user_id bigint, price double,
    items {ITEMS_TYPE}, status string, ts timestamp"""

DELIVERY_STATUSES_SCHEMA = f"""order_id string, seq bigint, ts timestamp, delivery_lat double, delivery_lon double,
    location {POINT_TYPE}, status string"""
