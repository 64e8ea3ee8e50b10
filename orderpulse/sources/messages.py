"""Decoders for JSON messages.

Every decoder keeps all rows and their raw columns, and adds ``reason``: null for a valid message, otherwise the
first validation error. Only a message's identifying and timestamp fields are required; any other field that is
missing or has the wrong type becomes null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions import json_fields as js
from orderpulse.functions.numbers import parse_latitude, parse_longitude
from orderpulse.functions.times import parse_iso_timestamp
from orderpulse.operators.columns import with_columns_no_inline
from orderpulse.settings import preferred_settings

QUARANTINE_SCHEMA = (
    "topic string, seq bigint, reason string, msg_key string, msg_value string"
)


class EventTopics(NamedTuple):
    """The names of the three event topics."""

    orders: str = "orders"
    statuses: str = "statuses"
    pings: str = "pings"


def parse_json_objects(df: DataFrame, **text_columns: str) -> DataFrame:
    """Parse text columns into variant columns named by the keywords; null unless the text is exactly one object."""
    # Spark's parser ignores anything after the first value, so wrap the text in an array that ends with its
    # checksum. Trailing content then either makes the array invalid or shifts the checksum away from index 1.
    array_exprs, object_exprs = {}, {}
    for name, text_column in text_columns.items():
        array_exprs[name] = F.expr(
            f"try_parse_json(concat('[', {text_column}, ',', xxhash64({text_column}), ']'))"
        )
        object_exprs[name] = F.expr(
            f"""CASE WHEN try_variant_get({name}, '$[1]', 'bigint') = xxhash64({text_column})
                      AND try_variant_get({name}, '$[0]', 'struct<>') IS NOT NULL
                THEN variant_get({name}, '$[0]') END"""
        )
    with preferred_settings(df.sparkSession):
        return with_columns_no_inline(
            with_columns_no_inline(df, **array_exprs), **object_exprs
        )


def decode_events(
    messages_df: DataFrame, topics: EventTopics = EventTopics(), strict: bool = False
) -> DataFrame:
    """Decode order, status and ping messages into one DataFrame with the fields of all three.

    Rejection reasons are ``unknown_topic``, ``no_value``, ``bad_json``, ``no_id``, ``bad_time`` and, for pings,
    ``bad_position``. With ``strict``, malformed JSON fails the job instead.
    """
    topic, body = F.col("topic"), F.col("body")
    time_text = F.when(topic == topics.orders, js.string(body, "createdAt")).otherwise(
        js.string(body, "updatedAt")
    )
    parsed_df = parse_json_objects(messages_df, body="msg_value")
    extracted_df = with_columns_no_inline(
        parsed_df,
        order_id=js.string(body, "id"),
        time_text=time_text,
        delivery_lat=parse_latitude(
            js.get_plain_number(body, "deliveryLat", F.col("msg_value"))
        ),
        delivery_lon=parse_longitude(
            js.get_plain_number(body, "deliveryLon", F.col("msg_value"))
        ),
    )
    malformed_json_error = F.expr(
        "raise_error(concat('malformed JSON in topic ', topic, ' at seq ', seq))"
    )
    reason = (
        F.when(~topic.isin(*topics), "unknown_topic")
        .when(F.expr("msg_value IS NULL"), "no_value")
        .when(F.expr("body IS NULL"), malformed_json_error if strict else "bad_json")
        .when(F.expr("order_id IS NULL"), "no_id")
        .when(F.expr("ts IS NULL"), "bad_time")
        .when(
            (topic == topics.pings)
            & F.expr("delivery_lat IS NULL OR delivery_lon IS NULL"),
            "bad_position",
        )
    )
    return (
        with_columns_no_inline(extracted_df, ts=parse_iso_timestamp("time_text"))
        .withColumns(
            {
                "reason": reason,
                "status": js.string(body, "status"),
                "user_id": js.identifier(body, "userId"),
                "price": js.number(body, "price"),
                "items": F.transform(js.get_array(body, "items"), _decode_order_item),
            }
        )
        .drop("body")
    )


def decode_catalog(messages_df: DataFrame) -> DataFrame:
    """Decode CDC envelopes of the product table into ``product_id`` and ``row_after`` (null for a delete).

    Rejection reasons are ``no_id``, when the message key has no id, and ``bad_json``.
    """
    parsed_df = parse_json_objects(messages_df, key="msg_key", body="msg_value")
    unwrapped_df = with_columns_no_inline(
        parsed_df,
        product_id=js.literal(_unwrap_payload("key"), "id"),
        after=js.get_field(_unwrap_payload("body"), "after"),
    )
    after = F.col("after")
    product = F.struct(
        *(
            js.string(after, name).alias(name)
            for name in ("name", "description", "category", "image")
        ),
        js.number(after, "price").alias("price"),
    )
    reason = "CASE WHEN product_id IS NULL THEN 'no_id' WHEN msg_value IS NOT NULL AND body IS NULL THEN 'bad_json' END"
    decoded_df = unwrapped_df.withColumns(
        {"row_after": F.when(js.is_object(after), product), "reason": F.expr(reason)}
    )
    return decoded_df.drop("key", "body", "after")


def _decode_order_item(entry: Column) -> Column:
    item = F.struct(
        js.string(entry, "productId").alias("product_id"),
        js.get_integer(entry, "quantity", "int").alias("quantity"),
        js.number(entry, "price").alias("price"),
    )
    return F.when(js.is_object(entry), item)


def _unwrap_payload(column: str) -> Column:
    """Strip the optional ``{"schema": ..., "payload": ...}`` envelope that connectors add to a key or value."""
    return F.coalesce(js.get_field(F.col(column), "payload"), column)
