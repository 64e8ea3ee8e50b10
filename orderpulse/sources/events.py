"""Typed views of the order, status and ping logs. All functions support batch and streaming DataFrames.

Each view adds ``ts``, the event time parsed from the message. Parsing never drops rows: invalid timestamps and
coordinates become null, and the calling job decides how to handle them.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numbers import parse_latitude, parse_longitude
from orderpulse.functions.times import from_micros, to_micros, parse_iso_timestamp
from orderpulse.operators.columns import with_columns_no_inline

_MAX_UTC_OFFSET = timedelta(hours=18)


def typed_orders(order_events: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``ts`` and convert the delivery coordinates to numeric values."""
    return with_coordinates(
        with_columns_no_inline(order_events, ts=parse_iso_timestamp("created_at"))
    )


def with_coordinates(order_events: DataFrame) -> DataFrame:
    """Parse the delivery coordinates into numeric values."""
    coordinates = {
        "delivery_lat": parse_latitude("delivery_lat"),
        "delivery_lon": parse_longitude("delivery_lon"),
    }
    return order_events.withColumns(coordinates)


def parse_statuses(status_events: DataFrame) -> DataFrame:
    """Parse ``updated_at`` into ``ts``. Also works for pings when their coordinates are not needed."""
    return with_columns_no_inline(status_events, ts=parse_iso_timestamp("updated_at"))


def typed_pings(delivery_pings: DataFrame) -> DataFrame:
    """Parse each ping's ``ts`` and coordinates, keeping the raw coordinates in ``lat_text`` and ``lon_text``."""
    return with_columns_no_inline(
        delivery_pings.withColumnsRenamed(
            {"delivery_lat": "lat_text", "delivery_lon": "lon_text"}
        ),
        ts=parse_iso_timestamp("updated_at"),
        delivery_lat=parse_latitude("lat_text"),
        delivery_lon=parse_longitude("lon_text"),
    )


def prefilter_orders_since(order_events: DataFrame, start_time: datetime) -> DataFrame:
    """Filter out raw orders that are guaranteed to be older than ``start_time``, regardless of their UTC offset.

    ISO timestamps sort lexicographically, so this filter can be pushed down to the Parquet scan, unlike a filter
    on the parsed timestamp.
    """
    earliest_local_time = from_micros(to_micros(start_time - _MAX_UTC_OFFSET)).replace(
        tzinfo=None
    )
    return order_events.filter(
        F.col("created_at") >= earliest_local_time.isoformat(timespec="seconds")
    )
