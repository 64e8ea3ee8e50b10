"""Aggregations over an order's ``items`` array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_quantity(items: str = "items") -> Column:
    """Sum the non-null quantities. Return 0 if there are none, or null if the array is null."""
    return F.expr(
        f"aggregate({items}.quantity, 0L, (total, quantity) -> total + coalesce(quantity, 0))"
    )


def items_total(items: str = "items") -> Column:
    """Sum quantity times price over all items using decimal arithmetic, and round to cents.

    Return null if the array, an item, a price or a quantity is null, or if an amount reaches 10^25.
    """
    amount_type = "decimal(37,12)"
    line_total = f"""coalesce(try_cast(try_multiply(try_cast(e.price AS decimal(27,12)), e.quantity) AS {amount_type}),
                        try_cast(e.price * e.quantity AS {amount_type}))"""
    order_total = f"aggregate({items}, cast(0 AS {amount_type}), (total, e) -> try_cast(total + {line_total} AS {amount_type}))"
    return to_cents(order_total)


def to_cents(amount: str) -> Column:
    """Cast a monetary amount to an exact decimal with two decimal places."""
    return F.expr(f"try_cast({amount} AS decimal(37,2))")
