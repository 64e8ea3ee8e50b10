"""One row per key. These are aggregations, so a hot key shrinks to one row per task before the shuffle.

The ``order`` columns must not be null, and must tell the rows of a key apart unless those are equal anyway.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The whole row with the greatest ``order`` columns for each key."""
    return _select_row_per_key("max_by", rows, keys, order)


def get_first_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The whole row with the least ``order`` columns for each key."""
    return _select_row_per_key("min_by", rows, keys, order)


def _select_row_per_key(
    function: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    values = [f"`{name}`" for name in rows.columns if name not in keys]
    if len(order) == 1:
        # With an aggregate per column, the scan leaves out the columns that nobody goes on to use.
        picked = rows.groupBy(*keys).agg(
            *(F.expr(f"{function}({name}, {order[0]}) AS {name}") for name in values)
        )
    else:
        # Comparing structs is too slow to be done once per column.
        whole_row = F.expr(
            f"{function}(struct({', '.join(values)}), struct({', '.join(order)})) AS _row"
        )
        picked = rows.groupBy(*keys).agg(whole_row).select(*keys, "_row.*")
    return picked.selectExpr(*(f"`{name}`" for name in rows.columns))
