"""Ad hoc SQL queries over the serving tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from orderpulse.serving.tables import ServingTables, get_tables_by_name


def register_views(tables: ServingTables, *, history: bool = False) -> None:
    """Register ``orders``, ``order_items_enriched``, ``orders_enriched`` and ``delivery_statuses`` as temp views.

    The last two contain the current row for each order, or every version if ``history`` is set.
    """
    for name, df in get_tables_by_name(tables, history=history).items():
        df.createOrReplaceTempView(name)


def run_query(
    tables: ServingTables,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    history: bool = False,
) -> DataFrame:
    """Run a SQL query. Parameters are bound to its ``:name`` markers, never interpolated into the query text."""
    register_views(tables, history=history)
    # Only a query parses inside parentheses, so an accidental DROP or INSERT fails with a syntax error.
    return tables.orders.sparkSession.sql(
        f"({query.strip().rstrip(';')}\n)", dict(parameters or {})
    )
