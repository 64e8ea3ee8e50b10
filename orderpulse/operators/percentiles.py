"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.ordered import OrderedGroups, group_sum, running_sum
from orderpulse.storage.scratch import materialize


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    avg_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics over the non-null values of each group.

    Returns ``row_count``; ``min``, ``avg``, ``max`` and ``p<percentile>``, each suffixed with ``_<value>``; and
    ``avg_<column>`` for each column in ``avg_cols``. Percentile p is the value at zero-based index
    ``floor(n * p / 100)`` of the n sorted values, or the last value when p is 100.

    Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This function
    instead counts each distinct value and derives the ranks from a sliced running sum.
    """
    frequencies_df = materialize(
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(
            F.expr("count(*) AS frequency"),
            *(F.expr(f"sum({col}) AS {col}") for col in avg_cols),
        ),
        "frequencies",
    )
    ranked_df = OrderedGroups(frequencies_df, keys, [value]).scan(
        frequencies_df, reached=running_sum("frequency"), n=group_sum("frequency")
    )
    agg_exprs = [
        "sum(frequency) AS row_count",
        f"min({value}) AS min_{value}",
        f"sum({value} * frequency) / sum(frequency) AS avg_{value}",
        f"max({value}) AS max_{value}",
        *(
            f"min(IF(reached > least(n * {p} DIV 100, n - 1), {value}, NULL)) AS p{p}_{value}"
            for p in percentiles
        ),
        *(f"sum({col}) / sum(frequency) AS avg_{col}" for col in avg_cols),
    ]
    return ranked_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))
