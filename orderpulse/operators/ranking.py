"""Top-N ranking for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank_no``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank_no``.

    Spark applies the limit in each task before the shuffle, so a hot group is never shuffled in full. This only
    holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {int(n)}")
