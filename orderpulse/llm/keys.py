"""Document keys and skew-aware helpers for joining results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.ordered import OrderedGroups
from orderpulse.operators.skew import HotKeys, salted_join
from orderpulse.settings import get_hot_key_min_rows, get_shuffle_partitions

_MIN_HOT_KEY_ROWS = 128


def document_key() -> Column:
    """Build a non-null composite key, ``doc``, that identifies documents even if ``doc_id`` is null or duplicated.

    Rows with the same id and text get the same key. Keys sort by ``doc_id``, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def pack_with_keys(
    docs: DataFrame, results: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Select ``doc`` and any extra join keys, packing all input columns into a ``row`` struct to avoid name collisions.

    The keys are cast to their exact types in ``results``. Otherwise the join would add an implicit cast, and
    downstream steps could not reuse its partitioning.
    """
    keys = {"doc": document_key(), **extra_keys}
    typed_keys = (
        key.cast(results.schema[name].dataType).alias(name)
        for name, key in keys.items()
    )
    return docs.select(*typed_keys, F.struct("*").alias("row"))


def skew_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension that grows with the corpus and has few rows per key, salting the facts' hot keys."""
    return salted_join(
        facts,
        dim,
        HotKeys.find(
            facts, [key], row_id, _compute_hot_key_threshold(facts, facts.count())
        ),
        how,
    )


def slice_large_groups(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> OrderedGroups:
    """Group a materialized table for window functions, splitting groups above the hot key threshold into slices."""
    return OrderedGroups(
        df, [key], order_by, min_rows=_compute_hot_key_threshold(df, df.count())
    )


def get_hot_keys_from_counts(
    key_counts: DataFrame, key: str, row_id: Sequence[str]
) -> HotKeys:
    """Derive hot keys from an exact ``count`` per key, for fact tables that are too expensive to sample."""
    threshold = _compute_hot_key_threshold(
        key_counts, key_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    )
    # Safe to collect: at most about two keys per shuffle partition can exceed the threshold.
    hot_keys = key_counts.filter(f"count > {threshold}").select(
        F.xxhash64(key), F.ceil(F.col("count") / threshold)
    )
    return HotKeys([key], row_id, dict(hot_keys.collect()))


def _compute_hot_key_threshold(df: DataFrame, total_rows: int) -> int:
    """Return half the rows per task, subject to a minimum. This keeps the hot key sample size constant as data grows."""
    spark = df.sparkSession
    return max(
        min(_MIN_HOT_KEY_ROWS, get_hot_key_min_rows(spark)),
        total_rows // (2 * get_shuffle_partitions(spark)),
    )
