"""Item co-occurrence counts for market basket analysis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.skew import lookup_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)


def count_item_pairs(baskets_df: DataFrame, items_col: str) -> DataFrame:
    """Count item pairs in the string arrays of ``items_col``, ignoring nulls and duplicates within an array.

    Returns one row per co-occurring pair, with ``item_a < item_b``. ``together`` counts baskets containing both
    items, ``count_a`` and ``count_b`` count baskets containing each, and ``basket_total`` counts non-empty baskets.

    Baskets are never exploded into pairs. Each task computes the Gram matrix of its block of the sparse
    basket-item matrix, and only those partial counts are shuffled and summed.
    """
    itemsets_df = baskets_df.selectExpr(
        f"sort_array(array_distinct(array_compact({items_col}))) AS items"
    ).filter("size(items) > 0")
    partial_counts_df = itemsets_df.mapInArrow(
        _count_itemsets, "item_a string, item_b string, together bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("item_a", "item_b").agg(
            F.sum("together").alias("together")
        ),
        "itemsets",
    )

    ((basket_total,),) = (
        counts_df.filter("item_a IS NULL")
        .selectExpr("coalesce(sum(together), 0)")
        .collect()
    )
    item_counts_df = counts_df.filter("item_a IS NOT NULL AND item_b IS NULL")
    pairs_df = counts_df.filter("item_b IS NOT NULL")
    for side in "ab":
        marginal_df = item_counts_df.selectExpr(
            f"item_a AS item_{side}", f"together AS count_{side}"
        )
        pairs_df = lookup_join(
            pairs_df, marginal_df, [f"item_{side}"], ["item_a", "item_b"]
        )
    return pairs_df.withColumn("basket_total", F.lit(basket_total).cast("bigint"))


def _count_itemsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count itemsets of size 0, 1 and 2 in sorted baskets. Unused item columns are null."""
    for batch in batches:
        encoded_items = batch["items"].flatten().dictionary_encode()
        codes = encoded_items.indices.to_numpy()
        basket_sizes = batch["items"].value_lengths().to_numpy()
        remaining_in_basket = (
            np.repeat(np.cumsum(basket_sizes), basket_sizes) - np.arange(len(codes)) - 1
        )
        positions_by_item = np.split(np.argsort(codes), np.cumsum(np.bincount(codes)))[
            :-1
        ]

        # Reserve one extra dictionary code for null.
        null_code = len(encoded_items.dictionary)
        item_names = pa.concat_arrays(
            [encoded_items.dictionary, pa.nulls(1, encoded_items.dictionary.type)]
        )
        yield _build_itemset_batch(
            item_names, null_code, np.array([null_code]), np.array([len(batch)])
        )
        for item_code, positions in enumerate(positions_by_item):
            paired_codes, pair_counts = np.unique(
                codes[_ranges(positions + 1, remaining_in_basket[positions])],
                return_counts=True,
            )
            yield _build_itemset_batch(
                item_names,
                item_code,
                np.append(paired_codes, null_code),
                np.append(pair_counts, len(positions)),
            )


def _build_itemset_batch(
    item_names: pa.Array, item_code: int, paired_codes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    item_a = item_names.take(np.full(len(paired_codes), item_code))
    return pa.record_batch(
        {"item_a": item_a, "item_b": item_names.take(paired_codes), "together": counts}
    )


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
