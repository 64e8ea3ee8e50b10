"""Item-based collaborative filtering.

A product's score for a user is the sum of its cosine similarities to the products that the user has ordered,
plus a small popularity term that ranks products with no similarity to any of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.cooccurrence import count_item_pairs
from orderpulse.operators.ordered import OrderedGroups, row_number
from orderpulse.operators.ranking import get_top_n_per_group
from orderpulse.operators.skew import lookup_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.serving.rows import explode_order_items
from orderpulse.settings import get_broadcast_bytes
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

_POPULARITY_WEIGHT = 1e-6
# Round scores to this many decimals so that floating-point summation order cannot affect tie-breaking.
_SCORE_DECIMALS = 10
_USERS_PER_BLOCK = 1024


def recommend(orders: DataFrame, catalog: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` unpurchased products in ``catalog`` for each user who has ordered from it."""
    catalog_ids = catalog.select("product_id")
    order_items = explode_order_items(
        orders.filter("user_id IS NOT NULL").select("order_id", "user_id", "items")
    )
    order_items = lookup_join(
        order_items, catalog_ids, ["product_id"], ["order_id", "item_no"], "left_semi"
    )
    # The collected set is bounded by the catalog size, regardless of how many orders a user has.
    users = materialize(
        order_items.groupBy("user_id").agg(F.expr("collect_set(product_id) AS owned")),
        "owned",
    )

    buyer_counts = (
        users.selectExpr("explode(owned) AS product_id").groupBy("product_id").count()
    )
    products = catalog_ids.join(buyer_counts, "product_id", "left").selectExpr(
        "product_id", f"{_POPULARITY_WEIGHT}D * log1p(coalesce(count, 0)) AS trace"
    )
    similar = count_item_pairs(users, "owned").selectExpr(
        "item_a", "item_b", "together / sqrt(double(count_a) * count_b) AS similarity"
    )
    matrix_bytes = 8 * catalog_ids.count() ** 2
    score_fn = (
        _score_with_matrix
        if matrix_bytes <= get_broadcast_bytes(orders.sparkSession)
        else _score_with_joins
    )
    return score_fn(users, products, similar, count)


def _score_with_matrix(
    users: DataFrame, products: DataFrame, similar: DataFrame, count: int
) -> DataFrame:
    """Score each block of users with one matrix multiplication. The similarity matrix must fit in a broadcast."""
    product_table = products.toArrow().sort_by("product_id")
    pairs = similar.toArrow()
    ids = product_table["product_id"].combine_chunks()
    popularity = product_table["trace"].to_numpy()
    a, b = (
        pc.index_in(pairs[column], ids).to_numpy() for column in ("item_a", "item_b")
    )
    matrix = np.zeros((len(ids), len(ids)))
    matrix[a, b] = matrix[b, a] = pairs["similarity"].to_numpy()
    matrix_bc = users.sparkSession.sparkContext.broadcast(matrix)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _USERS_PER_BLOCK):
                yield _rank_unpurchased_products(
                    batch.slice(start, _USERS_PER_BLOCK),
                    ids,
                    matrix_bc.value,
                    popularity,
                    count,
                )

    return users.mapInArrow(
        score_batches, "user_id bigint, rank_no int, product_id string, score double"
    )


def _rank_unpurchased_products(
    users: pa.RecordBatch,
    product_ids: pa.Array,
    matrix: np.ndarray,
    popularity: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    purchased = np.zeros((len(users), len(product_ids)))
    buyer_idx = np.repeat(
        np.arange(len(users)), users["owned"].value_lengths().to_numpy()
    )
    purchased[
        buyer_idx, pc.index_in(users["owned"].flatten(), product_ids).to_numpy()
    ] = 1
    scores = np.where(
        purchased > 0, -np.inf, (purchased @ matrix + popularity).round(_SCORE_DECIMALS)
    )
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    user_idx, rank = np.nonzero(np.take_along_axis(purchased, top_idx, axis=1) == 0)
    return pa.record_batch(
        {
            "user_id": users["user_id"].take(user_idx),
            "rank_no": (rank + 1).astype(np.int32),
            "product_id": product_ids.take(top_idx[user_idx, rank]),
            "score": scores[user_idx, top_idx[user_idx, rank]],
        }
    )


def _score_with_joins(
    users: DataFrame, products: DataFrame, similar: DataFrame, count: int
) -> DataFrame:
    """Score products similar to past purchases, with popular products as a fallback. Works for any catalog size."""
    purchased = users.selectExpr("user_id", "explode(owned) AS owned_id")
    neighbours = similar.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (owned_id, product_id)",
        "similarity",
    )
    neighbour_scores = lookup_join(purchased, neighbours, ["owned_id"], ["user_id"])

    products = materialize(products.selectExpr("*", "-trace AS obscurity"), "products")
    popularity_ranks = OrderedGroups(products, [], ["obscurity", "product_id"]).scan(
        products, place=row_number()
    )
    fallback_ranks = users.selectExpr(
        "user_id", f"explode(sequence(1L, size(owned) + {int(count)}L)) AS place"
    )
    fallbacks = lookup_join(
        fallback_ranks,
        popularity_ranks.select("place", "product_id"),
        ["place"],
        ["user_id"],
    )

    candidates = (
        neighbour_scores.selectExpr(
            "user_id", "product_id", "similarity", "false AS is_owned"
        )
        .union(fallbacks.selectExpr("user_id", "product_id", "0D", "false"))
        .union(purchased.selectExpr("user_id", "owned_id", "0D", "true"))
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("sum(similarity) AS similarity"), F.expr("any(is_owned) AS is_owned")
        )
        .filter("NOT is_owned")
    )
    scored = lookup_join(
        candidates, products.select("product_id", "trace"), ["product_id"], ["user_id"]
    )
    scored = scored.withColumn(
        "score", F.expr(f"bround(similarity + trace, {_SCORE_DECIMALS})")
    )
    top_products = get_top_n_per_group(
        scored, ["user_id"], [F.desc("score"), F.asc("product_id")], count
    )
    return top_products.select("user_id", "rank_no", "product_id", "score")
