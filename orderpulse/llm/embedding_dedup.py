"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Exact duplicates are merged first. Each distinct vector is a resident of its nearest grid cell (its home cell) and
probes as many of the next nearest cells as the target recall requires. A shuffle co-locates each cell's resident and
probing vectors for exact cosine comparison. Only cells with an id no lower than the home cell are probed, so each
pair is compared in at most one cell, and links can be counted locally instead of being emitted as pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.batches import iter_slices, normalize_embeddings
from orderpulse.llm.cell_links import find_links_in_cells
from orderpulse.llm.components import add_component_min
from orderpulse.llm.keys import get_hot_keys_from_counts
from orderpulse.llm.multi_index import MultiIndex
from orderpulse.operators.skew import probe, salted_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

_IS_COMPARABLE_SQL = """coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(double(x)) < double('inf')), false)"""
# 128-bit join key that maps results back to all copies of a vector without shuffling the vector again.
_DIGEST_SQL = "concat_ws(':', hex(xxhash64(label, embedding)), hex(xxhash64(reverse(embedding), label)))"
_MIN_CENTROIDS = 4
_SAMPLE_ROWS_PER_CENTROID = 16
# Candidate radii. Squared distances in the unit ball are at most 4 per vector half, so the last one probes all cells.
_SEARCH_RADII = np.geomspace(1e-4, 8.0, 256)


@dataclass(frozen=True)
class SearchOptions:
    """Index training and search settings. Every vector is indexed and searched regardless of these values."""

    target_recall: float = 0.99
    """Fraction of true pairs that the search must find."""
    sample_rows: int = 32_768
    """Maximum number of vectors used to train the codebooks; the grid has at most (sample_rows / 16) ** 2 cells."""
    recall_queries: int = 512
    """Maximum number of query vectors compared with all others by brute force to measure recall."""
    cell_rows: int = 64
    """Target average number of residents per cell for the largest label."""
    block_rows: int = 1024
    """Larger cells are verified in blocks of about this many resident and probing vectors."""
    seed: int = 0


@dataclass(frozen=True)
class SearchPlan:
    """A fitted index, its search radius, and the recall measured against brute force at that radius."""

    index: MultiIndex
    reach: float
    measured_recall: float


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Link same-label rows (``vec_id``, ``embedding``, ``label``) whose cosine similarity is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id in its component) and ``kept``. A row has no links if its label is null or its vector is null, empty,
    zero or contains a null or non-finite value. Vectors of different lengths are never linked. Duplicate rows are
    linked to each other. A row with a null id is linked normally but never kept.
    """
    keyed = vectors.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"{_DIGEST_SQL} AS digest",
        f"{_IS_COMPARABLE_SQL} AS comparable",
    )
    comparable = keyed.filter("comparable")
    deduplicated = comparable.groupBy("digest", "label", "embedding").agg(
        F.min("vec_id").alias("value"), F.count("*").alias("copies")
    )
    # Materialize immediately so the node ids are stable across task retries.
    distinct_vectors = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    nodes = distinct_vectors.select("node", "copies", "label", "embedding")
    cell_probes = _assign_probe_cells(nodes, plan_search(nodes, min_cosine, options))
    links = materialize(
        find_links_in_cells(cell_probes, min_cosine, options.block_rows), "verified"
    )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = add_component_min(
        distinct_vectors, links.selectExpr("node AS a", "root AS b")
    ).join(link_counts, "node", "left")
    components = components.selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS n_links", "least AS component_id"
    )
    non_comparable = keyed.filter("NOT comparable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    hot_keys = get_hot_keys_from_counts(
        distinct_vectors.selectExpr("digest", "copies AS count"), "digest", ["vec_id"]
    )
    with_components = salted_join(
        comparable.select("vec_id", "digest"), components, hot_keys
    ).drop("digest")
    return with_components.unionByName(non_comparable).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


def plan_search(
    nodes: DataFrame, min_cosine: float, options: SearchOptions = SearchOptions()
) -> SearchPlan:
    """Fit the index to distinct comparable vectors (``label``, ``embedding``) and choose the search radius.

    The radius must meet the target recall on two sets: true pairs found by brute force for a sample of query
    vectors, and synthetic pairs at exactly ``min_cosine``. The latter are the hardest to find and would not be
    represented in a corpus with few duplicates or one huge cluster.
    """
    rng = np.random.default_rng(options.seed)
    keyed = nodes.selectExpr(
        "embedding",
        "xxhash64(label, size(embedding)) AS kind",
        "xxhash64(embedding) AS id",
    )
    ((total_rows, max_group_rows),) = (
        keyed.groupBy("kind").count().selectExpr("sum(count)", "max(count)").collect()
    )
    if not total_rows:
        return SearchPlan(MultiIndex.fit(np.ones((1, 2)), 1, rng), 0.0, 1.0)
    sample = probe(
        keyed, ["id", str(options.seed)], 1.25 * options.sample_rows / total_rows
    )
    sample = (
        sample.orderBy("id", "kind")
        .limit(options.sample_rows)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    sample_vectors = normalize_embeddings(
        sample["embedding"], max(2, int(np.median(sample["embedding"].value_lengths())))
    )
    num_centroids = min(
        math.ceil(math.sqrt(max_group_rows / options.cell_rows)),
        len(sample_vectors) // _SAMPLE_ROWS_PER_CENTROID,
    )
    index = MultiIndex.fit(sample_vectors, max(_MIN_CENTROIDS, num_centroids), rng)

    true_pairs = _count_true_pairs_by_radius(
        keyed, sample.slice(0, options.recall_queries), index, min_cosine
    )
    cumulative = [
        counts.cumsum()
        for counts in (
            true_pairs,
            _count_hardest_pairs_by_radius(sample_vectors, index, min_cosine, rng),
        )
    ]
    radius_idx = max(
        np.searchsorted(counts, options.target_recall * counts[-1])
        for counts in cumulative
    )
    return SearchPlan(
        index,
        _SEARCH_RADII[radius_idx],
        cumulative[0][radius_idx] / cumulative[0][-1] if true_pairs.any() else 1.0,
    )


def _count_true_pairs_by_radius(
    df: DataFrame, queries: pa.RecordBatch, index: MultiIndex, min_cosine: float
) -> np.ndarray:
    query_vectors = normalize_embeddings(queries["embedding"], index.width)
    query_kinds, query_ids = (
        queries[name].to_numpy()[:, None].copy() for name in ("kind", "id")
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros(len(_SEARCH_RADII), np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch, min(index.rows_at_once, 2048))
        ):
            vectors = normalize_embeddings(chunk["embedding"], index.width)
            is_candidate = (query_kinds == chunk["kind"].to_numpy()) & (
                query_ids != chunk["id"].to_numpy()
            )
            matches = np.nonzero(
                is_candidate & (query_vectors @ vectors.T >= min_cosine)
            )
            pair_counts += _count_by_radius(
                index.reach_needed(query_vectors, vectors, *matches)
            )
        yield pa.record_batch(
            [np.flatnonzero(pair_counts), pair_counts[pair_counts > 0]],
            ["step", "pairs"],
        )

    totals = dict(
        df.mapInArrow(count_partition, "step long, pairs long")
        .groupBy("step")
        .sum("pairs")
        .collect()
    )
    return np.array(
        [totals.get(radius_idx, 0) for radius_idx in range(len(_SEARCH_RADII))]
    )


def _count_hardest_pairs_by_radius(
    sample: np.ndarray,
    index: MultiIndex,
    min_cosine: float,
    rng: np.random.Generator,
    num_pairs: int = 4096,
) -> np.ndarray:
    vectors = sample[rng.integers(len(sample), size=num_pairs)]
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbours = min_cosine * vectors + math.sqrt(1 - min_cosine**2) * orthogonal
    return _count_by_radius(
        index.reach_needed(
            vectors, neighbours, np.arange(num_pairs), np.arange(num_pairs)
        )
    )


def _count_by_radius(required_radii: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.searchsorted(_SEARCH_RADII[:-1], required_radii),
        minlength=len(_SEARCH_RADII),
    )


def _assign_probe_cells(nodes: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return one row per vector and probed ``cell``. ``resident`` marks the home cell, which has the lowest id."""
    index, radius = plan.index, plan.reach

    @F.arrow_udf("array<long>")
    def find_probe_cells(embeddings: pa.Array) -> pa.Array:
        cell_lists = []
        for chunk in iter_slices(embeddings, index.rows_at_once):
            distances = index.distances(normalize_embeddings(chunk, index.width))
            rows, cells = index.traverse(*distances, radius)
            probe_mask = cells >= index.homes(*distances)[rows]
            cell_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(rows[probe_mask], range(len(chunk) + 1)),
                    cells[probe_mask],
                )
            )
        return pa.concat_arrays(cell_lists)

    with_cells = materialize(
        nodes.withColumn("cells", find_probe_cells("embedding")), "routed-vectors"
    )
    cell_probes = with_cells.selectExpr(
        "*",
        "size(embedding) AS width",
        "array_min(cells) AS home",
        "explode(cells) AS cell",
    )
    return cell_probes.withColumn("resident", F.expr("cell = home")).drop(
        "cells", "home"
    )
