"""Test embedding deduplication against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orderpulse.llm import cell_links
from orderpulse.llm.embedding_dedup import (
    SearchOptions,
    find_near_duplicate_vectors,
    plan_search,
)
from orderpulse.llm.multi_index import MultiIndex
from tests.llm.brute_force import component_ids
from tests.llm.corpus import row_counts, table

SCHEMA = "vec_id long, embedding array<float>, label int"


def planted_vectors():
    """Generate labelled random vectors, neighbours on both sides of the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((600, 32))
    neighbours = originals[:400] + rng.uniform(
        0.1, 0.25, (400, 1)
    ) * rng.standard_normal((400, 32))
    cluster = originals[0] + 0.12 * rng.standard_normal((300, 32))
    vectors = np.concatenate(
        [originals, neighbours, cluster, np.tile(originals[2], (50, 1))]
    ).astype(np.float32)
    return vectors, np.concatenate([np.arange(1000) % 2, np.zeros(350, int)])


def get_actual_and_expected_duplicates(session, options, dataset=None):
    vectors, labels = dataset or planted_vectors()
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    return (
        find_near_duplicate_vectors(table(session, rows, SCHEMA), 0.98, options)
        .toPandas()
        .sort_values("vec_id"),
        adjacency,
    )


def test_recall_meets_target_without_false_positives(small):
    actual, adjacency = get_actual_and_expected_duplicates(
        small, SearchOptions(cell_rows=4)
    )
    expected_degrees = adjacency.sum(axis=1)
    assert (actual.n_links <= expected_degrees).all()
    assert actual.n_links.sum() >= 0.98 * expected_degrees.sum()
    assert actual.n_links[expected_degrees == 1].mean() >= 0.98


def test_oversized_cells_are_verified_in_blocks_without_double_counting(skewed):
    actual, adjacency = get_actual_and_expected_duplicates(
        skewed, SearchOptions(target_recall=1.0, block_rows=60)
    )
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert actual.component_id.tolist() == component_ids(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_dense_cluster_has_exact_link_counts_without_all_pairs_comparison(
    small, monkeypatch
):
    rng = np.random.default_rng(5)
    noise_scale = np.concatenate(
        [np.full(1500, 0.02), np.linspace(0.05, 0.3, 60), np.full(300, 30)]
    )[:, None]
    vectors = (
        rng.standard_normal(32)
        + noise_scale * rng.standard_normal((len(noise_scale), 32))
    ).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[1490:1530]])
    captured_blocks = []
    original_compare = cell_links._compared
    monkeypatch.setattr(
        cell_links,
        "_compared",
        lambda blocks, cosine: captured_blocks.append(blocks)
        or original_compare(blocks, cosine),
    )
    options = SearchOptions(target_recall=1.0, block_rows=100)
    actual, adjacency = get_actual_and_expected_duplicates(
        small, options, (vectors, np.zeros(len(vectors), int))
    )
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert set(actual.component_id[adjacency[0]]) == {0}
    pair_counts = (
        captured_blocks[0]
        .groupBy("cell", "block")
        .agg(F.expr("count_if(visits) * count_if(hosts) AS pairs"))
    )
    assert sum(row.pairs for row in pair_counts.collect()) < 1500**2 / 3


def test_search_plan_measures_recall_and_probes_few_cells(small):
    vectors, labels = planted_vectors()
    nodes = small.createDataFrame(
        zip(vectors.tolist(), labels.tolist()), "embedding array<float>, label int"
    )
    search_plan = plan_search(nodes, 0.98, SearchOptions(cell_rows=4))
    index = search_plan.index
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, _ = index.traverse(*index.distances(normalized), search_plan.reach)
    assert search_plan.measured_recall >= 0.99
    assert len(rows) / len(normalized) < 0.1 * len(index.first) * len(index.second)


def test_traverse_returns_cells_within_radius_sorted_by_distance():
    rng = np.random.default_rng(1)
    index = MultiIndex(rng.standard_normal((7, 3)), rng.standard_normal((5, 2)))
    first_distances, second_distances = index.distances(rng.standard_normal((40, 5)))
    rows, cells = index.traverse(first_distances, second_distances, 3.0)
    for row, distances in enumerate(
        (first_distances[:, :, None] + second_distances[:, None]).reshape(40, -1)
    ):
        assert cells[rows == row].tolist() == [
            cell for cell in distances.argsort() if distances[cell] <= 3.0
        ]


def test_invalid_or_incomparable_vectors_are_unmatched_and_duplicates_are_grouped(
    small,
):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(24, [5.0], 1), (25, [1.0] * 5000, 1)]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e38, 2e38], 1),
        (None, [1e-40, 2e-40], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert row_counts(
        find_near_duplicate_vectors(table(small, rows + duplicates, SCHEMA))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(small):
    assert find_near_duplicate_vectors(table(small, [], SCHEMA)).collect() == []
