"""Test connected components against a reference depth-first search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm.components import add_component_min, find_roots
from tests.llm.brute_force import connected_components


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_find_roots_returns_smallest_node_in_component(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert find_roots(20, left, right).tolist() == connected_components(20, edges)


def test_contracts_chain_and_star_exceeding_per_task_edge_limit(skewed):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    nodes = skewed.range(200).selectExpr("id AS node", "id AS value")
    actual = add_component_min(
        nodes, skewed.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    assert [
        row.least for row in actual.orderBy("node").collect()
    ] == connected_components(200, edges)
