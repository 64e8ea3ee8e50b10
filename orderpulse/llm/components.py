"""Connected components of the graph produced by a near-duplicate search.

The graph is contracted in Spark: every node is merged into its lowest-hash neighbour, which removes at least a
quarter of the nodes per level on average, regardless of graph topology (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Once the remaining edges fit in a single task, that task finishes the job.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.keys import skew_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

MAX_EDGES_PER_TASK = 1_000_000


def add_component_min(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add ``least``, the minimum ``value`` in each ``node``'s connected component under ``edges`` (``a``, ``b``)."""
    labels = connected_components(edges, links_per_task)
    linked_nodes = materialize(
        nodes.select("node", "value").join(labels, "node"), "linked-nodes"
    )
    component_mins = linked_nodes.groupBy("component").agg(
        F.min("value").alias("least")
    )
    node_mins = skew_join(
        linked_nodes.drop("value"), component_mins, "component", ["node"]
    ).drop("component")
    return nodes.join(node_mins, "node", "left").withColumn(
        "least", F.coalesce("least", "value")
    )


def connected_components(
    edges: DataFrame, links_per_task: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` for every non-isolated node. The component id is an arbitrary member node."""
    edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges = materialize(edges, "links")
    if edges.count() <= links_per_task:
        return edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )

    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    candidate_sql = f"IF(xxhash64(a, {level}) < xxhash64(b, {level}), a, b)"
    leaders = endpoints.groupBy("node").agg(
        F.expr(f"min_by({candidate_sql}, xxhash64({candidate_sql}, {level})) AS leader")
    )
    leaders = materialize(leaders, "leaders")
    with_leader_a = skew_join(edges, leaders.toDF("a", "leader_a"), "a", ["a", "b"])
    contracted = skew_join(
        with_leader_a, leaders.toDF("b", "leader_b"), "b", ["a", "b"]
    )
    leader_components = connected_components(
        contracted.selectExpr("leader_a AS a", "leader_b AS b"),
        links_per_task,
        level + 1,
    )
    labelled = skew_join(
        leaders,
        leader_components.toDF("leader", "component"),
        "leader",
        ["node"],
        "left",
    )
    return materialize(
        labelled.selectExpr("node", "coalesce(component, leader) AS component"),
        "components",
    )


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    return root


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star graph, returning all nodes and the smallest node in each one's component."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    return (
        nodes,
        nodes[find_roots(len(nodes), inverse[: len(left)], inverse[len(left) :])],
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield pa.record_batch(
            list(contract_to_stars(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "component"],
        )
