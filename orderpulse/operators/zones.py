"""Connected components of grid cells.

Label propagation needs one pass per edge in the longest path of cells. On a grid, hierarchical tiling needs
fewer: components are first found within 256 x 256 tiles, then merged within tiles 16 times as wide, and so on.
Each task processes one tile, and above the first level only the edges that cross its subtile boundaries, so its
load is bounded by the tile geometry. Levels without edges are skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.skew import lookup_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

# Tiles at each level span 2**bits cells per axis; the last level covers the full 32-bit coordinate range.
_TILE_BITS = (8, 12, 16, 20, 32)
_COORDINATE_OFFSET = 2**31

# The cell itself, plus the four of its eight neighbours that follow it in row-major order.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def find_connected_zones(cells_df: DataFrame) -> DataFrame:
    """Group distinct cells (``cell_y``, ``cell_x``) into zones transitively connected by a side or a corner.

    Adds ``zone_y`` and ``zone_x`` (the zone's first cell in row-major order) and ``zone_cells`` (its cell count).
    """
    cells_df = materialize(
        cells_df.withColumn("node", F.expr(_node_id("cell_y", "cell_x"))), "cells"
    )
    edges_df = materialize(_build_edges(cells_df), "links")
    tile_labels_df = _find_connected_components(
        edges_df.filter(f"bits = {_TILE_BITS[0]}")
    )
    node_labels_df = materialize(tile_labels_df.toDF("node", "piece"), "pieces")
    components_df = (
        node_labels_df.groupBy("piece").count().withColumn("zone", F.col("piece"))
    )

    ((levels,),) = edges_df.selectExpr("sort_array(collect_set(bits))").collect()
    for bits in levels[1:]:
        level_df = edges_df.filter(f"bits = {bits}")
        for endpoint in "ab":
            level_df = level_df.join(
                node_labels_df.withColumnRenamed("node", endpoint), endpoint
            ).join(components_df, "piece")
            level_df = level_df.withColumn(endpoint, F.col("zone")).select(
                "tile", "a", "b"
            )
        merges_df = materialize(
            _find_connected_components(level_df.distinct()).toDF("zone", "merged_zone"),
            "merges",
        )
        components_df = lookup_join(
            components_df, merges_df, ["zone"], ["piece"], "left"
        )
        components_df = components_df.selectExpr(
            "piece", "count", "coalesce(merged_zone, zone) AS zone"
        )

    zone_sizes_df = components_df.groupBy("zone").agg(
        F.sum("count").alias("zone_cells")
    )
    zones_df = lookup_join(
        components_df, zone_sizes_df, ["zone"], ["piece"]
    ).selectExpr(
        "piece",
        "int(shiftright(zone, 32)) AS zone_y",
        f"int(pmod(zone, {2**32}) - {_COORDINATE_OFFSET}) AS zone_x",
        "zone_cells",
    )
    return (
        cells_df.join(node_labels_df, "node")
        .join(zones_df, "piece")
        .drop("node", "piece")
    )


def _node_id(y: str, x: str) -> str:
    """Return a SQL expression for a unique cell ID that sorts in row-major order."""
    return f"(({y}) * {2**32} + ({x}) + {_COORDINATE_OFFSET})"


def _tile_id(y: str, x: str, bits: int | str) -> str:
    return f"array(shiftright({y} + {_COORDINATE_OFFSET}, {bits}), shiftright({x} + {_COORDINATE_OFFSET}, {bits}))"


def _build_edges(cells_df: DataFrame) -> DataFrame:
    """Return adjacent cell pairs (``a``, ``b``) with the smallest ``tile`` containing both and its size in ``bits``."""
    neighbours = ", ".join(
        f"struct(cell_y + {dy} AS y, cell_x + {dx} AS x)"
        for dy, dx in _NEIGHBOUR_OFFSETS
    )
    tile_size_cases = " ".join(
        f"WHEN {_tile_id('cell_y', 'cell_x', bits)} = {_tile_id('y', 'x', bits)} THEN {bits}"
        for bits in _TILE_BITS
    )
    return (
        cells_df.selectExpr(
            "node AS a", "cell_y", "cell_x", f"inline(array({neighbours}))"
        )
        .selectExpr(
            "a",
            f"{_node_id('y', 'x')} AS b",
            f"CASE {tile_size_cases} END AS bits",
            "y",
            "x",
        )
        .join(cells_df.selectExpr("node AS b"), "b", "left_semi")
        .selectExpr("a", "b", "bits", f"{_tile_id('y', 'x', 'bits')} AS tile")
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    return links.groupBy("tile").applyInArrow(
        _label_with_min_node, "node bigint, label bigint"
    )


def _label_with_min_node(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return pa.table({"node": nodes, "label": nodes[labels]})
