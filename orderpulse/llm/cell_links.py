"""Exact link counts between the resident vectors of an index cell and all vectors that probe it.

A cell may hold a third of a corpus as near-duplicates of one vector. By the triangle inequality, vectors within half
the threshold angle of a common centroid are all linked to each other, so link counts within this core of an oversized
cell are derived from its size. Only pairs with a non-core (rim) vector are compared, in blocks of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.batches import normalize_embeddings
from orderpulse.llm.components import find_roots
from orderpulse.llm.expressions import let
from orderpulse.operators.skew import lookup_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

_CELL_KEYS = ["label", "width", "cell"]
# Vectors within rounding error of the core boundary are treated as non-core.
_ROUNDING_TOLERANCE = 1e-9


def find_links_in_cells(
    visits: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return rows of a linked ``node``, a partial count of its ``links``, and the ``root`` they connect it to.

    ``visits`` has ``node``, its number of ``copies``, ``embedding``, the cell key (``label``, ``width``, ``cell``) and
    a ``resident`` flag that is true in the vector's home cell.
    """
    flagged = _add_core_flag(visits, min_cosine, block_rows)
    grids = materialize(
        _compute_block_grids(flagged, block_rows).filter("rim_rows + core_rows > 1"),
        "grids",
    )
    with_grids = lookup_join(flagged, grids, _CELL_KEYS, ["node"], "left")
    with_grids = with_grids.fillna(
        {"rim_rows": 1, "rim_columns": 1, "core_rows": 0, "core_columns": 0}
    )
    core_links = with_grids.filter("core AND root IS NOT NULL").selectExpr(
        "node",
        "IF(resident, core_copies - copies, resident_core_copies) AS links",
        "root",
    )
    return _compared(_assign_blocks(with_grids), min_cosine).unionByName(core_links)


def _add_core_flag(visits: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Flag vectors near an oversized cell's resident centroid as ``core``. The centroid only affects performance."""
    residents = visits.filter("resident")
    oversized_cells = materialize(
        residents.groupBy(*_CELL_KEYS).count().filter(F.col("count") > block_rows),
        "crowded-cells",
    )
    if oversized_cells.isEmpty():
        return visits.withColumn("core", F.lit(False))
    centroids = (
        lookup_join(residents, oversized_cells, _CELL_KEYS, ["node"])
        .select(
            *_CELL_KEYS,
            F.posexplode(_normalize_vector("embedding")).alias("axis", "component"),
        )
        .groupBy(*_CELL_KEYS, "axis")
        .agg(F.avg("component").alias("mean"))
        .groupBy(*_CELL_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(axis, mean))).mean AS mean"))
        .select(*_CELL_KEYS, _normalize_vector("mean").alias("centre"))
    )
    is_near = (
        _dot(_normalize_vector("embedding"), F.col("centre"))
        > math.cos(math.acos(min_cosine) / 2) + _ROUNDING_TOLERANCE
    )
    with_centroids = lookup_join(
        visits, materialize(centroids, "centres"), _CELL_KEYS, ["node"], "left"
    )
    return with_centroids.withColumn(
        "core", F.isnotnull("centre") & is_near.eqNullSafe(True)
    ).drop("centre")


def _compute_block_grids(visits: DataFrame, block_rows: int) -> DataFrame:
    """Compute each cell's block grid, which splits probing vectors across rows and residents across columns."""

    def count_blocks(condition: str, min_blocks: int) -> Column:
        return F.expr(
            f"greatest(ceil(count_if({condition}) / {block_rows}), {min_blocks})"
        )

    return visits.groupBy(*_CELL_KEYS).agg(
        count_blocks("NOT core", 1).alias("rim_rows"),
        count_blocks("NOT core AND resident", 1).alias("rim_columns"),
        count_blocks("core", 0).alias("core_rows"),
        count_blocks("core AND resident", 0).alias("core_columns"),
        F.expr("sum(copies) FILTER (WHERE core) AS core_copies"),
        F.expr("sum(copies) FILTER (WHERE core AND resident) AS resident_core_copies"),
        F.expr("min(node) FILTER (WHERE core AND resident) AS root"),
    )


def _assign_blocks(visits: DataFrame) -> DataFrame:
    """Replicate each vector across its grid row and each resident across its column, skipping core-core blocks."""

    def own_index_sql(axis: str) -> str:
        return f"IF(core, rim_{axis} + pmod(xxhash64(node), core_{axis}), pmod(xxhash64(node), rim_{axis}))"

    def target_indices_sql(axis: str) -> str:
        return f"sequence(0L, rim_{axis} + IF(core, 0, core_{axis}) - 1)"

    row_blocks = (
        f"transform({target_indices_sql('columns')}, other -> array(own_row, other))"
    )
    column_blocks = f"IF(resident, transform(array_remove({target_indices_sql('rows')}, own_row), row -> array(row, own_column)), array())"
    return (
        visits.selectExpr(
            "*",
            f"{own_index_sql('rows')} AS own_row",
            f"IF(resident, {own_index_sql('columns')}, NULL) AS own_column",
        )
        .withColumn("block", F.expr(f"explode(concat({row_blocks}, {column_blocks}))"))
        .withColumns(
            {
                "visits": F.expr("block[0] = own_row"),
                "hosts": F.expr("block[1] <=> own_column"),
            }
        )
        .select(
            *_CELL_KEYS,
            "block",
            "node",
            "copies",
            "embedding",
            "resident",
            "visits",
            "hosts",
        )
    )


def _compared(blocks: DataFrame, min_cosine: float) -> DataFrame:
    def verify_block(block: pa.Table) -> pa.Table:
        node, copies, resident = (
            block[name].to_numpy() for name in ("node", "copies", "resident")
        )
        queries, targets = (
            np.flatnonzero(block[name].to_numpy()) for name in ("visits", "hosts")
        )
        vectors = normalize_embeddings(
            block["embedding"].combine_chunks(), block["width"][0].as_py()
        )
        # A pair of residents appears in both orders; count it only once.
        dedup_mask = ~resident[queries, None] | (node[queries, None] < node[targets])
        src, dst = np.nonzero(
            dedup_mask & (vectors[queries] @ vectors[targets].T >= min_cosine)
        )
        src, dst = queries[src], targets[dst]
        link_counts = np.bincount(src, copies[dst], len(node)) + np.bincount(
            dst, copies[src], len(node)
        )
        columns = {
            "node": node,
            "links": link_counts.astype(np.int64),
            "root": node[find_roots(len(node), src, dst)],
        }
        return pa.table(columns).filter(link_counts > 0)

    return blocks.groupBy(*_CELL_KEYS, "block").applyInArrow(
        verify_block, "node long, links long, root long"
    )


def _normalize_vector(name: str) -> Column:
    """L2-normalize a vector column, scaling it first to avoid overflow. A zero vector becomes all nulls."""

    def divide(vector: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(vector, lambda x: F.try_divide(x, d)))

    vector = F.col(name).cast("array<double>")
    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
