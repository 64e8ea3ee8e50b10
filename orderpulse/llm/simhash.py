"""Near-duplicate detection using SimHash, with an exact Hamming distance search over tiles of fingerprints.

Flipping a bit changes the population count (popcount) by one. Fingerprints are therefore bucketed into tiles by
popcount. Tile pairs whose popcounts differ by more than the maximum distance are pruned, and the rest are compared
exhaustively using XOR and popcount. A single popcount per fingerprint would still leave a third of all pairs, so for
larger corpora the 64 bits are split into parts that are counted separately. The same bound applies to the sum of the
per-part differences. This keeps the tile size constant, while the number of tiles each one is compared with grows
only quadratically with the number of parts.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, islice, repeat
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderpulse.llm.batches import iter_encoded_texts, iter_numeric_arrays
from orderpulse.llm.components import add_component_min, contract_to_stars
from orderpulse.llm.keys import document_key, pack_with_keys, skew_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

_HASH_SEED = 42
_HASHES_PER_BATCH = 2**15
_STRIP_ROWS = 64
# Past these limits, finer cells cost more in tile replication than they save in comparisons. Results are unaffected.
_MAX_PARTS = 16
_MAX_NEIGHBOUR_CELLS = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 2048,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Two documents are linked if their fingerprints differ by at most ``max_distance`` bits. Returns one row per input
    row with ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` (the group's smallest id) and ``kept``.

    Null texts and texts with no words have fingerprint zero and are linked normally. Rows with a null id are also
    linked, but ``component_id`` is null only if the group has no other id. Duplicate rows get identical results.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, tile_rows)
    return groups.selectExpr(
        "doc.doc_id",
        "node AS fingerprint",
        "least.doc_id AS component_id",
        "doc = least AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`. Identical rows are also deduplicated."""
    representatives = _assign_groups(
        docs, shingle_words, max_distance, tile_rows
    ).filter("doc = least")
    return (
        pack_with_keys(docs, representatives)
        .join(representatives, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including duplicates, after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. Each output bit is set if it is
    set in more than half of the shingles' XXH64 hashes.
    """

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(encoded, shingle_words)
                for encoded in iter_encoded_texts(column)
            ],
            pa.int64(),
        )

    return simhash(text)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct fingerprints (``node``) within ``max_distance`` bits.

    Each tile pair emits at most one edge per fingerprint, so a dense cluster never expands into all of its pairs.
    """
    widths = _choose_part_widths(fingerprints.count(), max_distance, tile_rows)
    with_cell_ids = fingerprints.select("node", _cell_id(widths).alias("cell"))
    cells = materialize(
        with_cell_ids.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias("pieces")
        ),
        "cells",
    )
    tiles = (
        skew_join(with_cell_ids, cells, "cell", ["node"])
        .groupBy("cell", F.expr("pmod(xxhash64(node), pieces) AS piece"))
        .agg(F.collect_list("node").alias("tile"))
    )
    tiles = materialize(tiles, "tiles")
    neighbour_offsets = F.array(
        *map(F.lit, _compute_neighbour_offsets(widths, max_distance))
    )
    tile_pairs = (
        cells.withColumn("step", F.explode(neighbour_offsets))
        .withColumn("other_cell", F.expr("cell + step"))
        .join(cells.toDF("other_cell", "other_pieces"), "other_cell")
        .withColumn("piece", F.expr("explode(sequence(0L, pieces - 1))"))
        .join(tiles, ["cell", "piece"])
        .withColumn(
            "other_piece",
            F.expr("explode(sequence(IF(step = 0, piece, 0L), other_pieces - 1))"),
        )
        .join(
            tiles.toDF("other_cell", "other_piece", "other_tile"),
            ["other_cell", "other_piece"],
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, other_tile in zip(
                iter_numeric_arrays(batch["tile"]),
                iter_numeric_arrays(batch["other_tile"]),
            ):
                left, right = _find_close_pairs(tile, other_tile, max_distance)
                if len(left):
                    yield pa.record_batch(
                        list(contract_to_stars(left, right)), ["a", "b"]
                    )

    return tile_pairs.select("tile", "other_tile").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprints = docs.select(
        document_key(), fingerprint(F.col("text"), shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc").alias("value")),
        "distinct-fingerprints",
    )
    components = add_component_min(
        nodes, link_similar_fingerprints(nodes, max_distance, tile_rows)
    )
    return skew_join(fingerprints, components.drop("value"), "node", ["doc"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _find_close_pairs(
    tile: np.ndarray, other_tile: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = tile.view(np.uint64)[:, None]
    columns = other_tile.view(np.uint64)
    match_indices = [
        np.flatnonzero(
            np.bitwise_count(rows[start : start + _STRIP_ROWS] ^ columns)
            <= max_distance
        )
        + start * len(other_tile)
        for start in range(0, len(tile), _STRIP_ROWS)
    ]
    row_idx, col_idx = np.divmod(np.concatenate(match_indices), len(other_tile))
    is_distinct = tile[row_idx] != other_tile[col_idx]
    return tile[row_idx[is_distinct]], other_tile[col_idx[is_distinct]]


def _choose_part_widths(
    num_fingerprints: int, max_distance: int, tile_rows: int
) -> list[int]:
    """Return bit widths for the fewest near-equal parts that keep the expected cell size within ``tile_rows``."""
    widths = [64]
    for num_parts in range(2, _MAX_PARTS + 1):
        expected_cell_size = num_fingerprints * math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        next_widths = [(64 + part) // num_parts for part in range(num_parts)]
        if (
            expected_cell_size <= tile_rows
            or len(_compute_neighbour_offsets(next_widths, max_distance))
            > _MAX_NEIGHBOUR_CELLS
        ):
            break
        widths = next_widths
    return widths


def _compute_radix_weights(widths: list[int]) -> list[int]:
    return list(accumulate((width + 1 for width in widths[:-1]), mul, initial=1))


def _cell_id(widths: list[int]) -> Column:
    """Encode the popcounts of all parts as a single mixed-radix cell id."""
    terms = (
        f"bit_count(shiftrightunsigned(shiftleft(node, {bit_offset}), {64 - width})) * {weight}L"
        for width, bit_offset, weight in zip(
            widths, accumulate(widths, initial=0), _compute_radix_weights(widths)
        )
    )
    return F.expr(" + ".join(terms))


def _compute_neighbour_offsets(widths: list[int], max_distance: int) -> list[int]:
    """Return the cell id offsets reachable by flipping up to ``max_distance`` bits.

    Negative offsets are omitted so that each pair of cells is compared once, from the lower id.
    """
    offsets = {0}
    for _ in range(max_distance):
        offsets |= {
            offset + sign * weight
            for offset in offsets
            for weight in _compute_radix_weights(widths)
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)
