"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
import string
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderpulse.llm import jobs, simhash
from tests.llm.brute_force import component_ids, connected_components
from tests.llm.corpus import (
    row_counts,
    edge_case_rows,
    random_text,
    count_full_row_shuffles,
    table,
)


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            component_ids(ids, pairs_within_hamming_distance(fingerprints, 2)),
        )
    )


def test_sample_corpus_groups_match_brute_force(small, data_root):
    rows = jobs.read_table(small, f"{data_root}/sf0.001", "documents").collect()
    actual = jobs.find_simhash_groups(small, f"{data_root}/sf0.001")
    expected = [
        (doc_id, f"{fp:016x}", group_id, doc_id == group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert row_counts(actual) == Counter(expected)
    assert not all(is_canonical for *_, is_canonical in expected)


def test_handles_edge_case_rows_and_skewed_duplicate_group(skewed):
    original = random_text(1, 2000)
    rows = [
        *edge_case_rows(),
        (1, "one"),
        (2, "ONE\ttwo"),
        (3, "one two"),
        *((n, original) for n in range(10, 30)),
    ]
    rows += [(n, f"{original} {random_text(n, n - 29)}") for n in range(30, 45)] + [
        (None, original)
    ]
    actual = simhash.find_near_duplicate_groups(table(skewed, rows)).collect()
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(unsigned) == Counter(reference_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 1


@pytest.mark.parametrize(("tile_rows", "distance"), [(4, 2), (2048, 3)])
def test_connected_components_match_brute_force_across_tile_sizes(
    small, tile_rows, distance
):
    rng = np.random.default_rng(1)
    fingerprints = [
        0,
        2**64 - 1,
        *rng.integers(2**64, size=300, dtype=np.uint64).tolist(),
    ]
    for _ in range(1200):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 5), replace=False)
        )
        fingerprints.append(fingerprints[rng.integers(len(fingerprints))] ^ flip_mask)
    fingerprints = sorted(
        {*fingerprints, *(fingerprints[5] ^ mask for mask in range(256))}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = simhash.link_similar_fingerprints(
        small.createDataFrame(zip(signed), "node long"), distance, tile_rows
    ).collect()
    node_index = {value: i for i, value in enumerate(signed)}
    actual = connected_components(
        len(fingerprints), [(node_index[a], node_index[b]) for a, b in edges]
    )
    assert actual == connected_components(
        len(fingerprints), pairs_within_hamming_distance(fingerprints, distance)
    )


def test_neighbour_tile_count_is_bounded_for_large_corpus():
    widths = simhash._choose_part_widths(50_000_000_000, 2, 2048)
    assert (
        sum(widths) == 64 and len(simhash._compute_neighbour_offsets(widths, 2)) < 200
    )


def test_deduplication_keeps_one_full_row_per_group(skewed):
    docs = table(skewed, edge_case_rows())
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and count_full_row_shuffles(deduped_df) == 1
    assert row_counts(deduped_df.select("doc_id", "row")) == Counter(
        (n, "row") for n in (900, 903, 904, 904, None, -(2**62))
    )


def test_empty_input_has_no_groups(small):
    assert simhash.find_near_duplicate_groups(table(small, [])).collect() == []
