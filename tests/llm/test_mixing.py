"""Tests for source targets against an iterative redistribution reference, and for systematic sampling guarantees."""

import math
import re
from collections import Counter

import pytest

from orderpulse.llm import jobs, mixing
from tests.llm.corpus import (
    row_counts,
    edge_case_rows,
    random_text,
    count_full_row_shuffles,
    table,
)

SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source in weights
                if scale * weights[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def assert_valid_mix_plan(plan, rows):
    expected = Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == expected
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for _, _, source in rows
    }
    for source, target in redistributed_targets(sizes).items():
        source_rows, rate = [row for row in plan if row.source == source], target / (
            sizes[source] or 1
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(rate) <= row.copies <= math.ceil(rate)
                and row.taken == row.copies * row.size
            )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def skewed_rows():
    sources = ["hot"] * 5 + ["a", "B", "é", "￿", "🥞", "", None]
    rows = [
        (n, random_text(n, 1 + n % 40), sources[n % len(sources)]) for n in range(400)
    ]
    return [
        *rows,
        *((*row, "odd") for row in edge_case_rows()[:-1]),
        (1000, None, "silent"),
        (1001, random_text(1, 9000), "a"),
    ]


def test_sample_corpus_mix_meets_source_targets(small, sample_dir):
    rows = (
        jobs.read_table(small, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_valid_mix_plan(jobs.plan_source_mix(small, sample_dir).collect(), rows)


def test_splitting_skewed_source_matches_single_window_result(small, skewed):
    docs = table(small, skewed_rows(), SCHEMA)
    plan = mixing.plan_mix(
        docs, mixing.assign_weights_round_robin(docs, (5, 2, 1)), **jobs.MIX_OPTIONS
    ).collect()
    assert_valid_mix_plan(plan, skewed_rows())

    docs = table(skewed, skewed_rows()[::-1], SCHEMA)
    mixed = mixing.apply_mix(
        docs, mixing.assign_weights_round_robin(docs, (5, 2, 1)), **jobs.MIX_OPTIONS
    )
    assert mixed.dtypes == docs.dtypes and count_full_row_shuffles(mixed) == 1
    assert row_counts(mixed.select("doc_id", "copies")) == Counter(
        (r.doc_id, "copies") for r in plan for _ in range(r.copies)
    )


def test_excess_budget_is_capped_at_max_epochs_and_unweighted_sources_are_excluded(
    small,
):
    docs = table(
        small, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z"), (4, "e", "w")], SCHEMA
    )
    weights = small.createDataFrame(
        [("x", 1.0), ("y", 9.0), ("z", None), ("absent", 5.0)], ["source", "weight"]
    )
    plan = mixing.plan_mix(docs, weights, budget=10, max_epochs=3)
    assert sorted(plan.select("doc_id", "copies").collect()) == [
        (1, 3),
        (2, 3),
        (3, 0),
        (4, 0),
    ]


def test_empty_input_returns_empty_mix_plan(small):
    docs = table(small, [], SCHEMA)
    assert (
        mixing.plan_mix(
            docs, mixing.assign_weights_round_robin(docs, (1,)), **jobs.MIX_OPTIONS
        ).collect()
        == []
    )
