"""Test the generic operators against brute-force references, using generated data with one hot key."""

import itertools
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.operators import ordered
from orderpulse.operators.asof import as_of_join
from orderpulse.operators.columns import flatten_structs
from orderpulse.operators.cooccurrence import count_item_pairs
from orderpulse.operators.hopping import HoppingWindows, with_stream_time
from orderpulse.operators.intervals import (
    merge_adjacent_intervals,
    interval_semi_join,
    interval_anti_join,
)
from orderpulse.operators.latest import get_first_by_key, get_latest_by_key
from orderpulse.operators.percentiles import summarize_distribution
from orderpulse.operators.skew import HotKeys, lookup_join, salted_join
from tests.comparison import assert_same_rows
from tests.support import physical_plan, collect_sorted_rows

seeds = st.integers(0, 10**6)


def at(seconds):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def skewed_key(rng):
    return rng.choice(["hot"] * 8 + [None] * 3 + [f"key-{rng.randrange(40)}"] * 9)


@given(seed=seeds)
def test_sliced_scans_match_window_functions(strained, seed):
    rng = random.Random(seed)
    values = [None, *range(99)]
    rows = [
        (skewed_key(rng), at(rng.randrange(30)), seq, rng.choice(values))
        for seq in range(600)
    ]
    df = strained.createDataFrame(
        rows, "key string, ts timestamp, seq bigint, value bigint"
    )
    scanned_df = ordered.OrderedGroups(df, ["key"], ["ts", "seq"]).scan(
        df,
        before=ordered.lag("seq"),
        after=ordered.lead("seq"),
        place=ordered.row_number(),
        so_far=ordered.running_sum("seq"),
        peak=ordered.running_max("value"),
        earlier_peak=ordered.max_before("value"),
        whole=ordered.group_sum("seq"),
    )
    window = "PARTITION BY key ORDER BY ts, seq"
    expected_df = df.selectExpr(
        "*",
        f"lag(seq) OVER ({window}) AS before",
        f"lead(seq) OVER ({window}) AS after",
        f"row_number() OVER ({window}) AS place",
        f"sum(seq) OVER ({window}) AS so_far",
        f"max(value) OVER ({window}) AS peak",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_peak",
        "sum(seq) OVER (PARTITION BY key) AS whole",
    )
    assert_same_rows(scanned_df.drop(ordered.SLICE_COLUMN), expected_df)


def test_hot_key_with_tied_timestamps_is_split_into_small_slices(spark):
    df = spark.range(120_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0 AS ts", "id AS seq"
    )
    scanned_df = ordered.OrderedGroups(df, ["key"], ["ts", "seq"]).scan(
        df, place=ordered.row_number()
    )
    slices_df = scanned_df.groupBy("key", ordered.SLICE_COLUMN).agg(
        F.count("*").alias("rows"), F.max("place").alias("place")
    )
    ((max_slice_size, max_row_number),) = slices_df.selectExpr(
        "max(rows)", "max(place)"
    ).collect()
    assert max_slice_size < 120_000 / 8
    assert max_row_number == 40_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    rng = random.Random(3)
    left_df = strained.createDataFrame(
        [(skewed_key(rng), i) for i in range(200)], "key string, a bigint"
    )
    right_df = strained.createDataFrame(
        [(skewed_key(rng), i) for i in range(60)], "key string, b bigint"
    )
    left_hot_keys = HotKeys.find(left_df, ["key"], ["a"])
    right_hot_keys = HotKeys.find(right_df, ["key"], ["b"]) if how == "inner" else None
    assert max(left_hot_keys.pieces.values()) > 4
    expected_df = left_df.join(
        right_df.withColumnRenamed("key", "other"),
        F.expr("key = other AND a < 2 * b"),
        how,
    ).drop("other")
    assert_same_rows(
        salted_join(
            left_df, right_df, left_hot_keys, how, F.expr("a < 2 * b"), right_hot_keys
        ),
        expected_df,
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    hot_keys = HotKeys(["id"], ["id"], {1: 2})
    with pytest.raises(ValueError):
        salted_join(df, df, hot_keys, "full")
    with pytest.raises(TypeError):
        salted_join(df, df.selectExpr("int(id) AS id"), hot_keys)


def test_lookup_join_broadcasts_only_below_size_threshold(spark, strained):
    for session, is_broadcast in ((spark, True), (strained, False)):
        facts_df = session.range(100).selectExpr("id", "id % 7 AS key")
        dimension_df = session.range(5).toDF("key")
        assert (
            "BroadcastHashJoin"
            in physical_plan(lookup_join(facts_df, dimension_df, ["key"], ["id"]))
        ) == is_broadcast


def test_latest_and_first_by_key_return_whole_rows(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, 2, "tie"),
        ("a", 2, 3, None),
        (None, 1, 4, "no key"),
    ]
    df = spark.createDataFrame(
        rows, "key string, ts int, seq int, `dotted.name` string"
    )
    assert set(collect_sorted_rows(get_latest_by_key(df, ["key"], ["ts", "seq"]))) == {
        rows[2],
        rows[3],
    }
    assert set(collect_sorted_rows(get_first_by_key(df, ["key"], ["ts", "seq"]))) == {
        rows[0],
        rows[3],
    }


def test_as_of_join_selects_highest_priority_effective_version(any_session):
    rng = random.Random(5)
    facts = [
        (i, skewed_key(rng), rng.choice([None, *map(at, range(20))]))
        for i in range(300)
    ]
    versions = [
        (skewed_key(rng), rng.choice([None, *map(at, range(20))]), i, f"v{i}")
        for i in range(80)
    ]

    def get_expected_label(key, time):
        effective_versions = [
            v
            for v in versions
            if None not in (key, time, v[1]) and v[0] == key and v[1] <= time
        ]
        return (
            max(effective_versions, key=lambda version: version[2])[3]
            if effective_versions
            else None
        )

    joined_df = as_of_join(
        any_session.createDataFrame(facts, "id int, key string, ts timestamp"),
        any_session.createDataFrame(
            versions, "key string, valid_from timestamp, priority int, label string"
        ),
        key="key",
        time="ts",
        value="label",
        row_id=["id"],
    )
    assert collect_sorted_rows(joined_df) == sorted(
        ((*fact, get_expected_label(*fact[1:])) for fact in facts), key=repr
    )


@given(seed=seeds)
def test_interval_semi_and_anti_joins_match_brute_force(strained, seed):
    rng = random.Random(seed)
    left_rows, right_rows = (
        [(i, skewed_key(rng), at(rng.randrange(400))) for i in range(size)]
        for size in (400, 60)
    )
    tolerance = timedelta(seconds=7)
    matched_rows = {
        a
        for a, b in itertools.product(left_rows, right_rows)
        if a[1] and a[1] == b[1] and abs(a[2] - b[2]) <= tolerance
    }
    left_df, right_df = (
        strained.createDataFrame(rows, "id int, key string, ts timestamp")
        for rows in (left_rows, right_rows)
    )
    hot_keys = HotKeys.find(left_df, ["key"], ["id"])
    assert collect_sorted_rows(
        interval_semi_join(left_df, right_df, hot_keys, tolerance)
    ) == sorted(matched_rows, key=repr)
    assert collect_sorted_rows(
        interval_anti_join(left_df, right_df, hot_keys, tolerance)
    ) == sorted(set(left_rows) - matched_rows, key=repr)


def test_adjacent_intervals_merge_across_multiple_slices(spark):
    intervals = [
        (0, 0, 1),
        (0, 2, 3),
        (0, 4, 5),
        (1, 5, 6),
        (1, 6, 7),
        (2, 7, 8),
        (2, 9, 10),
        (5, 11, 12),
        (6, 12, None),
    ]
    rows = [
        ("key", slice_no, at(start), end and at(end), 1)
        for slice_no, start, end in intervals
    ]
    df = spark.createDataFrame(
        rows,
        "key string, slice_no int, started_at timestamp, ended_at timestamp, n int",
    )
    merged_df = merge_adjacent_intervals(df, ["key"], {"n": "sum(n)"}).drop("key")
    expected = {
        (at(0), at(1), 1),
        (at(2), at(3), 1),
        (at(4), at(8), 4),
        (at(9), at(10), 1),
        (at(11), None, 2),
    }
    assert set(collect_sorted_rows(merged_df)) == expected


def test_percentiles_match_sorted_values_at_floor_rank(any_session):
    rng = random.Random(7)
    groups = {
        "one": [5],
        "two": [1, 2],
        "four": [1, 2, 3, 4],
        "many": [rng.randrange(-99, 200) for _ in range(700)],
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("one", None)]
    percentiles = (0, 29, 50, 99, 100)
    summary_df = summarize_distribution(
        any_session.createDataFrame(rows, "name string, x double"),
        ["name"],
        "x",
        percentiles,
    )
    for row in summary_df.collect():
        values = sorted(groups.pop(row.name))
        assert (row.row_count, row.avg_x) == pytest.approx(
            (len(values), sum(values) / len(values))
        )
        for percentile in percentiles:
            assert (
                row[f"p{percentile}_x"]
                == values[min(len(values) * percentile // 100, len(values) - 1)]
            )
    assert not groups


@pytest.mark.parametrize(
    ("size", "advance", "grace"),
    [(60, 1, 60), (10, 10, 0), (10, 3, 4), (2.5, 0.5, 0.75)],
)
def test_hopping_windows_match_row_by_row_replay(strained, size, advance, grace):
    rng = random.Random(11)
    event_times = [
        i + rng.choice([0, 0.25, -3, -12.5, -70, -130]) for i in range(-50, 150)
    ]
    expected_counts, expected_missed = Counter(), []
    for i, time in enumerate(event_times):
        window_starts = [
            n * advance
            for n in range(-500, 500)
            if n * advance <= time < n * advance + size
        ]
        open_window_starts = [
            start
            for start in window_starts
            if max(event_times[: i + 1]) < start + size + grace
        ]
        expected_counts.update(open_window_starts)
        expected_missed.append(len(window_starts) - len(open_window_starts))

    windows = HoppingWindows(
        *(timedelta(seconds=seconds) for seconds in (size, advance, grace))
    )
    df = strained.createDataFrame(
        [(seq, float(time)) for seq, time in enumerate(event_times)],
        "seq bigint, time double",
    )
    events_df = with_stream_time(df.selectExpr("seq", "timestamp_seconds(time) AS ts"))
    totals_df = windows.totals(events_df, {"n": "1"}, drop_late=True)
    assert (
        dict(totals_df.selectExpr("double(window_start)", "n").collect())
        == expected_counts
    )
    assert dict(events_df.select("seq", windows.missed()).collect()) == dict(
        enumerate(expected_missed)
    )


def test_hopping_windows_reject_advance_larger_than_size():
    with pytest.raises(ValueError):
        HoppingWindows(size=timedelta(seconds=1), advance=timedelta(seconds=2))


@given(seed=seeds)
def test_item_pair_counts_match_brute_force(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "é", "🥞", "￮", *map(str, range(60))]
    baskets = [
        None,
        names,
        *(rng.choices(names, k=rng.randrange(6)) for _ in range(200)),
    ]
    itemsets = [sorted(set(basket) - {None}) for basket in baskets if basket]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(
        pair for items in itemsets for pair in itertools.combinations(items, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], sum(map(bool, itemsets)))
        for (a, b), n in pair_counts.items()
    ]

    counts_df = count_item_pairs(
        spark.createDataFrame(
            [(basket,) for basket in baskets], "things array<string>"
        ),
        "things",
    )
    actual_df = counts_df.select(
        "item_a", "item_b", "together", "count_a", "count_b", "basket_total"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected, key=repr)


def test_flatten_structs_uses_dotted_names_and_preserves_arrays(spark):
    flattened_df = flatten_structs(
        spark.sql("SELECT 1 AS id, struct(2 AS b, struct(array(3) AS d) AS c) AS a")
    )
    assert flattened_df.first().asDict() == {"id": 1, "a.b": 2, "a.c.d": [3]}
