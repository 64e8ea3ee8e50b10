"""Test approximate jobs against their error bounds and models against holdout accuracy."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from orderpulse.analytics import sales
from orderpulse.functions.times import HOUR
from orderpulse.plans import sql
from orderpulse.plans.defaults import FORECAST_CUTOFF, DEFAULT_NOW, TRAINING_CUTOFF
from orderpulse.plans.registry import JOBS
from orderpulse.storage.snapshots import read_snapshot
from tests import awkward_data
from tests.comparison import (
    assert_same_rows,
    run_query_with_shared_definitions,
    run_reference_query,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(query, data_dir):
    return [
        tuple(row.values())
        for row in run_query_with_shared_definitions(query, data_dir).to_pylist()
    ]


def test_delivery_eta_approximates_great_circle_and_is_null_without_user_location(
    any_session, data_dir
):
    query = """SELECT seq, metres FROM order_events LEFT JOIN shop_users u USING (user_id)
        LEFT JOIN kitchen_distances d ON d.lat = u.lat::DOUBLE AND d.lon = u.lon::DOUBLE ORDER BY seq"""
    expected_seqs, expected_distances = zip(*query_exact_rows(query, data_dir))
    estimates = JOBS["delivery_eta"](any_session, data_dir).orderBy("seq").collect()
    assert tuple(row.seq for row in estimates) == expected_seqs
    distances, minutes = np.array(
        [(row.distance_m, row.minutes_to_deliver) for row in estimates], float
    ).T
    np.testing.assert_allclose(
        distances, np.array(expected_distances, float), rtol=0.006, equal_nan=True
    )
    np.testing.assert_allclose(minutes, distances / 2500, equal_nan=True)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    query = """SELECT status, list_sort(list(waited)) FROM current_pairs
        WHERE status NOT IN ('DELIVERED', 'OUT_FOR_DELIVERY') GROUP BY status"""
    latencies_by_status = dict(query_exact_rows(query, data_dir))
    for row in JOBS["status_latency_approx"](spark, data_dir).collect():
        latencies = latencies_by_status.pop(row.status)
        assert (row.order_count, row.min_seconds, row.max_seconds) == (
            len(latencies),
            latencies[0],
            latencies[-1],
        )
        for percentile in (50, 75, 90, 99):
            ranks = np.flatnonzero(np.array(latencies) == row[f"p{percentile}_seconds"])
            assert (
                np.abs(ranks - len(latencies) * percentile // 100).min()
                <= len(latencies) / 100 + 1
            )
    assert not latencies_by_status


def test_product_reach_stays_within_error_bound_after_restart(
    spark, sample_dir, tmp_path
):
    orders = awkward_data.tables()["order_events"]
    output_dir = str(tmp_path / "output")
    for name, rows in (("first", orders[:50]), ("second", orders[50:])):
        incremental_dir = awkward_data.write_tables(
            tmp_path / "data", {"order_events": rows}, name
        )
        resumed_df = JOBS["product_reach_approx"](
            spark, incremental_dir, output_dir=output_dir
        )

    query = """SELECT product_id, count(*), coalesce(sum(quantity), 0), count(DISTINCT order_id),
        count(DISTINCT user_id) FROM entries WHERE product_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    for reach_df, data_dir in (
        (resumed_df, incremental_dir),
        (JOBS["product_reach_approx"](spark, sample_dir), sample_dir),
    ):
        for row, expected in zip(
            sorted(reach_df.collect()), query_exact_rows(query, data_dir), strict=True
        ):
            assert row[:3] == expected[:3]
            assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_user_sketches_estimate_distinct_users_by_hour_day_and_range(
    any_session, data_dir, tmp_path
):
    rollup_df = JOBS["distinct_users_rollup_approx"](
        any_session, data_dir, output_dir=str(tmp_path)
    )
    query = """SELECT unit, epoch_us(date_trunc(nullif(unit, 'all'), ts)), count(*), count(DISTINCT user_id)
        FROM timed_orders, unnest(['hour', 'day', 'all']) AS u(unit) GROUP BY ALL ORDER BY ALL"""
    rows = rollup_df.selectExpr(
        "granularity", "unix_micros(bucket_start)", "order_count", "approx_users"
    ).collect()
    for row, expected in zip(
        sorted(rows), query_exact_rows(query, data_dir), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3] == pytest.approx(
            expected[3], rel=0.03, abs=2 if expected[3] else 0
        )

    sketches_df = read_snapshot(any_session, str(tmp_path))["hourly_users"]
    estimate = sales.estimate_distinct_users_between(
        sketches_df, FORECAST_CUTOFF, FORECAST_CUTOFF + 5 * HOUR
    ).first()
    in_range = "ts >= '2025-03-14 12:00:00' AND ts < '2025-03-14 17:00:00'"
    (expected,) = query_exact_rows(
        f"SELECT count(*), count(DISTINCT user_id) FROM timed_orders WHERE {in_range}",
        data_dir,
    )
    assert tuple(estimate) == pytest.approx(expected, rel=0.03)


def test_user_sketches_stay_within_error_bound_at_high_cardinality(spark):
    orders_df = spark.range(2_000_000).selectExpr(
        "timestamp_seconds(id DIV 20) AS ts", "id % 1000000 AS user_id"
    )
    for row in sales.roll_up_distinct_users(
        sales.build_hourly_user_sketches(orders_df)
    ).collect():
        assert row.approx_users == pytest.approx(
            min(row.order_count, 1_000_000), rel=0.03
        )


def test_delivery_time_model_outperforms_median_baseline(spark, sample_dir):
    labels_query = """SELECT order_id, o.ts, min(s.ts) AS done, (epoch_us(done) - epoch_us(o.ts)) / 1e6 AS seconds
        FROM distinct_orders o JOIN typed_statuses s USING (order_id) WHERE status = 'DELIVERED'
        GROUP BY order_id, o.ts HAVING seconds BETWEEN 0 AND 7200"""
    ((median,),) = query_exact_rows(
        f"SELECT median(seconds) FROM ({labels_query}) WHERE done < '2025-03-15'",
        sample_dir,
    )
    holdout_labels = dict(
        query_exact_rows(
            f"SELECT order_id, seconds FROM ({labels_query}) WHERE ts >= '2025-03-15'",
            sample_dir,
        )
    )

    predictions = (
        JOBS["delivery_time_model"](spark, sample_dir)
        .toPandas()
        .dropna(subset="actual_seconds")
    )
    assert dict(zip(predictions.order_id, predictions.actual_seconds)) == holdout_labels
    model_mae, baseline_mae = (
        (predictions.actual_seconds - predicted).abs().mean()
        for predicted in (predictions.predicted_seconds, median)
    )
    assert model_mae <= 0.8 * baseline_mae


@pytest.mark.parametrize(
    "cutoff", [datetime(2020, 1, 1), TRAINING_CUTOFF, DEFAULT_NOW - HOUR]
)
def test_delivery_time_model_scores_every_order_after_cutoff(
    spark, awkward_dir, cutoff
):
    predictions = JOBS["delivery_time_model"](
        spark, awkward_dir, cutoff=cutoff
    ).toPandas()
    expected = query_exact_rows(
        f"SELECT order_id FROM distinct_orders WHERE ts >= '{cutoff:%Y-%m-%d %H:%M:%S}'",
        awkward_dir,
    )
    assert sorted(zip(predictions.order_id)) == sorted(expected)
    assert predictions.predicted_seconds.between(0, 7200).all()


def test_demand_forecast_outperforms_mean_baseline(any_session, sample_dir):
    query = "SELECT floor((epoch(ts) - epoch(TIMESTAMP '2025-03-14 12:00:00')) / 3600)::INT FROM distinct_orders"
    hourly_counts = Counter(hour for (hour,) in query_exact_rows(query, sample_dir))
    mean = np.mean([hourly_counts[hour] for hour in range(min(hourly_counts), 0)])

    forecast = (
        JOBS["order_demand_forecast"](any_session, sample_dir)
        .orderBy("hour_start")
        .toArrow()
        .to_pandas()
    )
    assert list(forecast.hour_start) == [
        FORECAST_CUTOFF + hour * HOUR for hour in range(24)
    ]
    assert list(forecast.actual_orders) == [hourly_counts[hour] for hour in range(24)]
    model_mae, baseline_mae = (
        (forecast.actual_orders - predicted).abs().mean()
        for predicted in (forecast.predicted_orders, mean)
    )
    assert model_mae <= 0.6 * baseline_mae


def test_orders_after_cutoff_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    spike_orders = [
        {
            "seq": 9000 + i,
            "order_id": f"rush-{i}",
            "created_at": FORECAST_CUTOFF.isoformat(),
        }
        for i in range(500)
    ]
    spike_dir = awkward_data.write_tables(
        tmp_path, {"order_events": awkward_data.tables()["order_events"] + spike_orders}
    )
    baseline_df, spike_df = (
        JOBS["order_demand_forecast"](spark, input_dir)
        for input_dir in (awkward_dir, spike_dir)
    )
    assert_same_rows(spike_df.drop("actual_orders"), baseline_df.drop("actual_orders"))


def ordered_products(data_dir, comparison_op):
    catalog = set(
        run_reference_query("product_table_from_changes", data_dir)[
            "product_id"
        ].to_pylist()
    )
    products_by_user = defaultdict(set)
    query = f"""SELECT user_id, product_id FROM entries SEMI JOIN distinct_orders USING (seq)
        WHERE ts {comparison_op} '2025-03-15'"""
    for user, product in query_exact_rows(query, data_dir):
        if user is not None and product in catalog:
            products_by_user[user].add(product)
    return catalog, products_by_user


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    (_, train), (_, holdout) = ordered_products(data_dir, "<"), ordered_products(
        data_dir, ">="
    )
    popular_products = [
        product
        for product, _ in Counter(
            p for purchased in train.values() for p in purchased
        ).most_common()
    ]
    baseline_hits = sum(
        len(
            holdout[user] & set([p for p in popular_products if p not in purchased][:5])
        )
        for user, purchased in train.items()
    )
    recommendations = JOBS["product_recommendations"](spark, data_dir).collect()
    hits = sum(row.product_id in holdout[row.user_id] for row in recommendations)
    assert hits >= 1.1 * baseline_hits


def test_matrix_and_join_scoring_recommend_same_unpurchased_products(
    spark, strained, data_dir
):
    matrix_result, join_result = (
        JOBS["product_recommendations"](session, data_dir).toArrow()
        for session in (spark, strained)
    )
    assert_same_rows(join_result, matrix_result)
    catalog, purchased = ordered_products(data_dir, "<")
    recommendations_by_user = dict(
        list(matrix_result.to_pandas().sort_values("rank_no").groupby("user_id"))
    )
    assert set(recommendations_by_user) == {
        user for user in purchased if catalog - purchased[user]
    }
    for user, recommendations in recommendations_by_user.items():
        assert list(recommendations.rank_no) == list(
            range(1, min(5, len(catalog - purchased[user])) + 1)
        )
        assert (
            recommendations.product_id.is_unique
            and set(recommendations.product_id) <= catalog - purchased[user]
        )
        assert recommendations.score.is_monotonic_decreasing


@pytest.mark.parametrize("job", sorted(set(JOBS) - set(sql.names())))
def test_job_without_reference_query_handles_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).count() == (
        24 if job == "order_demand_forecast" else 0
    )
