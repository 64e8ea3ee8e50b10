"""Test jobs with non-default options."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderpulse.analytics.areas import GridIndex
from orderpulse.domain import Position
from orderpulse.functions.polygons import Box
from orderpulse.functions.times import DAY, HOUR, MINUTE
from orderpulse.plans import audits, delivery, ingestion, operations, sales, streams
from orderpulse.plans.defaults import DEFAULT_NOW
from tests import awkward_data
from tests.comparison import (
    assert_same_rows,
    run_query_with_shared_definitions,
    run_reference_query,
)
from tests.support import physical_plan


def test_tumbling_windows_with_long_grace_period_match_hourly_totals(
    spark, awkward_dir
):
    windows_df = streams.order_window_stores(
        spark, awkward_dir, size=HOUR, advance=HOUR, grace=9 * DAY
    )
    query = """SELECT date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
        count(*) AS order_count, coalesce(sum(price), 0) AS revenue FROM timed_orders GROUP BY window_start"""
    assert_same_rows(windows_df, run_query_with_shared_definitions(query, awkward_dir))


def test_stream_processor_accepts_custom_input_and_output_names(
    spark, awkward_dir, tmp_path
):
    input_names = {
        "order_events": "sales",
        "status_events": "steps",
        "product_changes": "menu",
    }
    for table, name in input_names.items():
        shutil.copytree(f"{awkward_dir}/{table}.parquet", tmp_path / f"{name}.parquet")
    output_df = streams.run_stream_processor(
        spark,
        str(tmp_path),
        input_names=input_names,
        items_topic="lines",
        orders_topic="pairs",
        output_dir=f"{tmp_path}/out",
    )
    assert_same_rows(
        output_df, run_reference_query("run_stream_processor", awkward_dir)
    )
    assert {topic.name for topic in (tmp_path / "out" / "topics").iterdir()} == {
        "lines",
        "pairs",
    }


def test_sweep_with_custom_retention_deletes_expired_data_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def run_sweep():
        return ingestion.retention_sweep(
            spark, awkward_dir, retention=2 * HOUR, output_dir=str(tmp_path)
        )

    expected_df = (
        run_sweep()
        .filter("rows_kept > 0")
        .withColumn("rows_before", F.col("rows_kept"))
    )
    assert_same_rows(expected_df.toArrow(), run_sweep())
    stored_df = spark.read.schema("ts timestamp").parquet(
        str(tmp_path), recursiveFileLookup=True
    )
    assert min(stored_df.toArrow()["ts"].to_pylist()) == DEFAULT_NOW - 2 * HOUR


def test_grid_index_filters_by_time_range_and_bounding_box(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    delivery.ping_grid_index(session, awkward_dir, output_dir=str(tmp_path))
    actual_df = GridIndex(session, str(tmp_path)).read(
        DEFAULT_NOW - HOUR, DEFAULT_NOW - MINUTE, Box(77.59, 12.96, 77.60, 12.97)
    )
    query = """SELECT seq FROM positions, clock WHERE ts BETWEEN now - INTERVAL 1 HOUR AND now - INTERVAL 1 MINUTE
        AND lat BETWEEN 12.96 AND 12.97 AND lon BETWEEN 77.59 AND 77.60"""
    assert not actual_df.isEmpty()
    assert_same_rows(
        actual_df.select("seq"), run_query_with_shared_definitions(query, awkward_dir)
    )
    assert "GreaterThanOrEqual(delivery_lat,12.96)" in physical_plan(actual_df)


@pytest.mark.parametrize("job", [delivery.ping_grid_index, delivery.ping_hexagon_index])
def test_position_index_ingests_pings_incrementally_without_duplicates(
    spark, tmp_path, job
):
    pings = awkward_data.tables()["delivery_pings"]
    data_dir = tmp_path / "data"
    index_dir = tmp_path / "index"
    for run, new_pings in enumerate([pings[::2], pings[1::2], []]):
        awkward_data.write_tables(
            data_dir, {"delivery_pings": new_pings}, f"part-{run}"
        )
        actual_df = job(spark, str(data_dir), output_dir=str(index_dir)).selectExpr(
            "sum(ping_count) AS pings"
        )
        assert_same_rows(
            actual_df,
            run_query_with_shared_definitions(
                "SELECT count(*) AS pings FROM positions", str(data_dir)
            ),
        )
    assert len(list(index_dir.glob("batch=*"))) == 2


@pytest.mark.parametrize("area_id", [0, 2, 3])
def test_delayed_in_area_accepts_custom_polygon(spark, awkward_dir, area_id):
    reference_df = spark.createDataFrame(
        run_reference_query("deliveries_in_areas", awkward_dir)
    )
    delayed_df = operations.delayed_in_area(
        spark, awkward_dir, area=awkward_data.AREAS[area_id]
    )
    assert not delayed_df.isEmpty()
    assert_same_rows(
        delayed_df,
        reference_df.filter(f"area_id = {area_id}").select(*delayed_df.columns),
    )


def test_delivery_eta_uses_custom_kitchen_location_and_speed(spark, awkward_dir):
    estimates_df = delivery.delivery_eta(
        spark, awkward_dir, kitchen=Position(90, 0), speed_kmh=60
    )
    for row in estimates_df.filter("distance_m IS NOT NULL").collect():
        assert row.distance_m == pytest.approx(
            (90 - float(row.lat)) * 111_230, rel=1e-3
        )
        assert row.minutes_to_deliver == pytest.approx(row.distance_m / 1000)


def test_stop_spans_entire_trip_when_every_leg_meets_thresholds(strained, awkward_dir):
    stops_df = delivery.delivery_stops(
        strained, awkward_dir, slow_speed=1e18, min_duration=timedelta(0)
    )
    query = """SELECT order_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS ping_count
        FROM tracks GROUP BY order_id HAVING ping_count > 1"""
    assert_same_rows(
        stops_df.drop("stop_seconds", "lat", "lon"),
        run_query_with_shared_definitions(query, awkward_dir),
    )


def test_min_baskets_and_positions_options_filter_rows(spark, awkward_dir):
    frequent_pairs_df = spark.createDataFrame(
        run_reference_query("products_bought_together", awkward_dir)
    ).filter("basket_count >= 3")
    assert_same_rows(
        sales.products_bought_together(spark, awkward_dir, min_baskets=3),
        frequent_pairs_df,
    )
    assert {
        row.record_no
        for row in audits.topic_peek(spark, awkward_dir, positions=[3, 10**9]).collect()
    } == {3}
