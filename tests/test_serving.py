"""Tests for the dashboard, lookups and analyst SQL, served from event logs and from stored tables."""

import pytest
from pyspark.errors import ParseException

from orderpulse.functions.times import DAY
from orderpulse.plans import ingestion, operations
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.serving import analyst_sql, tracking
from orderpulse.serving.panels import recent_orders
from orderpulse.serving.store import ServingStore
from orderpulse.serving.tables import LogViews
from orderpulse.storage.snapshots import read_snapshot
from tests import awkward_data
from tests.comparison import (
    assert_same_rows,
    run_query_with_shared_definitions,
    run_reference_query,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    store = ServingStore(spark, str(tmp_path_factory.mktemp("store")))
    store.backfill(LogViews(spark, awkward_dir))
    return store


@pytest.fixture(scope="module")
def stored_tables(store):
    return store.snapshot()


@pytest.mark.parametrize(
    "job",
    [
        "dashboard_refresh",
        "adhoc_sql",
        "recent_orders",
        "status_latency",
        "order_detail",
        "order_status_history",
        "user_orders",
    ],
)
def test_job_reads_from_store_without_event_logs(spark, store, awkward_dir, job):
    result_df = getattr(operations, job)(spark, "/no/logs", store_dir=store.path)
    assert_same_rows(result_df, run_reference_query(job, awkward_dir))


def test_missing_store_raises_file_not_found(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        operations.orders_overview(spark, awkward_dir, store_dir=str(tmp_path))


def test_file_arriving_during_refresh_is_excluded_from_all_panels(
    spark, tmp_path, monkeypatch
):
    def write_order(seq, price):
        order = {
            "seq": seq,
            "order_id": str(seq),
            "created_at": DEFAULT_NOW.isoformat(),
            "price": price,
            "arrived_at": DEFAULT_NOW,
        }
        return awkward_data.write_tables(
            tmp_path, {"order_events": [order]}, f"part-{seq}"
        )

    def recent_orders_with_concurrent_write(orders, now):
        write_order(2, 10.0)
        return recent_orders(orders, now)

    monkeypatch.setattr(
        "orderpulse.serving.panels.recent_orders", recent_orders_with_concurrent_write
    )
    dashboard_df = operations.dashboard_refresh(spark, write_order(1, 1.0)).select(
        "panel", "figure"
    )
    assert dict(collect_sorted_rows(dashboard_df)) == {
        "orders_overview": 1,
        "period_summary": 1,
        "orders_per_minute": 1,
    }


def test_dashboard_from_raw_messages_matches_dashboard_from_event_logs(
    spark, awkward_dir
):
    assert_same_rows(
        ingestion.raw_to_dashboard(spark, awkward_dir),
        run_reference_query("dashboard_refresh", awkward_dir),
    )


def test_refresh_stores_full_panels_and_empties_them_when_data_is_stale(
    spark, awkward_dir, tmp_path
):
    operations.dashboard_refresh(spark, awkward_dir, output_dir=str(tmp_path))
    panels = read_snapshot(spark, str(tmp_path))
    assert len(panels) == 8
    for name, panel_df in panels.items():
        assert_same_rows(panel_df, run_reference_query(name, awkward_dir))

    assert operations.dashboard_refresh(
        spark, awkward_dir, now=DEFAULT_NOW + DAY, output_dir=str(tmp_path)
    ).isEmpty()
    assert all(
        panel_df.isEmpty() for panel_df in read_snapshot(spark, str(tmp_path)).values()
    )


def test_lookup_by_order_id_and_user_id(spark, stored_tables, awkward_dir):
    order_details_df, user_orders_df = (
        spark.createDataFrame(run_reference_query(job, awkward_dir))
        for job in ("order_detail", "user_orders")
    )
    assert_same_rows(
        tracking.track_order(stored_tables, "busy"),
        order_details_df.filter("order_id = 'busy'"),
    )
    assert_same_rows(
        tracking.user_orders(stored_tables.current_orders, user_id=1),
        user_orders_df.filter("user_id = 1"),
    )
    assert_same_rows(
        operations.order_detail(spark, awkward_dir, order_id="busy"),
        order_details_df.filter("order_id = 'busy'"),
    )
    assert tracking.track_order(stored_tables, "x' OR '1' = '1").isEmpty()


@pytest.mark.parametrize(
    ("history", "definition"), [(False, "current_pairs"), (True, "pairs")]
)
def test_analyst_sql_returns_current_rows_or_full_history(
    stored_tables, awkward_dir, history, definition
):
    query = "SELECT order_id, ts FROM orders_enriched WHERE status != :label ORDER BY ts, order_id;"
    result_df = analyst_sql.run_query(
        stored_tables, query, {"label": "it's bound"}, history=history
    )
    reference_query = f"SELECT order_id, ts FROM {definition} WHERE status IS NOT NULL ORDER BY ts, order_id"
    assert_same_rows(
        result_df,
        run_query_with_shared_definitions(reference_query, awkward_dir),
        ordered=True,
    )


def test_analyst_sql_rejects_non_query_statements(stored_tables):
    with pytest.raises(ParseException):
        analyst_sql.run_query(stored_tables, "DROP VIEW orders")


def test_invalid_area_raises_value_error(spark, awkward_dir):
    with pytest.raises(ValueError):
        operations.delayed_in_area(spark, awkward_dir, area="POLYGON((0 0, 1 1))")
