"""Streaming results are independent of batch boundaries and crashes."""

import threading
from contextlib import contextmanager

import pytest

from orderpulse import settings
from orderpulse.functions.times import DAY
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.plans.registry import JOBS
from orderpulse.storage import folders
from tests import awkward_data
from tests.comparison import assert_same_rows, run_reference_query
from tests.support import running_ahead

# The inputs that each job receives incrementally. All other inputs are written in full up front.
STREAMING_JOB_INPUTS = {
    "raw_to_serving_tables": ["topic_messages"],
    "run_stream_processor": ["order_events", "status_events"],
    "decode_order_messages": ["topic_messages"],
    "decode_status_messages": ["topic_messages"],
    "ingest_ping_messages": ["topic_messages"],
    "decode_catalog_messages": ["catalog_messages"],
    "product_table_from_changes": ["product_changes"],
    "merge_user_changes": ["user_changes"],
    "ingest_orders": ["order_events"],
    "ingest_order_items_enriched": ["order_events"],
    "upsert_orders_enriched": ["order_events", "status_events"],
    "upsert_delivery_positions": ["delivery_pings"],
    "order_window_stores": ["order_events"],
    "live_overview_feed": ["order_events"],
    "running_order_total": ["order_events"],
    "orders_overview_from_windows": ["order_events"],
    "enrich_order_items": ["order_events"],
    "enrich_orders_with_status": ["order_events", "status_events"],
    "publish_placed_statuses": ["order_events"],
    "release_due_events": ["status_events", "delivery_pings"],
    "stream_order_rollups": ["order_events"],
    "stream_dedupe_orders": ["order_events"],
    "stream_popular_categories": ["order_events"],
    "stream_area_traffic": ["delivery_pings"],
    "stream_stuck_alerts": ["status_events"],
    "stream_undelivered_orders": ["order_events", "status_events"],
}
CLOCK_DEPENDENT_JOBS = {"release_due_events", "stream_undelivered_orders"}
NUM_BATCHES = 3


class SimulatedCrash(Exception):
    pass


class CrashInjector:
    """Injects a crash after each folder commit, to test recovery between every two consecutive commits."""

    def __init__(self):
        self._staged = folders.staged
        self._crashes: dict[str, int] = {}
        self._lock = threading.Lock()

    @contextmanager
    def staged(self, spark, parent, name):
        with self._staged(spark, parent, name) as staging_path:
            yield staging_path
        with self._lock:
            for output_dir in self._crashes:
                if parent.startswith(output_dir):
                    self._crashes[output_dir] += 1
                    raise SimulatedCrash(f"after {parent}/{name}")

    def run_until_done(self, output_dir, job):
        with self._lock:
            self._crashes[output_dir] = 0
        while True:
            previous_crash_count = self._crashes[output_dir]
            try:
                return job(), previous_crash_count
            except Exception:
                if self._crashes[output_dir] == previous_crash_count:
                    raise


@pytest.fixture(scope="module")
def interrupted_results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")
    injector = CrashInjector()
    tables = awkward_data.tables_with_extreme_times()

    def run_with_crashes(job):
        session = spark.newSession()
        session.conf.set(settings.MAX_FILES_PER_TRIGGER_KEY, "1")
        session.conf.set(settings.HOT_KEY_MIN_ROWS_KEY, "1")
        session.conf.set(settings.ROWS_PER_STEP_KEY, "50")
        session.conf.set("spark.sql.shuffle.partitions", "3")
        data_dir = base_dir / job / "data"
        output_dir = str(base_dir / job / "output")

        def write_batch(batch_index):
            batch_tables = {
                name: _get_batch(tables[name], batch_index)
                for name in STREAMING_JOB_INPUTS[job]
            }
            awkward_data.write_tables(
                data_dir,
                {**tables, **batch_tables} if batch_index == 0 else batch_tables,
                f"part-{batch_index}",
            )

        write_batch(0)
        JOBS[job](
            session,
            str(data_dir),
            output_dir=output_dir,
            **({"now": DEFAULT_NOW - 2 * DAY} if job in CLOCK_DEPENDENT_JOBS else {}),
        )
        for batch_index in range(1, NUM_BATCHES):
            write_batch(batch_index)
        result_df, crash_count = injector.run_until_done(
            output_dir, lambda: JOBS[job](session, str(data_dir), output_dir=output_dir)
        )
        return result_df.toArrow(), run_reference_query(job, str(data_dir)), crash_count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "staged", injector.staged)
        patch.setattr("orderpulse.storage.tables._FAN_IN", 2)
        patch.setattr("orderpulse.storage.tables._BACKLOG_LEVEL", 0)
        with running_ahead(request, run_with_crashes) as results:
            yield results


@pytest.mark.parametrize("job", STREAMING_JOB_INPUTS)
def test_incremental_job_recovers_from_crash_after_every_commit(
    request, interrupted_results, job
):
    actual, expected, crash_count = interrupted_results[request.node.nodeid].result()
    assert crash_count >= NUM_BATCHES - 1
    assert_same_rows(actual, expected)


def _get_batch(rows, batch_index):
    return rows[
        len(rows)
        * batch_index
        // NUM_BATCHES : len(rows)
        * (batch_index + 1)
        // NUM_BATCHES
    ]
