"""Tests for sinks: idempotent and atomic writes, compaction, retention and safe deletion."""

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from orderpulse.functions.times import DAY, HOUR, parse_iso_timestamp
from orderpulse.operators.intervals import get_time_span
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.serving.store import ServingStore, IncompleteSweepError
from orderpulse.serving.tables import LogViews
from orderpulse.settings import preferred_settings
from orderpulse.storage import folders, scratch, tables
from orderpulse.storage.bookmarks import Bookmark
from orderpulse.storage.snapshots import publish_snapshot, read_snapshot
from orderpulse.storage.tables import CounterTable, ResultTable, Table, UpsertTable
from tests import awkward_data
from tests.support import physical_plan, collect_sorted_rows

TIMESTAMPED_SCHEMA = "id int, ts timestamp"


@pytest.fixture
def new_process(monkeypatch):
    """Return a callable that simulates a process restart by resetting folder ownership tracking."""
    return lambda: [
        monkeypatch.setattr(folders, attr_name, set())
        for attr_name in ("_created_here", "_committed_here")
    ]


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] {a,b}"), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.write(spark.range(2), 0)
    table.write(spark.range(5), 0)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id"), 1
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.write(spark.range(2, 3), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("kind", "options", "expected", "folder_count"),
    [
        (Table, {}, [(batch_id % 2, 10 - batch_id) for batch_id in range(9)], 3),
        (UpsertTable, {"keys": ["key"], "order": ["value"]}, [(0, 10), (1, 9)], 2),
        (ResultTable, {"keys": ["key"]}, [(0, 2), (1, 3)], 2),
        (CounterTable, {"keys": ["key"]}, [(0, 30), (1, 24)], 2),
    ],
)
def test_compaction_preserves_table_contents(
    spark, tmp_path, monkeypatch, kind, options, expected, folder_count
):
    monkeypatch.setattr(tables, "_FAN_IN", 2)
    monkeypatch.setattr(tables, "_BACKLOG_LEVEL", 0)
    table = kind(spark, str(tmp_path), "key int, value bigint", **options)
    for batch_id in [*range(9), 3]:
        table.write(
            spark.sql(f"SELECT {batch_id % 2} AS key, {10 - batch_id} AS value"),
            batch_id,
        )
    assert sorted(collect_sorted_rows(table.read())) == sorted(expected)
    assert len(list(tmp_path.iterdir())) - len(table.obsolete_folders()) == folder_count


def test_compacting_small_batches_does_not_rewrite_initial_backlog(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.write(spark.range(100), 0)
    backlog_files = set(table.read().inputFiles())
    for batch_id in range(1, 18):
        table.write(spark.range(1), batch_id)
    assert len(table.obsolete_folders()) == 16
    assert table.read().count() == 117 and backlog_files < set(
        table.read().inputFiles()
    )


def test_frozen_table_excludes_later_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), 0)
    snapshot = table.frozen()
    table.write(spark.range(1), 1)
    assert (snapshot.read().count(), table.read().count()) == (1, 2)


def test_time_range_read_uses_partition_pruning_and_predicate_pushdown(
    any_session, tmp_path
):
    table = Table(any_session, str(tmp_path), TIMESTAMPED_SCHEMA, time_column="ts")
    table.write(
        any_session.createDataFrame(
            [(n, DEFAULT_NOW - n * 5 * HOUR) for n in range(20)], TIMESTAMPED_SCHEMA
        ),
        0,
    )
    recent_df = table.read(since=DEFAULT_NOW - 15 * HOUR, until=DEFAULT_NOW - 5 * HOUR)
    assert [row[0] for row in collect_sorted_rows(recent_df)] == [1, 2, 3]
    assert "PartitionFilters: [isnotnull(event_date" in physical_plan(recent_df)
    assert "GreaterThanOrEqual(ts" in physical_plan(recent_df)


def test_upsert_table_time_range_read_excludes_superseded_rows(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        TIMESTAMPED_SCHEMA,
        keys=["id"],
        order=["ts"],
        time_column="ts",
    )
    for batch_id, ts in enumerate([DEFAULT_NOW - 3 * DAY, DEFAULT_NOW]):
        table.write(spark.createDataFrame([(1, ts)], TIMESTAMPED_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read(until=DEFAULT_NOW - DAY)) == []


def create_table_with_old_data(spark, path):
    table = Table(spark, str(path), TIMESTAMPED_SCHEMA, time_column="ts")
    ages_by_batch = [[3 * DAY], [DAY + timedelta(microseconds=1), DAY], [-HOUR]]
    for batch_id, batch_ages in enumerate(ages_by_batch):
        table.write(
            spark.createDataFrame(
                [(batch_id, DEFAULT_NOW - age) for age in batch_ages],
                TIMESTAMPED_SCHEMA,
            ),
            batch_id,
        )
    return table


def test_expire_deletes_old_rows_from_disk_and_preserves_other_files(spark, tmp_path):
    table = create_table_with_old_data(spark, tmp_path)
    unexpired_files = set(tmp_path.glob("batch=2_*/*/*.parquet"))
    for _ in range(2):
        table.expire(DEFAULT_NOW - DAY)
        on_disk_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
        assert (
            collect_sorted_rows(on_disk_df)
            == collect_sorted_rows(table.read())
            == [(1, DEFAULT_NOW - DAY), (2, DEFAULT_NOW + HOUR)]
        )
    assert unexpired_files and all(file.exists() for file in unexpired_files)


def test_folders_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, new_process
):
    table = create_table_with_old_data(spark, tmp_path)
    files = list(tmp_path.rglob("*.parquet"))
    new_process()
    table.expire(DEFAULT_NOW - DAY)
    assert collect_sorted_rows(table.read()) == [
        (1, DEFAULT_NOW - DAY),
        (2, DEFAULT_NOW + HOUR),
    ]
    assert len(table.obsolete_folders()) == 2
    assert not folders.remove_if_owned(spark, str(tmp_path))
    assert all(file.exists() for file in files)


def test_expire_drops_old_partitions_and_rewrites_only_cutoff_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), TIMESTAMPED_SCHEMA, time_column="ts")
    table.write(
        spark.createDataFrame(
            [(hours, DEFAULT_NOW - hours * HOUR) for hours in range(96)],
            TIMESTAMPED_SCHEMA,
        ),
        0,
    )
    today_mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob(f"*/event_date={DEFAULT_NOW.date()}/*.parquet")
    }
    for retention_hours in (60, 59, 24):
        table.expire(DEFAULT_NOW - retention_hours * HOUR)
        on_disk_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
        assert collect_sorted_rows(on_disk_df) == collect_sorted_rows(table.read())
        assert sorted(row[0] for row in collect_sorted_rows(on_disk_df)) == list(
            range(retention_hours + 1)
        )
    assert today_mtimes and today_mtimes == {
        file: file.stat().st_mtime_ns for file in today_mtimes
    }


def test_expire_deletes_rows_when_previous_cutoff_partition_was_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path), TIMESTAMPED_SCHEMA, time_column="ts")
    table.write(
        spark.createDataFrame(
            [(days, DEFAULT_NOW - days * DAY) for days in (0, 2, 6)], TIMESTAMPED_SCHEMA
        ),
        0,
    )
    for retention_days in (4, 1):
        table.expire(DEFAULT_NOW - retention_days * DAY)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(
            spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
        )
        == [(0, DEFAULT_NOW)]
    )


def test_timestamps_outside_datetime_range_are_stored_read_and_expired(spark, tmp_path):
    table = Table(spark, str(tmp_path), TIMESTAMPED_SCHEMA, time_column="ts")
    raw_df = spark.createDataFrame(
        list(enumerate(awkward_data.EXTREME_TIMESTAMPS)), "id int, text string"
    )
    table.write(raw_df.withColumn("ts", parse_iso_timestamp("text")), 0)
    span = get_time_span(table.read(), "ts")
    assert [
        collect_sorted_rows(table.read(ts, ts).select("id"))
        for ts in (span.first, span.last)
    ] == [[(0,)], [(1,)]]
    table.expire(DEFAULT_NOW)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).select("id")
    ) == [(1,)]


def test_incomplete_sweep_raises_and_lists_folders_to_delete(
    spark, awkward_dir, tmp_path, new_process
):
    store = ServingStore(spark, str(tmp_path))
    store.orders.write(LogViews(spark, awkward_dir).orders, 0)
    new_process()
    with pytest.raises(IncompleteSweepError) as exc_info:
        store.sweep(DEFAULT_NOW)
    retained_rows = collect_sorted_rows(store.orders.read().select("seq", "ts"))
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    store.sweep(DEFAULT_NOW)
    assert retained_rows == collect_sorted_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).select("seq", "ts")
    )
    assert min(ts for _, ts in retained_rows) >= DEFAULT_NOW - DAY


def test_bookmark_retains_only_latest_value(spark, tmp_path):
    bookmark = Bookmark(spark, str(tmp_path), "start")
    assert bookmark.read() == (0, "start")
    for value in range(11):
        bookmark.write({"at": value})
    assert bookmark.read() == (11, {"at": 10})
    assert folders.list_names(spark, str(tmp_path)) == ["11"]


def test_table_create_rejects_schema_mismatch(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path), "id bigint").create()
    with pytest.raises(ValueError, match="another schema"):
        Table(spark, str(tmp_path), "id string").create()


def test_snapshot_replaces_all_tables_atomically(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, path)
    for row_count in (1, 2, 3):
        publish_snapshot(
            spark, path, {"a": spark.range(row_count), "b": spark.range(row_count)}
        )
    with pytest.raises(PySparkException):
        publish_snapshot(
            spark,
            path,
            {
                "a": spark.range(9),
                "b": spark.range(9).filter("raise_error('lost') IS NULL"),
            },
        )
    assert {name: df.count() for name, df in read_snapshot(spark, path).items()} == {
        "a": 3,
        "b": 3,
    }
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "version-2",
        "version-3",
    ]


def test_scratch_folders_remain_in_checkpoint_dir_until_cleanup(spark):
    materialized_df = scratch.materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialized_df.inputFiles()
    assert materialized_df.count() == 3 and all(
        checkpoint_dir.removeprefix("file:") in file for file in files
    )
    scratch.cleanup_scratch_folders(spark)
    assert not any(folders.exists(spark, file) for file in files)


def test_preferred_settings_respect_user_overrides_and_reset_on_exit(spark):
    session = spark.newSession()
    key = "spark.sql.parquet.outputTimestampType"
    with preferred_settings(session):
        assert session.conf.get(key) == "TIMESTAMP_MICROS"
    assert session.conf.get(key, None) is None
    session.conf.set(key, "INT96")
    with preferred_settings(session):
        assert session.conf.get(key) == "INT96"
