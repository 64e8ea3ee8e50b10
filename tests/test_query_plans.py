"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from orderpulse.analytics.quality import get_seqs_at_positions
from orderpulse.plans.registry import JOBS
from orderpulse.sources.dataset import Dataset
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda job, session=spark: physical_plan(JOBS[job](session, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        "area_visits",
        "deliveries_in_areas",
        "enrich_items_as_of",
        "kitchen_backlog_per_minute",
        "late_orders_past_grace",
        "order_address_check",
        "order_detail",
        "status_join_losses",
    ],
)
def test_range_and_spatial_joins_use_equi_joins_without_python_udfs(
    plan_of, any_session, job
):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python", plan_of(job, any_session)
    )


def test_period_summary_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("period_summary")
    assert "GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<created_at:string,price:double>" in plan


def test_timestamp_is_parsed_once_across_predicates(plan_of):
    assert plan_of("orders_overview").count("RLIKE") == 1


def test_unused_wide_columns_are_pruned(plan_of):
    assert "items" not in plan_of("stuck_orders")
    assert "description" not in plan_of("popular_items")


def test_status_latency_approx_scans_order_events_once(plan_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*created_at", plan_of("status_latency_approx")
            )
        )
        == 1
    )


def test_join_with_small_catalog_does_not_shuffle_items(plan_of):
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", plan_of("enrich_items_as_of")
    ) == ["product_id"]


def test_order_detail_shuffles_on_order_id_and_product_id(plan_of, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:_other_)?(\w+)",
        plan_of("order_detail", session),
    )
    assert set(shuffle_keys) == {"order_id", "product_id"}


def test_user_orders_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit \[user_id.*Partial", plan_of("user_orders"))


def test_topic_peek_applies_group_limit_before_shuffle(spark, sample_dir):
    seqs_df = get_seqs_at_positions(
        Dataset(spark, sample_dir).table("topic_messages"), ["topic"], [0, 80]
    )
    assert re.search(r"WindowGroupLimit \[topic.*81, Partial", physical_plan(seqs_df))


def test_stream_time_is_not_computed_in_one_partition(plan_of):
    assert re.search(
        r"Window \[max\(ts#\d+\) windowspecdefinition\(slice_no",
        plan_of("late_orders_past_grace"),
    )
