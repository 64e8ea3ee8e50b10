"""Reports on the order lifecycle in the kitchen."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderpulse.analytics import lifecycle
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.serving.tables import LogViews


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each status transition, including unexpected transitions."""
    return lifecycle.compute_transition_times(LogViews(spark, data_dir).statuses)


def order_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reached each status, by order hour."""
    logs = LogViews(spark, data_dir)
    return lifecycle.compute_hourly_funnel(logs.distinct_orders(), logs.statuses)


def kitchen_backlog_per_minute(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count total and stuck orders in each kitchen status for every minute of the last day."""
    return lifecycle.compute_kitchen_backlog(LogViews(spark, data_dir).statuses, now)
