"""Jobs that train on orders before a cutoff and generate predictions for the period after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.analytics import catalog, forecasts, recommendations
from orderpulse.functions.times import timestamp_literal
from orderpulse.plans.defaults import FORECAST_CUTOFF, TRAINING_CUTOFF
from orderpulse.serving.tables import LogViews


def delivery_time_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual order-to-delivery times for orders placed at or after ``cutoff``."""
    logs = LogViews(spark, data_dir)
    orders = logs.distinct_orders("total_quantity", "delivery_lat", "delivery_lon")
    return forecasts.predict_delivery_times(orders, logs.statuses, cutoff)


def order_demand_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return predicted and actual hourly order counts for the 24 hours starting at ``cutoff``."""
    return forecasts.forecast_demand(
        LogViews(spark, data_dir).distinct_orders(), cutoff
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    count: int = 5
) -> DataFrame:
    """Recommend the top current products for each customer, excluding those they ordered before ``cutoff``."""
    logs = LogViews(spark, data_dir)
    orders = logs.distinct_orders("user_id", "items").filter(
        F.col("ts") < timestamp_literal(cutoff)
    )
    return recommendations.recommend(
        orders, catalog.get_current_catalog(logs.table("product_changes")), count
    )
