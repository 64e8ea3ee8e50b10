"""Forecasts trained on orders before a cutoff and backtested against the actuals after it."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.analytics.lifecycle import get_first_status_times
from orderpulse.domain import DELIVERED, KITCHEN_POSITION, JOIN_WINDOW, Position
from orderpulse.functions.geo import great_circle_m
from orderpulse.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    seconds_between,
)
from orderpulse.storage.scratch import materialize

# Addresses beyond this distance are assumed to be mistyped, and their distance is treated as unknown.
_MAX_PLAUSIBLE_KM = 50
# Three daily harmonics are enough to capture the lunch and dinner peaks.
_DAILY_HARMONICS = 3
# Residuals above this threshold get linear rather than squared loss, so outliers (forgotten orders) do not skew the fit.
_HUBER_DELTA_SECONDS = 60
_FIT_ITERATIONS = 3

# Smoothing kernel for the hourly forecast, keyed by offset from the forecast hour.
_SMOOTHING_WEIGHTS = {-1: 0.1, 0: 0.8, 1: 0.1}


def predict_delivery_times(
    orders: DataFrame,
    statuses: DataFrame,
    cutoff: datetime,
    kitchen: Position = KITCHEN_POSITION,
) -> DataFrame:
    """Return predicted and actual order-to-delivery seconds for orders placed at or after ``cutoff``.

    Fits a robust linear model on distance, order size and time of day, using orders delivered before the cutoff.
    All features come from the order message. Predicts 0 without training data. Expects deduplicated ``orders``.
    """
    max_seconds = JOIN_WINDOW.total_seconds()
    duration = seconds_between("ts", "delivered_at")
    features = _build_delivery_features(kitchen)
    examples = materialize(
        orders.withColumns(features)
        .join(
            get_first_status_times(statuses, delivered_at=DELIVERED), "order_id", "left"
        )
        .select(
            "order_id",
            "ts",
            "delivered_at",
            F.when(duration.between(0, max_seconds), duration).alias("label"),
            *features,
        ),
        "examples",
    )
    training_data = examples.filter(
        F.expr("label IS NOT NULL")
        & (F.col("delivered_at") < timestamp_literal(cutoff))
    )
    prediction_sql = f"least(greatest({_fit_huber(training_data, list(features))}, 0D), {max_seconds}D)"
    return examples.filter(F.col("ts") >= timestamp_literal(cutoff)).selectExpr(
        "order_id",
        "ts",
        "label AS actual_seconds",
        f"{prediction_sql} AS predicted_seconds",
    )


def _build_delivery_features(kitchen: Position) -> dict[str, Column]:
    distance_km = great_circle_m(kitchen, ("delivery_lat", "delivery_lon")) / 1000
    is_plausible = distance_km <= _MAX_PLAUSIBLE_KM
    features = {
        "km": F.when(is_plausible, distance_km).otherwise(0.0),
        "km_unknown": F.when(is_plausible, 0.0).otherwise(1.0),
        "log_quantity": F.expr("log1p(greatest(total_quantity, 0))"),
    }
    day_angle = f"2 * pi() * pmod(unix_micros(ts), {to_micros(DAY)}) / {to_micros(DAY)}"
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        for trig_func in ("sin", "cos"):
            features[f"{trig_func}_{harmonic}"] = F.expr(
                f"{trig_func}({harmonic} * {day_angle})"
            )
    return features


def _fit_huber(training_data: DataFrame, features: list[str]) -> str:
    """Fit a Huber regression and return its prediction as a SQL expression.

    Uses iteratively reweighted least squares, which needs one pass per fit; MLlib's Huber loss needs dozens.
    """
    ((min_label, max_label),) = training_data.selectExpr(
        "min(label)", "max(label)"
    ).collect()
    if min_label == max_label:
        return f"{min_label or 0}D"
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        training_data
    )
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=0.1)
    weight_sql = "1D"
    for _ in range(_FIT_ITERATIONS):
        model = regression.fit(
            vectors.selectExpr("features", "label", f"{weight_sql} AS weight")
        )
        terms = (
            f"{float(coefficient)}D * {name}"
            for coefficient, name in zip(model.coefficients, features)
        )
        prediction_sql = f"({model.intercept}D + {' + '.join(terms)})"
        weight_sql = f"{_HUBER_DELTA_SECONDS} / greatest(abs(label - {prediction_sql}), {_HUBER_DELTA_SECONDS})"
    return prediction_sql


def forecast_demand(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return predicted and actual order counts for each of the 24 hours starting at ``cutoff``.

    The prediction is an exponentially weighted mean of the same hour on previous days, lightly smoothed across
    adjacent hours. The one-week half-life tracks growth and limits the effect of very old outlier timestamps.
    Expects deduplicated ``orders``.
    """
    hour_micros = to_micros(HOUR)
    offset = f"(unix_micros(ts) - {to_micros(cutoff)})"
    decay = f"{0.5 ** (1 / 7)}D"
    counts = orders.groupBy(
        F.expr(
            f"({offset} - pmod({offset}, {hour_micros})) DIV {hour_micros} AS hour_no"
        )
    ).count()
    hourly_totals = (
        counts.filter("hour_no < 24")
        .union(orders.sparkSession.range(24).selectExpr("id", "0L"))
        .groupBy(F.expr("pmod(hour_no, 24) AS slot"))
        .agg(
            F.expr("sum(IF(hour_no >= 0, count, 0)) AS actual"),
            F.expr(
                f"sum(IF(hour_no < 0, count * pow({decay}, (-1 - hour_no) DIV 24), 0)) AS weighted"
            ),
            F.expr("min(hour_no) AS first_hour"),
        )
    )
    daily_profile = hourly_totals.selectExpr(
        "sort_array(collect_list(struct(slot, actual, weighted))) AS slots",
        "min(first_hour) AS first_hour",
    )
    # Hours without orders count as 0, so the weights are summed over all days since the first order.
    num_days = "greatest((s.slot - first_hour) DIV 24, 1)"
    mean_sql = f"s.weighted * (1 - {decay}) / (1 - pow({decay}, {num_days}))"
    smoothed_sql = " + ".join(
        f"{weight}D * means[int(pmod(slot + {step}, 24))]"
        for step, weight in _SMOOTHING_WEIGHTS.items()
    )
    return (
        daily_profile.selectExpr("slots", f"transform(slots, s -> {mean_sql}) AS means")
        .selectExpr("inline(slots)", "means")
        .selectExpr(
            f"timestamp_micros({to_micros(cutoff)} + slot * {hour_micros}) AS hour_start",
            "actual AS actual_orders",
            f"{smoothed_sql} AS predicted_orders",
        )
    )
