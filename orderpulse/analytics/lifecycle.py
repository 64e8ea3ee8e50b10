"""Order lifecycle analytics. ``statuses`` inputs are status change events with a valid ``ts``."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.domain import KITCHEN_STATUSES, LIFECYCLE, JOIN_WINDOW, STUCK_AFTER
from orderpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    to_micros,
    seconds_between,
    is_within_interval,
)
from orderpulse.operators.latest import get_latest_by_key
from orderpulse.operators.ordered import OrderedGroups, lag
from orderpulse.operators.percentiles import summarize_distribution
from orderpulse.operators.skew import HotKeys, salted_join

_FUNNEL_STEPS = dict(
    zip(
        ("placed", "confirmed", "prepared", "cooked", "dispatched", "delivered"),
        LIFECYCLE,
    )
)


def get_first_status_times(statuses: DataFrame, **labels: str) -> DataFrame:
    """Return the first timestamp of each given status per order. Keyword names become the output column names."""
    status = F.col("status")
    return (
        statuses.filter(status.isin(*labels.values()))
        .groupBy("order_id")
        .agg(
            *(
                F.min(F.when(status == label, F.col("ts"))).alias(name)
                for name, label in labels.items()
            )
        )
    )


def compute_transition_times(statuses: DataFrame) -> DataFrame:
    """Compute counts and duration statistics per status transition, flagging those that follow the lifecycle."""
    labelled = statuses.filter("status IS NOT NULL")
    events = labelled.groupBy("order_id", "ts", "status").agg(F.expr("min(seq) AS seq"))
    transitions = (
        OrderedGroups(labelled, ["order_id"], ["ts", "seq"], ["seq"])
        .scan(events, before=lag("struct(ts, status)"))
        .withColumn("seconds", seconds_between("before.ts", "ts"))
        .selectExpr("before.status AS from_status", "status AS to_status", "seconds")
    )
    is_regular_sql = " OR ".join(
        f"(from_status = '{a}' AND to_status = '{b}')" for a, b in pairwise(LIFECYCLE)
    )
    return summarize_distribution(
        transitions, ["from_status", "to_status"], "seconds", (50, 90, 99)
    ).selectExpr(
        "from_status",
        "to_status",
        f"{is_regular_sql} AS is_regular",
        "row_count AS transition_count",
        *(f"{name}_seconds" for name in ("avg", "p50", "p90", "p99", "max")),
    )


def compute_hourly_funnel(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count orders reaching each status within the join window, by order hour. Expects deduplicated ``orders``."""
    order_times = orders.selectExpr("order_id", "ts AS order_ts")
    funnel_events = statuses.filter(F.col("status").isin(*LIFECYCLE)).select(
        "order_id", "seq", "ts", "status"
    )
    hot_keys = HotKeys.find(funnel_events, ["order_id"], ["seq"])
    step_flags = (
        salted_join(
            funnel_events,
            order_times,
            hot_keys,
            "left_semi",
            is_within_interval("order_ts", "ts", JOIN_WINDOW),
        )
        .groupBy("order_id")
        .agg(
            *(
                F.expr(f"any(status = '{status}') AS {name}")
                for name, status in _FUNNEL_STEPS.items()
            )
        )
    )
    return (
        order_times.join(step_flags, "order_id", "left")
        .groupBy(floor_time("order_ts", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS order_count"),
            *(F.expr(f"count_if({name}) AS {name}") for name in _FUNNEL_STEPS),
        )
        .selectExpr("*", "delivered / order_count AS delivered_share")
    )


def compute_kitchen_backlog(
    statuses: DataFrame,
    now: datetime,
    period: timedelta = DAY,
    stuck_after: timedelta = STUCK_AFTER,
) -> DataFrame:
    """Count open and stuck orders per kitchen status at each minute boundary in the last ``period``.

    To avoid exploding orders into one row per minute, each status interval emits +1 at its start and -1 at its
    end. A running sum of these deltas gives the counts.
    """
    minute_micros = to_micros(MINUTE)
    last_minute = to_micros(now) // minute_micros
    first_minute = last_minute - period // MINUTE + 1

    def ceil_minute_sql(offset_micros: int) -> str:
        return f"greatest((unix_micros(ts) + {offset_micros + minute_micros - 1}) DIV {minute_micros}, {first_minute})"

    # Only an order's latest event at each minute boundary matters, so window partitions have at most one row per minute.
    events = statuses.filter(F.col("ts") <= timestamp_literal(now)).selectExpr(
        "order_id", f"{ceil_minute_sql(0)} AS opens", "ts", "seq", "status"
    )
    intervals = get_latest_by_key(
        events, ["order_id", "opens"], ["ts", "seq"]
    ).selectExpr(
        "status",
        "opens",
        f"lead(opens, 1, {last_minute + 1}) OVER (PARTITION BY order_id ORDER BY opens) AS closes",
        f"{ceil_minute_sql(to_micros(stuck_after) + 1)} AS sticks",
    )
    deltas = intervals.filter(F.col("status").isin(*KITCHEN_STATUSES)).selectExpr(
        "status",
        "stack(3, opens, 1, 0, least(sticks, closes), 0, 1, closes, -1, -1) AS (minute, opened, stuck)",
    )
    minute_spine = statuses.sparkSession.range(first_minute, last_minute + 1).select(
        F.explode(F.lit(list(KITCHEN_STATUSES))), "id", F.lit(0), F.lit(0)
    )
    running_window = "OVER (PARTITION BY status ORDER BY minute)"
    return (
        deltas.filter(f"minute <= {last_minute}")
        .union(minute_spine)
        .groupBy("status", "minute")
        .agg(F.expr("sum(opened) AS opened"), F.expr("sum(stuck) AS stuck"))
        .selectExpr(
            f"timestamp_micros(minute * {minute_micros}) AS as_of",
            "status",
            f"sum(opened) {running_window} AS open_orders",
            f"sum(stuck) {running_window} AS stuck_count",
        )
    )
