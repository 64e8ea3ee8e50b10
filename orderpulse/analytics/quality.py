"""Data quality checks for invalid records, data loss and inconsistencies between sources."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.domain import DELIVERED, JOIN_GRACE_PERIOD, JOIN_WINDOW
from orderpulse.functions.geo import great_circle_m
from orderpulse.functions.items import items_total, to_cents
from orderpulse.functions.times import HOUR, floor_time, from_millis, seconds_between
from orderpulse.operators.asof import as_of_join
from orderpulse.operators.columns import union_with_label
from orderpulse.operators.hopping import HoppingWindows, with_stream_time
from orderpulse.operators.intervals import interval_anti_join
from orderpulse.operators.ordered import OrderedGroups, lag, row_number
from orderpulse.operators.skew import HotKeys, lookup_join, salted_join
from orderpulse.parallel import run_concurrently
from orderpulse.serving.rows import HAS_POSITION, is_within_grace_period
from orderpulse.storage.scratch import materialize


def check_totals(orders: DataFrame) -> DataFrame:
    """Reconcile each order's stated price with the sum of its line items, to the cent."""
    return (
        orders.select("seq", "order_id", "price", items_total().alias("exact_total"))
        .withColumn("gap", to_cents("price") - F.col("exact_total"))
        .selectExpr(
            "seq",
            "order_id",
            "price",
            "double(exact_total) AS items_total",
            "double(gap) AS difference",
            "CASE WHEN gap IS NULL THEN 'incomplete' WHEN gap = 0 THEN 'ok' ELSE 'mismatch' END AS verdict",
        )
    )


def find_orders_past_grace(
    orders: DataFrame, windows: HoppingWindows = HoppingWindows()
) -> DataFrame:
    """Return late-arriving orders that missed at least one of their windows in the live stores."""
    return (
        with_stream_time(orders.select("seq", "order_id", "ts", "price"))
        .select(
            "seq",
            "order_id",
            "ts",
            "stream_time",
            windows.missed().alias("windows_missed"),
            "price",
        )
        .filter("windows_missed > 0")
    )


def evaluate_grace_periods(
    orders: DataFrame, grace_periods: Sequence[timedelta]
) -> DataFrame:
    """Count the orders the live stores would drop from some or all windows under each candidate grace period."""
    candidates = (
        F.struct(
            F.lit(grace.total_seconds()).alias("grace_seconds"),
            HoppingWindows(grace=grace).missed().alias("missed"),
        )
        for grace in sorted(set(grace_periods))
    )
    windows_per_order = HoppingWindows().size // HoppingWindows().advance
    return (
        with_stream_time(orders.select("seq", "ts"))
        .select(F.inline(F.array(*candidates)))
        .groupBy("grace_seconds")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(
                f"count_if(missed > 0 AND missed < {windows_per_order}) AS partly_lost"
            ),
            F.expr(f"count_if(missed = {windows_per_order}) AS wholly_lost"),
        )
    )


def find_conflicting_duplicates(orders: DataFrame) -> DataFrame:
    """Return typed orders that have duplicates with conflicting values, listing the fields that differ."""
    fields = ("ts", "user_id", "price", "items", "delivery_lat", "delivery_lon")
    # Wrap each field in a struct so that min and max do not ignore nulls.
    diff_sql = ", ".join(
        f"IF(min(struct({name})) != max(struct({name})), '{name}', NULL)"
        for name in fields
    )
    return (
        orders.groupBy("order_id")
        .agg(
            F.expr("count(*) AS times_sent"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("min_by(price, seq) AS first_price"),
            F.expr("max_by(price, seq) AS last_price"),
            F.expr(f"concat_ws(',', {diff_sql}) AS differing_fields"),
        )
        .filter("differing_fields != ''")
    )


def audit_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Check that each CDC event's ``row_before`` matches the previous state of its key, starting from ``snapshot``.

    ``verdict`` is ``ok``, ``repeat`` for an already applied change, or the operation that CDC must have missed.
    Tombstones have no row payload and are excluded.
    """
    fields = ", ".join(changes.schema["row_after"].dataType.names)
    initial_state = snapshot.selectExpr(key, f"struct({fields}) AS row_after")
    log = changes.select(key, "seq", "op", "row_before", "row_after").unionByName(
        initial_state, allowMissingColumns=True
    )
    verdict_sql = """CASE WHEN row_before <=> prior.row_after THEN 'ok'
                      WHEN row_after <=> prior.row_after THEN 'repeat'
                      WHEN prior.row_after IS NULL THEN 'missed_insert'
                      WHEN row_before IS NULL THEN 'missed_delete'
                      ELSE 'missed_update' END"""
    return (
        OrderedGroups(log, [key], ["seq"])
        .scan(log, prior=lag("struct(seq, row_after)"))
        .filter("op IS NOT NULL")
        .selectExpr(
            key, "seq", "op", "prior.seq AS previous_seq", f"{verdict_sql} AS verdict"
        )
    )


def find_unmatched_events(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return typed orders and statuses with no match in the order-status join, with the reason for each."""
    return _find_unmatched("orders", orders, statuses).union(
        _find_unmatched("statuses", statuses, orders)
    )


def _find_unmatched(
    source: str, events: DataFrame, other_events: DataFrame
) -> DataFrame:
    right = other_events.filter(is_within_grace_period()).select("order_id", "ts")
    # Late rows get a null join timestamp so they never match.
    join_ts = F.when(is_within_grace_period(), F.col("ts"))
    left = events.select(
        "seq", "order_id", F.expr("ts AS sent_at"), join_ts.alias("ts")
    )
    hot_keys = HotKeys.find(left, ["order_id"], ["seq"])
    right_keys = right.selectExpr("order_id", "true AS has_partner").distinct()
    reason_sql = """CASE WHEN sent_at IS NULL THEN 'bad_time'
                     WHEN ts IS NULL THEN 'too_late'
                     WHEN has_partner IS NULL THEN 'no_partner'
                     ELSE 'outside_window' END"""
    return salted_join(
        interval_anti_join(left, right, hot_keys, JOIN_WINDOW),
        right_keys,
        hot_keys,
        "left",
    ).selectExpr(
        f"'{source}' AS source",
        "seq",
        "order_id",
        "sent_at AS ts",
        f"{reason_sql} AS reason",
    )


def find_delivery_conflicts(statuses: DataFrame, pings: DataFrame) -> DataFrame:
    """Return orders whose latest status is delivered in exactly one of the two typed streams."""
    events = statuses.selectExpr(
        "order_id", "ts", "seq", "status", "false AS is_ping"
    ).union(pings.selectExpr("order_id", "ts", "seq", "status", "true AS is_ping"))
    latest = (
        events.filter("ts IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("max(IF(is_ping, NULL, struct(ts, seq, status))) AS kitchen"),
            F.expr("max(IF(is_ping, struct(ts, seq, status), NULL)) AS courier"),
        )
    )
    return latest.filter(
        f"(kitchen.status <=> '{DELIVERED}') != (courier.status <=> '{DELIVERED}')"
    ).selectExpr(
        "order_id",
        f"IF(kitchen.status <=> '{DELIVERED}', 'statuses', 'pings') AS delivered_by",
        "kitchen.status AS order_status",
        "kitchen.ts AS status_ts",
        "courier.status AS ping_status",
        "courier.ts AS ping_ts",
    )


def find_address_mismatches(
    orders: DataFrame,
    shop_users: DataFrame,
    user_changes: DataFrame,
    max_metres: float = 200,
) -> DataFrame:
    """Return orders delivered more than ``max_metres`` from the account's address as of order time."""
    changes = user_changes.withColumn("valid_from", from_millis("ts_ms")).selectExpr(
        "user_id",
        "valid_from",
        "struct(ts_ms, seq) AS priority",
        "struct(row_after.lat, row_after.lon) AS account",
    )
    # Snapshot rows get a sentinel start date and a null priority, so any change supersedes them.
    initial_state = shop_users.selectExpr(
        "user_id", "TIMESTAMP '0000-01-01' AS valid_from", "struct(lat, lon) AS account"
    )
    versions = changes.unionByName(initial_state, allowMissingColumns=True)
    eligible_orders = orders.filter(f"user_id IS NOT NULL AND {HAS_POSITION}")
    return (
        as_of_join(eligible_orders, versions, "user_id", "ts", "account", ["order_id"])
        .withColumn(
            "distance_m",
            great_circle_m(
                ("delivery_lat", "delivery_lon"), ("account.lat", "account.lon")
            ),
        )
        .filter(f"abs(account.lat) <= 90 AND distance_m > {float(max_metres)}D")
        .select("order_id", "user_id", "ts", "account.*", "distance_m")
        .withColumnsRenamed({"lat": "account_lat", "lon": "account_lon"})
    )


def compute_stream_health(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize volume, invalid timestamps, duplicates and lateness of typed streams by source and arrival hour."""
    events = union_with_label(
        sources, "source", ["order_id", "seq", "ts", "arrived_at"]
    )
    duplicate_groups = OrderedGroups(
        events, ["source", "order_id", "ts"], ["seq"], ["seq"]
    )
    return (
        duplicate_groups.scan(events, earlier=lag("seq"))
        .withColumn("lag", seconds_between("ts", "arrived_at"))
        .groupBy("source", floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(ts IS NULL) AS unreadable_count"),
            F.expr("count_if(ts IS NOT NULL AND earlier IS NOT NULL) AS repeat_count"),
            F.expr("count_if(lag < 0) AS early_count"),
            F.expr("count_if(lag > 60) AS over_minute_count"),
            F.expr(
                f"count_if(lag > {JOIN_GRACE_PERIOD.total_seconds()}D) AS over_grace_count"
            ),
            F.expr("max(lag) AS max_lag_seconds"),
        )
    )


def find_heavy_hitters(
    key_spaces: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Return keys making up at least ``min_share`` of their key space. Each input has a single ``key_value`` column.

    A frequent-items sketch finds candidates with no false negatives. A second pass counts the candidates exactly
    and groups all other keys into one bucket, so the long tail of rare keys is never shuffled.
    """

    def count_candidates(keys: DataFrame) -> DataFrame:
        key = F.col("key_value")
        non_null_keys = keys.filter(key.isNotNull())
        # The sketch holds at most 2 / min_share keys.
        ((candidates,),) = non_null_keys.freqItems(
            ["key_value"], min_share / 2
        ).collect()
        return non_null_keys.groupBy(
            F.when(key.isin(candidates), key).alias("key_value")
        ).count()

    key_dfs = list(key_spaces.values())
    counts_by_space = dict(
        zip(
            key_spaces,
            run_concurrently(key_dfs[0].sparkSession, count_candidates, key_dfs),
        )
    )
    return (
        union_with_label(counts_by_space, "key_space")
        .withColumnRenamed("count", "approx_count")
        .selectExpr(
            "*", "sum(approx_count) OVER (PARTITION BY key_space) AS total_count"
        )
        .filter(f"key_value IS NOT NULL AND approx_count / total_count >= {min_share}D")
    )


def get_records_at_positions(
    records: DataFrame, log_keys: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the records at zero-based ``positions`` in each log, ordered by ``seq``. Redeliveries count once."""
    record_keys = [*log_keys, "seq"]
    target_seqs = materialize(
        get_seqs_at_positions(records, log_keys, positions), "wanted"
    )
    return lookup_join(records, target_seqs, record_keys, record_keys).dropDuplicates(
        record_keys
    )


def get_seqs_at_positions(
    records: DataFrame, log_keys: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the ``seq`` values at zero-based ``positions`` in each log, with the position as ``record_no``."""
    record_keys = [*log_keys, "seq"]
    # Within Spark's window group limit threshold, each task shuffles only the top-ranked rows of each log.
    rank = F.dense_rank().over(Window.partitionBy(*log_keys).orderBy("seq"))
    max_rank = max(positions, default=0) + 1
    seqs = records.select(*record_keys)
    if max_rank <= int(
        records.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = (
            seqs.withColumn("place", rank).filter(F.col("place") <= max_rank).distinct()
        )
    else:
        ranked = OrderedGroups(seqs, log_keys, ["seq"]).scan(
            seqs.distinct(), place=row_number()
        )
    return ranked.selectExpr(*record_keys, "place - 1L AS record_no").filter(
        F.col("record_no").isin(list(positions))
    )
