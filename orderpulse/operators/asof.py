"""As-of join: match each fact to the version of its key in effect at the fact's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.ordered import OrderedGroups, running_max
from orderpulse.operators.skew import estimate_row_bytes
from orderpulse.settings import get_broadcast_bytes

# Capped because the broadcast join compares each fact with every version of its key.
_MAX_BROADCAST_VERSIONS_PER_KEY = 1024


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    value: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Add the ``value`` column from the version in effect at each fact's ``time``, or null if there is none.

    ``versions_df`` has the columns ``key``, ``valid_from``, ``priority`` and ``value``. Among versions with a
    matching key and ``valid_from`` at or before the fact's time, the one with the highest priority is selected.
    ``row_id`` lists the columns that uniquely identify a fact.

    A small version history is converted to validity intervals and broadcast, which avoids shuffling the facts.
    Otherwise, facts and versions are unioned and sorted, and versions are forward-filled slice by slice.
    """
    versions_df = versions_df.filter(
        f"{key} IS NOT NULL AND valid_from IS NOT NULL"
    ).selectExpr(key, "valid_from", f"struct(priority, {value}) AS _version")
    if _has_few_versions_per_key(versions_df, key):
        joined_df = _broadcast_range_join(facts_df, versions_df, key, time)
    else:
        joined_df = _forward_fill_versions(facts_df, versions_df, key, time, row_id)
    return joined_df.selectExpr(*facts_df.columns, f"_applies.{value} AS {value}")


def _has_few_versions_per_key(versions_df: DataFrame, key: str) -> bool:
    ((row_count, size_bytes),) = versions_df.agg(
        F.count("*"), F.sum(estimate_row_bytes())
    ).collect()
    if (size_bytes or 0) > get_broadcast_bytes(versions_df.sparkSession):
        return False
    limit = _MAX_BROADCAST_VERSIONS_PER_KEY
    return (
        row_count <= limit
        or versions_df.groupBy(key).count().filter(f"count > {limit}").isEmpty()
    )


def _broadcast_range_join(
    facts_df: DataFrame, versions_df: DataFrame, key: str, time: str
) -> DataFrame:
    window_spec = f"PARTITION BY {key} ORDER BY valid_from"
    intervals_df = versions_df.selectExpr(
        f"{key} AS _key",
        "valid_from AS _from",
        f"lead(valid_from) OVER ({window_spec}) AS _to",
        f"max(_version) OVER ({window_spec}) AS _applies",
    )
    join_condition = F.expr(
        f"{key} = _key AND {time} >= _from AND (_to IS NULL OR {time} < _to)"
    )
    return facts_df.join(F.broadcast(intervals_df), join_condition, "left")


def _forward_fill_versions(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    row_id: Sequence[str],
) -> DataFrame:
    timeline_df = facts_df.selectExpr(
        "*",
        f"{time} AS _time",
        "true AS _is_fact",
        f"xxhash64({', '.join(row_id)}) AS _row",
    ).unionByName(
        versions_df.selectExpr(
            key,
            "_version",
            "valid_from AS _time",
            "false AS _is_fact",
            f"xxhash64({key}, _version) AS _row",
        ),
        allowMissingColumns=True,
    )
    groups = OrderedGroups(
        timeline_df, [key], ["_time", "_is_fact", "_row"], row_id=["_row"]
    )
    return groups.scan(timeline_df, _applies=running_max("_version")).filter("_is_fact")
