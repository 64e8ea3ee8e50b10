"""Hot key detection and skew-resistant joins."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.settings import (
    get_broadcast_bytes,
    get_hot_key_min_rows,
    get_shuffle_partitions,
)

_MAX_SALT_BUCKETS = 8192
_SAMPLES_PER_HOT_KEY = 64
_ROW_OVERHEAD_BYTES = 48


def get_sample_rate(spark: SparkSession, min_rows: int | None = None) -> float:
    """Return the sampling fraction needed to detect the smallest key that could count as hot."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / (min_rows or get_hot_key_min_rows(spark)))


def probe(df: DataFrame, row_id: Sequence[str], rate: float) -> DataFrame:
    """Sample about ``rate`` of the rows by hash, for statistics that guide partitioning but never affect results.

    Unlike ``DataFrame.sample``, this is a plain filter, so it is pushed down ahead of any upstream parsing.
    """
    if rate >= 1:
        return df
    return df.filter(f"xxhash64({', '.join(row_id)}) < {int(rate * 2**64) - 2**63}")


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed one task's share of a DataFrame's rows, with the number of buckets to split each into.

    Keys are identified by hash. The counts are estimates; errors affect load balance but never correctness.
    """

    keys: Sequence[str]
    row_id: Sequence[str]
    pieces: Mapping[int, int]
    rows_per_piece: float = 1
    total_rows: float = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_id: Sequence[str],
        min_rows: int | None = None,
        num_tasks: int | None = None,
    ) -> HotKeys:
        """Estimate the row counts of the largest keys. ``row_id`` lists columns that identify a row within a key.

        Keys with fewer than ``min_rows`` rows (default: ``spark.orderpulse.hotKeyMinRows``) are never hot.
        ``num_tasks`` is the number of tasks to distribute the rows across (default: one per shuffle partition).
        """
        spark = df.sparkSession
        min_rows = min_rows or get_hot_key_min_rows(spark)
        rate = get_sample_rate(spark, min_rows)
        # Without keys the entire DataFrame is one group, which is always split across tasks.
        min_samples = min_rows * rate if keys else 0
        num_buckets = min(
            2 * (num_tasks or get_shuffle_partitions(spark)), _MAX_SALT_BUCKETS
        )
        counts_df = (
            probe(df, row_id, rate)
            .selectExpr(f"{_key_hash(keys)} AS key")
            .rollup("key")
            .count()
        )
        # At most `num_buckets` keys can each exceed 1/num_buckets of the rows; take one more row for the rollup total.
        top_counts = dict(
            counts_df.filter(f"count > {min_samples}")
            .orderBy(F.desc("count"))
            .take(num_buckets + 1)
        )
        bucket_size = top_counts.pop(None, 0) / num_buckets
        key_buckets = {
            key: math.ceil(count / bucket_size)
            for key, count in top_counts.items()
            if count > bucket_size
        }
        return cls(
            keys,
            row_id,
            key_buckets,
            max(bucket_size / rate, 1),
            bucket_size * num_buckets / rate,
        )

    @property
    def key_hash(self) -> str:
        """SQL expression for the hash that identifies a row's key."""
        return _key_hash(self.keys)

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        return self._is_among(self.pieces) if self.pieces else "false"

    def salt(
        self, df: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys of ``df`` and replicate the matching rows of ``other_df`` into every salt bucket."""
        if any(
            df.schema[key].dataType != other_df.schema[key].dataType
            for key in self.keys
        ):
            raise TypeError(
                f"both sides of a salted join need the same types for {list(self.keys)}"
            )
        by_count = groupby(sorted(self.pieces, key=self.pieces.get), self.pieces.get)
        num_buckets = f"CASE {' '.join(f'WHEN {self._is_among(keys)} THEN {n}' for n, keys in by_count)} ELSE 1 END"
        return (
            df.withColumn(
                salt_col, F.expr(f"pmod(hash({', '.join(self.row_id)}), {num_buckets})")
            ),
            other_df.withColumn(
                salt_col, F.expr(f"explode(sequence(0, {num_buckets} - 1))")
            ),
        )

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"{self.key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_hot_keys: HotKeys,
    how: str = "inner",
    condition: Column | None = None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join on the key columns of ``left_hot_keys`` and an optional ``condition``, salting the hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join can also salt the right
    side's hot keys. The two sides must not share column names other than the join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_hot_keys and how != "inner"
    ):
        raise ValueError(f"salting would repeat unmatched rows in a {how} join")
    join_keys = list(left_hot_keys.keys)
    if left_hot_keys.pieces:
        left, right = left_hot_keys.salt(left, right, "_left_lane")
        join_keys.append("_left_lane")
    if right_hot_keys and right_hot_keys.pieces:
        right, left = right_hot_keys.salt(right, left, "_right_lane")
        join_keys.append("_right_lane")
    aliases = {key: f"_other_{key}" for key in join_keys}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined_df.drop(*aliases.values(), "_left_lane", "_right_lane")


def estimate_row_bytes() -> Column:
    """Return an upper estimate of a row's in-memory size when broadcast."""
    return F.expr(f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the DataFrame and return whether its size is within ``spark.orderpulse.broadcastBytes``."""
    ((size_bytes,),) = df.select(F.sum(estimate_row_bytes())).collect()
    return (size_bytes or 0) <= get_broadcast_bytes(df.sparkSession)


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension with few rows per key, using a broadcast join if it fits and a salted join if not."""
    if fits_broadcast(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), list(keys), how)
    return salted_join(fact_df, dimension_df, HotKeys.find(fact_df, keys, row_id), how)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"
