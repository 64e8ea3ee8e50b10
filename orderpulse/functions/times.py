"""Timestamp parsing, truncation and arithmetic, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamps read from the data are epoch microseconds, because applying the UTC offset can push a valid timestamp
# just outside the year range that datetime supports.
TimestampLike = datetime | int

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)

# The pattern validates the format; the subsequent cast rejects invalid dates, times and offsets.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:[+-]\d\d:\d\d|Z)\z"
)


def to_micros(value: TimestampLike | timedelta) -> int:
    """Convert a duration to microseconds, or a timestamp to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=UTC)) - _EPOCH
    return value if isinstance(value, int) else value // _MICROSECOND


def from_micros(value: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + value * _MICROSECOND


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Build a literal timestamp column."""
    return F.expr(f"timestamp_micros({to_micros(timestamp)})")


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string with seconds and a UTC offset; return null for any other input."""
    # Spark resolves numeric offsets on every row, but has a fast path for Z.
    parsed = f"try_cast(replace({column}, '+00:00', 'Z') AS timestamp)"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {parsed} END"
    )


def from_millis(column: str) -> Column:
    """Convert epoch milliseconds to a timestamp, clamping out-of-range values instead of raising an error."""
    limit = 2**63 // 1000
    clamped = f"CASE WHEN {column} > {limit} THEN {limit} WHEN {column} < -{limit} THEN -{limit} ELSE {column} END"
    return F.expr(f"timestamp_millis({clamped})")


def floor_time(column: str, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``unit``, aligned to the epoch (UTC)."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(column, unit)})")


def ceil_time(column: str, unit: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``unit``."""
    return F.expr(
        f"timestamp_micros(unix_micros({column}) + pmod(-unix_micros({column}), {to_micros(unit)}))"
    )


def next_time_boundary(column: str, unit: timedelta) -> Column:
    """Return the first multiple of ``unit`` strictly after the timestamp."""
    return F.expr(
        f"timestamp_micros({_floor_micros_sql(column, unit)} + {to_micros(unit)})"
    )


def shift_time(column: str, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return F.expr(f"timestamp_micros(unix_micros({column}) + {to_micros(delta)})")


def seconds_between(start: str | datetime, end: str | datetime) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds. Each is a column name or a datetime."""
    return F.expr(f"({_micros_sql(end)} - {_micros_sql(start)}) / 1e6D")


def is_within_interval(left: str, right: str, tolerance: timedelta) -> Column:
    """Check whether two timestamps are at most ``tolerance`` apart, in either direction."""
    return F.expr(
        f"abs(unix_micros({left}) - unix_micros({right})) <= {to_micros(tolerance)}"
    )


def to_utc_date(column: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(column, DAY)} DIV {to_micros(DAY)}))"
    )


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp as a UTC string like ``2025-03-15 14:05:09``, truncating fractional seconds."""
    seconds = f"({_floor_micros_sql(column, SECOND)} DIV {to_micros(SECOND)})"
    return F.expr(
        f"string(TIMESTAMP_NTZ '1970-01-01' + {seconds} * INTERVAL '1' SECOND)"
    )


def format_iso_timestamp(column: str) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips losslessly through :func:`parse_iso_timestamp`.

    Uses UTC unless the maximum offset (+/-18:00) is needed to keep the year between 1 and 9999.
    """
    micros = f"unix_micros({column})"
    min_micros = to_micros(datetime.min)
    max_micros = to_micros(datetime.max)
    offset_hours = f"CASE WHEN {micros} < {min_micros} THEN 18 WHEN {micros} > {max_micros} THEN -18 ELSE 0 END"
    local_time = F.translate(
        format_utc_timestamp(
            f"timestamp_micros({micros} + {offset_hours} * {to_micros(HOUR)})"
        ),
        " ",
        "T",
    )
    suffix = f"'.', lpad(string(pmod({micros}, 1000000)), 6, '0'), decode({offset_hours}, 0, '+00', 18, '+18', '-18'), ':00'"
    return F.concat(local_time, F.expr(f"concat({suffix})"))


def _floor_micros_sql(column: str, unit: timedelta) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(unit)}))"


def _micros_sql(value: str | datetime) -> str:
    return f"unix_micros({value})" if isinstance(value, str) else f"{to_micros(value)}L"
