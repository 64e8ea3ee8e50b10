"""Strict parsers for numeric strings. A plain cast would also accept ``NaN`` or `` 1e3``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

# Check bounds on the string before casting, so a slightly out-of-range value cannot be rounded into range.
_LATITUDE_PATTERN = r"-?0*(?:[1-8]?\d(?:\.\d+)?|90(?:\.0+)?)"
_LONGITUDE_PATTERN = r"-?0*(?:(?:[1-9]?\d|1[0-7]\d)(?:\.\d+)?|180(?:\.0+)?)"


def parse_plain_decimal(text: Column | str, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and fraction as ``data_type``; null if invalid or on overflow."""
    return _cast_if_matches(text, PLAIN_DECIMAL_PATTERN, data_type)


def parse_latitude(text: Column | str) -> Column:
    """Parse a plain decimal in [-90, 90] as a double; return null for any other input."""
    return _cast_if_matches(text, _LATITUDE_PATTERN, "double")


def parse_longitude(text: Column | str) -> Column:
    """Parse a plain decimal in [-180, 180] as a double; return null for any other input."""
    return _cast_if_matches(text, _LONGITUDE_PATTERN, "double")


def total(expression: str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.expr(f"coalesce(sum({expression}), 0)")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if the denominator is 0."""
    return F.expr(f"IF({denominator} = 0, 0D, {numerator} / {denominator})")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = F.expr(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))
