"""Typed access to untrusted JSON that has been parsed into a variant.

``from_json`` coerces types: it reads a number into a string field and a single-element array into a struct. External
messages must be validated against their original types, so each accessor returns null unless the value has the
expected JSON type. An accessor reads the field ``name`` of an object (case-sensitive), or the value itself if no
name is given.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_field(value: Column, name: str | None, data_type: str = "variant") -> Column:
    """Extract a field as ``data_type`` (variant by default), or null if the cast fails."""
    return F.try_variant_get(value, f"$.{name}" if name else "$", data_type)


def string(value: Column, name: str | None = None) -> Column:
    """Extract a JSON string unchanged."""
    return _get_field_if_type(value, name, ["STRING"], "string")


def number(value: Column, name: str | None = None) -> Column:
    """Extract a JSON number as a double."""
    return _get_field_if_type(value, name, ["BIGINT", "DECIMAL", "DOUBLE"], "double")


def get_integer(
    value: Column, name: str | None = None, data_type: str = "bigint"
) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in ``data_type``."""
    return _get_field_if_type(value, name, ["BIGINT"], data_type)


def identifier(value: Column, name: str | None = None) -> Column:
    """Extract a 64-bit integer encoded as either a JSON number or a numeric string."""
    digits = F.regexp_substr(string(value, name), F.lit(r"^-?\d+\z"))
    return F.coalesce(get_integer(value, name), digits.try_cast("bigint"))


def literal(value: Column, name: str | None = None) -> Column:
    """Extract a JSON string, or a number without an exponent, as text."""
    return _get_field_if_type(value, name, ["STRING", "BIGINT", "DECIMAL"], "string")


def get_plain_number(value: Column, name: str, raw_json: Column) -> Column:
    """Extract a field like :func:`literal`, but also support numbers with more than 38 digits.

    A variant stores these numbers as doubles, just like numbers with an exponent, so the digits are recovered from
    the ``raw_json`` that the value was parsed from.
    """
    digits = F.regexp_extract(
        raw_json, rf'(?s)^.*"{name}"\s*:\s*(-?\d+(?:\.\d+)?)\s*[,}}]', 1
    )
    fallback = F.when(
        _get_field_if_type(value, name, ["DOUBLE"], "double")
        == digits.try_cast("double"),
        digits,
    )
    return F.coalesce(literal(value, name), fallback)


def get_array(value: Column, name: str | None = None) -> Column:
    """Extract a JSON array as an array of variants."""
    return get_field(value, name, "array<variant>")


def get_map(value: Column, name: str | None = None) -> Column:
    """Extract a JSON object as a map from field name to variant."""
    return get_field(value, name, "map<string, variant>")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return F.isnotnull(get_field(value, None, "struct<>"))


def _get_field_if_type(
    value: Column, name: str | None, allowed_types: list[str], data_type: str
) -> Column:
    actual_type = F.substring_index(F.schema_of_variant(get_field(value, name)), "(", 1)
    return F.when(actual_type.isin(allowed_types), get_field(value, name, data_type))
