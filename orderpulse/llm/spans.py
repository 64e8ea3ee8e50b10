"""Summary reports for scanner spans, given as arrays of structs with ``kind``, ``start``, ``end`` and ``base``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_span_report(scan_results: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Summarise the spans of each input row (``doc_id``, ``spans``).

    Returns per-kind counts and a SHA-256 digest of the base spans, plus all spans formatted as ``kind:start:end``.
    The report contains no sensitive text, so it can be shared and compared between runs.
    """
    base_spans = F.filter("spans", lambda span: span["base"])
    count_cols = (
        _count_spans(base_spans, kind).alias(f"n_{kind}") for kind in base_kinds
    )
    return scan_results.select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
