"""Deduplicate passages across a corpus using content-defined chunking. Runs entirely in the JVM.

A rolling hash is computed over a document's line hashes, and each local minimum ends a chunk. Boundaries depend only
on a few neighbouring lines, so a passage is chunked the same way wherever it appears. Minima are never adjacent, so
a chunk has at least two lines (three on average), and a short common line is never removed on its own.

Boundaries near a passage's edges do depend on the surrounding text, and a passage of a few lines has no interior
boundaries. To cover these cases, the shortest paragraph-length spans starting and ending at each line are also treated
as chunks. They are independent of context and together cover every word of any passage of that length.

Chunks are first counted by hash. Only those with a duplicate hash have their text shuffled for an exact comparison.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.expressions import let
from orderpulse.llm.keys import document_key, get_hot_keys_from_counts
from orderpulse.operators.skew import salted_join
from orderpulse.storage.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame, *, window_lines: int = 2, paragraph_words: int | None = 50
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence ordered by ``doc_id`` (nulls last) and then by position.

    For each input row (``doc_id``, ``text``), returns ``doc_id``, the deduplicated ``text``, ``n_lines``,
    ``n_removed_lines`` and ``n_removed_chars``. Lines are split on line feeds. Text without duplicates is returned
    byte for byte, null stays null and has zero lines, and fully removed text becomes an empty string.

    Content-defined chunks with fewer than two non-blank lines are kept. A duplicate span of one or more whole lines
    with more than ``paragraph_words`` words has all its non-blank lines removed regardless of context; pass None to
    disable this. An occurrence that overlaps the first one is not a duplicate. Rows with the same id and text are
    treated as one document, and each gets the same result.
    """
    texts = docs.select(document_key(), "text")
    get_spans = partial(
        _removable_spans, window_lines=window_lines, paragraph_words=paragraph_words
    )
    duplicates = _find_duplicate_spans(
        texts, _find_duplicate_candidates(texts, get_spans)
    )
    removed_lines = F.array_distinct(F.flatten(F.transform("repeats", _line_numbers)))
    deduped_text = let(
        _lines(),
        lambda lines: _join_lines(
            lines, F.array_except(_array_indices(lines), "removed")
        ),
    )
    return (
        texts.join(
            duplicates.select("doc", removed_lines.alias("removed")), "doc", "left"
        )
        .withColumn(
            "remaining",
            F.when(F.isnotnull("removed"), deduped_text).otherwise(F.col("text")),
        )
        .select(
            "doc.doc_id",
            F.col("remaining").alias("text"),
            _count_or_zero(F.array_size(_lines())).alias("n_lines"),
            _count_or_zero(F.array_size("removed")).alias("n_removed_lines"),
            _count_or_zero(F.length("text") - F.length("remaining")).alias(
                "n_removed_chars"
            ),
        )
    )


def split_line_chunks(text: Column, window_lines: int = 2) -> Column:
    """Split a text into content-defined chunks. Joining them with line feeds restores the original text."""

    def build_chunks(lines: Column) -> Column:
        return F.transform(
            _chunk_spans(lines, window_lines), lambda span: _span_text(lines, span)
        )

    return let(F.split(text, "\n"), build_chunks)


def _find_duplicate_candidates(
    texts: DataFrame, get_spans: Callable[[Column], Column]
) -> DataFrame:
    """Collect the removable ``chunks`` (``span``, ``hash``) with a duplicate hash, for each ``doc`` that has any."""

    def hash_chunks(lines: Column) -> Column:
        def hash_span(hashes: Column, span: Column) -> Column:
            return F.struct(
                span.alias("span"), F.xxhash64(_within(hashes, span)).alias("hash")
            )

        return let(
            _hash_lines(lines),
            lambda hashes: F.transform(
                get_spans(lines), lambda span: hash_span(hashes, span)
            ),
        )

    chunks = materialize(
        texts.select("doc", F.inline(let(_lines(), hash_chunks))), "chunk-hashes"
    )
    dup_hashes = materialize(
        chunks.groupBy("hash").count().filter("count > 1"), "repeated-hashes"
    )
    candidates = salted_join(
        chunks,
        dup_hashes,
        get_hot_keys_from_counts(dup_hashes, "hash", ["doc", "span"]),
        "left_semi",
    )
    candidates_by_doc = candidates.groupBy("doc").agg(
        F.collect_set(F.struct("span", "hash")).alias("chunks")
    )
    return materialize(candidates_by_doc, "suspects")


def _find_duplicate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``repeats`` for each candidate ``doc``: the spans that exactly match an earlier occurrence."""

    def add_content(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: chunk.withField("content", _span_text(lines, chunk["span"])),
        )

    chunks = texts.join(candidates, "doc").select(
        "doc", F.inline(let(_lines(), add_content))
    )
    # Group by content so that a hash collision cannot remove text; the leading hash only speeds up comparisons.
    # With partial aggregation, each task shuffles one row per distinct content, however often it occurs.
    earliest = chunks.groupBy("hash", "content").agg(
        F.min(F.struct("doc", "span")).alias("first")
    )
    originals = earliest.selectExpr(
        "first.doc AS first_doc", "hash AS first_hash", "first.span AS first_span"
    )
    overlaps = (_span_start(F.col("span")) <= _span_end(F.col("first_span"))) & (
        F.col("span") >= F.col("first_span")
    )
    return (
        candidates.select("doc", F.inline("chunks"))
        .join(
            originals,
            F.expr("doc = first_doc AND hash = first_hash") & overlaps,
            "left_anti",
        )
        .groupBy("doc")
        .agg(F.collect_list("span").alias("repeats"))
    )


def _removable_spans(
    lines: Column, window_lines: int, paragraph_words: int | None
) -> Column:
    def is_multi_line(span: Column) -> Column:
        return (
            F.size(F.filter(_line_numbers(span), lambda idx: lines[idx].rlike(r"\S")))
            > 1
        )

    chunks = F.filter(_chunk_spans(lines, window_lines), is_multi_line)
    return (
        chunks
        if paragraph_words is None
        else F.array_union(chunks, _paragraph_spans(lines, paragraph_words))
    )


def _paragraph_spans(lines: Column, n_words: int) -> Column:
    """Return the shortest spans of more than ``n_words`` words that start or end at each non-blank line."""

    def repeat_index_per_word(line: Column, idx: Column) -> Column:
        # Cap the count: once a line is long enough to be a span by itself, extra words only duplicate that span.
        return F.array_repeat(
            idx, F.least(F.regexp_count(line, F.lit(r"\S++")), F.lit(n_words + 1))
        )

    def build_spans(word_lines: Column) -> Column:
        def at_boundary(i: Column) -> Column:
            starts_line = ~word_lines[i].eqNullSafe(F.get(word_lines, i - 1))
            return starts_line | ~word_lines[i + n_words].eqNullSafe(
                F.get(word_lines, i + (n_words + 1))
            )

        starts = F.slice(
            _array_indices(word_lines),
            1,
            F.greatest(F.size(word_lines) - n_words, F.lit(0)),
        )
        return F.transform(
            F.filter(starts, at_boundary),
            lambda i: _pack_span(word_lines[i], word_lines[i + n_words]),
        )

    return let(F.flatten(F.transform(lines, repeat_index_per_word)), build_spans)


def _chunk_spans(lines: Column, window_lines: int) -> Column:
    def build_spans(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, idx: _pack_span(
                F.coalesce(F.get(ends, idx - 1) + 1, F.lit(0)), end
            ),
        )

    rolling = let(
        _hash_lines(lines), lambda hashes: _rolling_hashes(hashes, window_lines)
    )
    return let(let(rolling, _chunk_ends), build_spans)


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute a Buzhash per line: the XOR of the hashes in the trailing window, each rotated by its lag."""

    def rotate_left(value: Column, bits: int) -> Column:
        return F.coalesce(
            F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)),
            F.lit(0),
        )

    def hash_window(line_hash: Column, idx: Column) -> Column:
        lagged_hashes = (
            rotate_left(F.get(hashes, idx - lag), lag) for lag in range(1, window_lines)
        )
        return reduce(
            lambda acc, value: acc.bitwiseXOR(value), lagged_hashes, line_hash
        )

    return F.transform(hashes, hash_window)


def _chunk_ends(rolling: Column) -> Column:
    """Return the index of each chunk's last line, never splitting off a single line at either end of the text."""
    last_idx = F.size(rolling) - 1

    def is_chunk_end(idx: Column) -> Column:
        is_minimum = (rolling[idx] < F.get(rolling, idx - 1)) & (
            rolling[idx] <= F.get(rolling, idx + 1)
        )
        return (idx == last_idx) | (is_minimum & (idx < last_idx - 1))

    return F.filter(_array_indices(rolling), is_chunk_end)


def _pack_span(first: Column, last: Column) -> Column:
    """Pack a line span into a long, because Spark's set functions are linear on numbers but quadratic on structs."""
    return F.shiftleft(first.cast("long"), 32) + last


def _span_start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _span_end(span: Column) -> Column:
    return (span % 2**32).cast("int")


def _line_numbers(span: Column) -> Column:
    return F.sequence(_span_start(span), _span_end(span))


def _within(values: Column, span: Column) -> Column:
    return F.slice(
        values, _span_start(span) + 1, _span_end(span) - _span_start(span) + 1
    )


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(_within(lines, span), "\n")


def _hash_lines(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _join_lines(lines: Column, indices: Column) -> Column:
    return F.array_join(F.transform(indices, lambda idx: lines[idx]), "\n")


def _array_indices(values: Column) -> Column:
    return F.transform(values, lambda _, idx: idx)


def _lines() -> Column:
    return F.split("text", "\n")


def _count_or_zero(count: Column) -> Column:
    return F.coalesce(count, F.lit(0)).cast("long")
