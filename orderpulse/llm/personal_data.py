"""PII detection using weak supervision. Runs entirely in the JVM.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation over the whole corpus estimates each labeler's reliability, and a classifier trained on the
result makes the final decision. The text is read once; only offsets and votes are stored or shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.expressions import let
from orderpulse.llm.personal_kinds import PII_KINDS, PiiKind
from orderpulse.llm.weak_supervision import LabelModel
from orderpulse.storage.scratch import materialize

LABELERS = (
    "regex_form",
    "regex_boundary",
    "gazetteer",
    "context_before",
    "context_after",
)

_CONTEXT_CHARS = 40
# Allow at most two words between a context cue and the candidate.
_CONTEXT_TAIL_PATTERN = r"(?:[^\p{L}\p{N}]+[\p{L}]+){0,2}[^\p{L}\p{N}]*$"
# These suffixes mark a number as a quantity, or a name as a company name.
_NON_PII_SUFFIXES = "bytes corp eur gb gmbh inc items kg km llc ltd mb ms units usd"


@dataclass(frozen=True)
class PiiScanResult:
    """The detected ``spans`` for each document and the fitted ``model`` that scored them."""

    spans: DataFrame
    model: LabelModel


def find_pii(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, min_probability: float = 0.55
) -> PiiScanResult:
    """Scan the full text of each input row (``doc_id``, ``text``) for PII.

    The result's ``spans`` DataFrame has one row (``doc_id``, ``spans``) per input row. Each span has ``kind``,
    ``start`` and ``end`` (code point offsets, end exclusive), ``base`` and ``probability``. Spans are sorted by
    start, then by the order of ``kinds``.

    Valid matches of base kinds are always reported. Candidates of other kinds are reported if the classifier scores
    them at least ``min_probability``, unless they overlap a base span or an earlier selected span. Null and empty
    texts have no spans. Duplicate rows and rows with null ids are scanned normally.
    """
    # Materialize immediately so the generated row ids stay stable across task retries.
    matches = materialize(_find_matches(docs, kinds), "candidates")
    candidates = matches.filter("length IS NOT NULL AND (base OR NOT of_base_kind)")
    model = LabelModel.fit(
        candidates,
        LABELERS,
        ["after_label", *(f"rank = {rank}" for rank in range(len(kinds)))],
    )

    kind_window = (
        Window.partitionBy("row", "rank")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = Window.partitionBy("row").orderBy(
        F.desc("start"), F.desc("rank")
    )
    overlaps = (
        F.max(F.when(F.col("chosen"), F.col("end"))).over(preceding_window)
        > F.col("start")
    ) | (
        F.min(F.when(F.col("base"), F.col("start"))).over(following_window)
        < F.col("end")
    )
    span = F.struct("start", "rank", "end", "base", "probability")
    kind_names = F.lit([kind.name for kind in kinds])
    spans = (
        matches.repartition("row")
        .withColumns(
            {
                "end": F.sum(F.expr("gap + length")).over(kind_window),
                "probability": model.probability(),
            }
        )
        .withColumn("start", F.expr("end - length"))
        .withColumn(
            "chosen",
            F.expr(f"base OR NOT of_base_kind AND probability >= {min_probability}"),
        )
        .withColumn(
            "reported",
            F.col("base") | F.col("chosen") & ~F.coalesce(overlaps, F.lit(False)),
        )
        .groupBy("row", "doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("reported"), span))).alias("spans")
        )
        .select(
            "doc_id",
            F.transform("spans", lambda s: _add_kind_name(s, kind_names)).alias(
                "spans"
            ),
        )
    )
    return PiiScanResult(spans, model)


def _add_kind_name(span: Column, kind_names: Column) -> Column:
    fields = (
        span[name].alias(name) for name in ("start", "end", "base", "probability")
    )
    return F.struct(kind_names[span["rank"]].alias("kind"), *fields)


def _find_matches(docs: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return one row per match with its votes, ``length`` and ``gap`` from the previous match of the same kind.

    A document with no matches yields one row with null match columns.
    """
    prefilter_cols = {
        pattern: f"hint_{index}"
        for index, pattern in enumerate(dict.fromkeys(kind.needs for kind in kinds))
    }
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text",
        *(
            F.col("text").rlike(pattern).alias(col_name)
            for pattern, col_name in prefilter_cols.items()
        ),
    )
    matches_per_kind = (
        F.when(F.col(prefilter_cols[kind.needs]), _extract_occurrences(kind, rank))
        for rank, kind in enumerate(kinds)
    )
    matches = texts.select(
        "row",
        "doc_id",
        F.inline_outer(F.flatten(F.array_compact(F.array(*matches_per_kind)))),
    )
    votes = F.coalesce(
        *(
            F.when(F.col("rank") == rank, _compute_labeler_votes(kind))
            for rank, kind in enumerate(kinds)
        )
    )
    with_votes = matches.withColumn("votes", votes).select(
        "row",
        "doc_id",
        "rank",
        "place",
        "gap",
        F.length("match").alias("length"),
        F.col("rank")
        .isin([rank for rank, kind in enumerate(kinds) if kind.base])
        .alias("of_base_kind"),
        F.col("before").rlike(r"[:=]\s*$").alias("after_label"),
        "votes.*",
    )
    return with_votes.withColumn("base", F.expr("of_base_kind AND regex_form = 1"))


def _extract_occurrences(kind: PiiKind, rank: int) -> Column:
    """Extract all matches with their context. Splitting on the pattern yields the gaps used to compute offsets."""
    all_matches = F.regexp_extract_all("text", F.lit(kind.pattern), 0)

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                F.lit(rank).alias("rank"),
                index.alias("place"),
                F.length(gaps[index]).alias("gap"),
                match.alias("match"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split("text", kind.pattern),
                lambda gaps: build_match_structs(matches, gaps),
            ),
        )

    return let(all_matches, add_context)


def _compute_labeler_votes(kind: PiiKind) -> Column:
    match = F.col("match")
    before = F.col("before")
    after = F.col("after")
    is_valid = kind.is_valid(match) if kind.is_valid else F.lit(None).cast("boolean")
    inside_token = before.rlike(r"[\p{L}\p{N}_/#$€£]\z") | after.rlike(
        r"^(?:[\p{L}\p{N}_/]|[.,][0-9])"
    )
    votes = (
        F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0)),
        _vote(F.lit(False), inside_token),
        _vote(
            _contains_any_word(match, kind.known),
            _contains_any_word(match, kind.excluded),
        ),
        _vote(
            _contains_any_word(before, kind.cues, then=_CONTEXT_TAIL_PATTERN),
            _contains_any_word(before, kind.counter_cues, then=_CONTEXT_TAIL_PATTERN),
        ),
        _vote(
            _contains_any_word(after, kind.trailing_cues, first="^,? "),
            _contains_any_word(after, _NON_PII_SUFFIXES, first="^,? ?"),
        ),
    )
    return F.struct(
        *(vote.cast("byte").alias(name) for name, vote in zip(LABELERS, votes))
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _contains_any_word(
    text: Column, words: str, *, first: str = r"(?<!\p{L})", then: str = r"(?!\p{L})"
) -> Column:
    if not words:
        return F.lit(False)
    return text.rlike(
        f"(?iu){first}(?:{'|'.join(map(re.escape, words.split()))}){then}"
    )
