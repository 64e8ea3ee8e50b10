"""Mix sources to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose length is their expected number of copies. The
intervals are shifted by a single random offset, and a document is emitted once per integer in its interval, so its
copy count is the expected value rounded up or down. Documents are sorted by size, which keeps the sampled word count
within one document of the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.keys import (
    document_key,
    pack_with_keys,
    slice_large_groups,
    skew_join,
)
from orderpulse.operators.ordered import (
    OrderedGroups,
    group_sum,
    row_number,
    running_sum,
)
from orderpulse.storage.scratch import materialize

# Decimal sums are exact, so the result does not depend on how a source is partitioned.
_COPIES = "decimal(16, 12)"
_SUM_OF_COPIES = "decimal(30, 12)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources in code point order, nulls last."""
    sources = materialize(docs.select(_source_key()).distinct(), "sources")
    ranked = OrderedGroups(sources, [], ["origin"]).scan(sources, place=row_number())
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("origin.source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row (``doc_id``, ``source``, ``text``) to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights`` (``source``, ``weight``).
    Each source is capped at ``max_epochs`` times its word count, and any excess is redistributed to the others. Null
    is treated as a regular source. Sources with no words or no positive weight contribute nothing. Duplicate rows are
    sampled separately.

    For each input row, returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (words). The result is deterministic for a given input and ``seed`` under any partitioning.
    """
    return _sample_documents(docs, weights, budget, max_epochs, seed).selectExpr(
        "doc.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def apply_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    keys = ["doc", "origin"]
    plan = _sample_documents(docs, weights, budget, max_epochs, seed)
    counts = (
        plan.groupBy(*keys)
        .agg(F.sum("copies").alias("total"), F.count("*").alias("twins"))
        .filter("total > 0")
    )
    # Distribute copies evenly across rows with the same id, text and source, as the plan does.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    ranked = (
        pack_with_keys(docs, counts, origin=_source_key())
        .join(counts, keys)
        .withColumn("twin", rank)
        .filter("twin <= total")
    )
    return ranked.selectExpr(
        "row", "explode(sequence(bigint(twin), total, twins))"
    ).select("row.*")


def _source_key() -> Column:
    return F.struct(F.isnull("source").alias("unknown"), "source").alias("origin")


def _sample_documents(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    sizes = materialize(
        docs.select(
            document_key(), _source_key(), word_count(F.col("text")).alias("size")
        ),
        "sizes",
    )
    expected = (
        f"CAST(coalesce(try_divide(target, source_size), 0) AS {_COPIES}) AS expected"
    )
    targets = materialize(
        _compute_source_targets(sizes, weights, budget, max_epochs).selectExpr(
            "*", expected
        ),
        "targets",
    )
    # Break ties by hash so that periodic patterns in the ids cannot align with the sampling interval.
    sizes = sizes.withColumn("shuffled", F.xxhash64("doc", F.lit(seed)))
    intervals = slice_large_groups(sizes, "origin", ["size", "shuffled", "doc"]).scan(
        skew_join(sizes, targets, "origin", ["doc"]), covered=running_sum("expected")
    )
    offset = (
        f"CAST(pmod(xxhash64(origin, {seed}), 1000000007) / 1000000007 AS {_COPIES})"
    )
    end = f"CAST(covered AS {_SUM_OF_COPIES}) + {offset}"
    return intervals.withColumn(
        "copies", F.expr(f"CAST(floor({end}) - floor({end} - expected) AS long)")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: each is min(cap, level * weight), at the level where they sum to the budget.

    Sources reach their caps in order of cap / weight. Treating any prefix of that order as capped and the rest as
    uncapped gives a lower bound on the level, so the true level is the maximum over all prefixes.
    """
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "source-sizes"
    )
    ((total_words,),) = sources.selectExpr("coalesce(sum(source_size), 0)").collect()
    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "-source_size / weight AS scarcity"
    )
    uncapped_totals = OrderedGroups(active_sources, [], ["scarcity", "origin"]).scan(
        active_sources,
        free_words=running_sum("source_size"),
        all_words=group_sum("source_size"),
        free_weight=running_sum("weight"),
    )
    remaining_budget = budget * total_words - max_epochs * (
        F.col("all_words") - F.col("free_words")
    )
    ((level,),) = uncapped_totals.select(
        F.max(remaining_budget / F.col("free_weight"))
    ).collect()
    target = F.least(
        float(max_epochs) * F.col("source_size"), (level or 0.0) * F.col("weight")
    )
    return sources.select("origin", "source_size", target.alias("target"))
