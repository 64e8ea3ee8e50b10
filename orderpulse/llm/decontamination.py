"""Detect benchmark items in training documents using seed-and-extend matching.

Rare n-grams of the items serve as seeds, the join keys between document passages and items. Each candidate pair is
scored with word-level Smith-Waterman alignment, so matching tolerates changes in case, punctuation, single words and
clause order. A seed may skip a word of the item or the document, so it still matches if every third word is edited.

An n-gram is rare if its probability, estimated from corpus word counts, is low. Its own frequency is unsuitable: an
item that leaked into thousands of documents has no infrequent n-grams. Size-bounded Bloom filters drop irrelevant
words and passages during the scan, so neither the corpus nor the benchmark has to be small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.alignment import MATCH, MISMATCH, smith_waterman
from orderpulse.llm.batches import iter_numeric_arrays
from orderpulse.llm.hash_filter import BloomFilter
from orderpulse.llm.keys import document_key, pack_with_keys
from orderpulse.llm.sharing import broadcast_with_code
from orderpulse.llm.words import WordHasher, HashedWords, hash_ngrams
from orderpulse.operators.skew import lookup_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LeakOptions:
    """Leak detection thresholds. Scores here are in words: one per matching word, minus half per edit."""

    seed_words: int = 3
    """Seed length in words. Shorter items are indistinguishable from chance matches and are never reported."""
    max_seed_chance: float = 1e-8
    """Maximum probability of a seed n-gram. The least probable third of a segment's n-grams also qualify."""
    max_seed_items: int = 16
    """An n-gram in more segments than this marks a shared passage, unless half its segment's seeds are as common."""
    min_share: float = 0.5
    """Score threshold as a fraction of the item's length, clamped between ``min_words`` and ``sure_words``."""
    min_words: int = 10
    """Minimum score for a leak, unless the whole item matches: exactly, or with one edit if the item is rare."""
    max_edited_chance: float = 1e-16
    """An item is rare if the joint probability of its words, excluding the least probable, is at most this."""
    sure_words: int = 13
    """Score at which an alignment counts as a leak regardless of item length."""
    move_words: int = 4
    """Score penalty for a part of the item that is reordered in the passage; shorter parts contribute nothing."""
    segment_words: int = 96
    """Longer items are aligned in segments of this length with 50% overlap."""

    @property
    def seed_shapes(self) -> list[list[int]]:
        """Word offsets of each seed pattern: contiguous, or with one word skipped before the last."""
        return [
            [*range(self.seed_words - 1), last]
            for last in (self.seed_words - 1, self.seed_words)
        ]


def find_leaks(
    docs: DataFrame, items: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Check whole documents (``doc_id``, ``text``) against benchmark items (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``contaminated``, ``n_items`` and the best alignment's ``item_id``,
    ``score`` and ``similarity`` (0 to 1). Ties go to the lowest item id; the last three are null for a clean document.
    ``shared_passage`` flags a passage that meets the leak threshold but is common to many items, such as a context or
    an instruction, and so cannot be attributed to any of them. Null and empty texts match nothing. Duplicate documents
    get identical results; items with the same id count as one.
    """
    best_match = F.min(
        F.when(
            ~F.col("shared"),
            F.struct(-F.col("score"), "item_id", "score", "similarity"),
        )
    ).alias("best")
    any_shared = F.max("shared").alias("shared")
    leaks = (
        _match_benchmark_items(docs, items, options)
        .groupBy("doc", "item_id")
        .agg(best_match, any_shared)
    )
    per_doc = leaks.groupBy("doc").agg(
        F.count("best").alias("n_items"), F.min("best").alias("best"), any_shared
    )
    return (
        docs.select(document_key())
        .join(per_doc, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "best.score",
            "best.similarity",
            "coalesce(shared, false) AS shared_passage",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects an item or a shared passage, preserving all columns."""
    contaminated = materialize(
        _match_benchmark_items(docs, items, options).select("doc").distinct(),
        "contaminated",
    )
    return (
        pack_with_keys(docs, contaminated)
        .join(contaminated, "doc", "left_anti")
        .select("row.*")
    )


def _match_benchmark_items(
    docs: DataFrame, items: DataFrame, options: LeakOptions
) -> DataFrame:
    hasher = WordHasher()
    segments = _add_row_ids(_split_into_segments(items, hasher, options), "segment")
    rare_ngrams = materialize(
        _find_rare_ngrams(segments, docs, hasher, options), "ngrams"
    )
    seeds = materialize(_build_seed_index(rare_ngrams, segments, options), "seeds")
    passages = _add_row_ids(
        _find_candidate_passages(
            docs, BloomFilter.of(seeds.select("seed")), hasher, options
        ),
        "passage",
    )

    hits = passages.select("passage", F.explode("seeds").alias("seed"))
    seed_matches = lookup_join(hits, seeds, ["seed"], ["passage"])
    candidates = seed_matches.groupBy("passage", "segment", "rare").agg(
        F.min("shared").alias("shared")
    )
    pairs = lookup_join(
        candidates.join(passages.drop("seeds"), "passage"),
        segments,
        ["segment"],
        ["passage"],
    )
    length = F.size("segment_words")
    required_words = F.least(
        F.greatest(options.min_share * length, F.lit(options.min_words)),
        F.lit(options.sure_words),
        length,
    )
    single_edit_score = F.when(F.col("rare"), MATCH * (length - 1) + MISMATCH)
    return (
        pairs.withColumn(
            "score",
            _alignment_score(F.col("segment_words"), F.col("passage_words"), options),
        )
        .filter(F.col("score") >= F.least(MATCH * required_words, single_edit_score))
        .select(
            "doc",
            "item_id",
            "shared",
            "score",
            (F.col("score") / (MATCH * length)).alias("similarity"),
        )
    )


def _add_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id column and materialize immediately so the ids are stable across task retries."""
    return materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), f"{id_col}s"
    )


def _split_into_segments(
    items: DataFrame, hasher: WordHasher, options: LeakOptions
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(chunk.bounds, chunk.hashes)
                for chunk in hasher.read(texts)
            ]
        )

    stride = options.segment_words // 2
    return (
        items.select("item_id", hash_words("text").alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {stride}, 1), {stride})) AS first",
        )
        .selectExpr(
            "item_id", f"slice(words, first, {options.segment_words}) AS segment_words"
        )
        .filter(F.size("segment_words") >= options.seed_words)
        .distinct()
    )


def _find_rare_ngrams(
    segments: DataFrame, docs: DataFrame, hasher: WordHasher, options: LeakOptions
) -> DataFrame:
    words = segments.select(
        "segment", F.posexplode("segment_words").alias("place", "word")
    )
    word_counts = materialize(
        _count_words(docs, BloomFilter.of(words.select("word")), hasher), "word-counts"
    )
    ((total_words,),) = (
        word_counts.filter("word IS NULL")
        .selectExpr("coalesce(sum(count), 0)")
        .collect()
    )
    word_stats = lookup_join(words, word_counts, ["word"], ["segment", "place"], "left")
    word_stats = word_stats.withColumn(
        "chance", (F.coalesce("count", F.lit(0)) + 1) / (total_words + 1)
    )
    ordered_words = word_stats.groupBy("segment").agg(
        F.expr("sort_array(collect_list(struct(place, word, chance))) AS words")
    )

    def select_seeds_for_shape(
        hashes: np.ndarray, word_probs: np.ndarray, is_rare: bool, shape: list[int]
    ) -> np.ndarray:
        positions = np.arange(len(word_probs) - shape[-1])[:, None] + shape
        windows = word_probs[positions]
        # N-grams with a word absent from the corpus cannot match, so exclude them from the rarest third.
        ngram_probs = np.where(
            windows.min(axis=1) > 1.5 / (total_words + 1), windows.prod(axis=1), np.inf
        )
        finite_probs = ngram_probs[ngram_probs < np.inf]
        threshold = (
            max(options.max_seed_chance, np.quantile(finite_probs, 1 / 3))
            if len(finite_probs)
            else 0
        )
        selected = ngram_probs <= threshold
        if is_rare and selected.any():
            # Editing a word common to all seeds would hide the item, so add the rarest n-gram without that word.
            for position in np.flatnonzero(
                np.bincount(positions[selected].ravel()) == selected.sum()
            ):
                fallback_probs = np.where(
                    (positions == position).any(axis=1), np.inf, ngram_probs
                )
                selected[fallback_probs.argmin()] |= fallback_probs.min() < np.inf
        return hash_ngrams(hashes, shape)[selected]

    def select_seeds(
        hashes: np.ndarray, word_probs: np.ndarray, is_rare: bool
    ) -> np.ndarray:
        return np.unique(
            np.concatenate(
                [
                    select_seeds_for_shape(hashes, word_probs, is_rare, shape)
                    for shape in options.seed_shapes
                ]
            )
        )

    @F.arrow_udf("array<long>")
    def select_seeds_udf(
        hashes: pa.Array, word_probs: pa.Array, is_rare: pa.Array
    ) -> pa.Array:
        seeds = map(
            select_seeds,
            iter_numeric_arrays(hashes),
            iter_numeric_arrays(word_probs),
            is_rare.to_pylist(),
        )
        return pa.array(list(seeds), pa.list_(pa.int64()))

    single_edit_prob = F.expr(
        "aggregate(slice(sort_array(words.chance), 2, size(words)), 1D, (a, b) -> a * b)"
    )
    flagged = ordered_words.withColumn(
        "rare", single_edit_prob <= options.max_edited_chance
    )
    return flagged.select(
        "segment",
        "rare",
        F.explode(select_seeds_udf("words.word", "words.chance", "rare")).alias("seed"),
    )


def _build_seed_index(
    segment_ngrams: DataFrame, segments: DataFrame, options: LeakOptions
) -> DataFrame:
    """Build an inverted index from seeds to segments.

    A prefix common to thousands of items would join every passage containing it to all of them. To limit this
    fan-out, a ``shared`` seed maps to a single representative: the segment with the most shared seeds.
    """
    seed_counts = segment_ngrams.groupBy("seed").agg(F.count("*").alias("uses"))
    flagged = (
        lookup_join(segment_ngrams, seed_counts, ["seed"], ["segment"])
        .withColumn(
            "usual", F.expr("percentile(uses, 0.5) OVER (PARTITION BY segment)")
        )
        .withColumn(
            "shared", F.expr(f"uses > greatest(usual, {options.max_seed_items})")
        )
        .withColumn("n_shared", F.expr("count_if(shared) OVER (PARTITION BY segment)"))
    )
    flagged = materialize(flagged, "marked-ngrams")
    representatives = (
        flagged.filter("shared")
        .join(segments, "segment")
        .groupBy("seed", "shared")
        .agg(
            F.expr(
                "min(struct(-n_shared, item_id, xxhash64(segment_words), segment, rare)) AS chosen"
            )
        )
        .select("chosen.segment", "chosen.rare", "seed", "shared")
    )
    return (
        flagged.filter("NOT shared")
        .select(*representatives.columns)
        .union(representatives)
    )


def _count_words(
    docs: DataFrame, word_filter: BloomFilter, hasher: WordHasher
) -> DataFrame:
    """Count each ``word`` that passes the filter. The row with a null word holds the total corpus word count."""
    broadcast_filter = broadcast_with_code(docs.sparkSession, word_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches, total_words = [], 0
            for chunk in hasher.read(batch["text"]):
                matches.append(chunk.hashes[broadcast_filter.value.find(chunk.hashes)])
                total_words += len(chunk.hashes)
            words, counts = np.unique(np.concatenate(matches), return_counts=True)
            yield pa.record_batch([words, counts], ["word", "count"])
            yield pa.record_batch(
                [pa.nulls(1, pa.int64()), [total_words]], ["word", "count"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_candidate_passages(
    docs: DataFrame, seed_filter: BloomFilter, hasher: WordHasher, options: LeakOptions
) -> DataFrame:
    """Return passages that may contain a seed, as ``doc``, ``passage_words`` and the candidate ``seeds``."""
    broadcast_filter = broadcast_with_code(docs.sparkSession, seed_filter)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in hasher.read(batch["text"]):
                if passages := list(
                    _iter_seed_passages(chunk, broadcast_filter.value, options)
                ):
                    rows, words, hits = map(list, zip(*passages))
                    yield pa.record_batch(
                        [batch["doc"].take(rows), words, hits],
                        ["doc", "passage_words", "seeds"],
                    )

    keyed_docs = docs.select(document_key(), "text")
    key_type = keyed_docs.schema["doc"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        extract_passages,
        f"doc {key_type}, passage_words array<long>, seeds array<long>",
    )


def _iter_seed_passages(
    chunk: HashedWords, seed_filter: BloomFilter, options: LeakOptions
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group seed hits within one segment length into a passage, padded by a full segment on each side."""
    hits = np.hstack(
        [_find_seed_hits(chunk, seed_filter, shape) for shape in options.seed_shapes]
    )
    positions, rows, ngrams = hits[:, hits[0].argsort()]
    window_size, hit_start = options.segment_words, 0
    while hit_start < len(positions):
        doc_start, doc_end = chunk.bounds[rows[hit_start] : rows[hit_start] + 2]
        hit_end = np.searchsorted(
            positions, min(positions[hit_start] + window_size, doc_end)
        )
        words = chunk.hashes[
            max(doc_start, positions[hit_start] - window_size) : min(
                doc_end, positions[hit_end - 1] + window_size
            )
        ]
        yield chunk.first_row + int(rows[hit_start]), words, np.unique(
            ngrams[hit_start:hit_end]
        )
        hit_start = hit_end


def _find_seed_hits(
    chunk: HashedWords, seed_filter: BloomFilter, shape: list[int]
) -> np.ndarray:
    """Return the positions, rows and hashes of n-grams that pass the filter and do not cross a document boundary."""
    ngrams = hash_ngrams(chunk.hashes, shape)
    positions = seed_filter.find(ngrams)
    rows = np.searchsorted(chunk.bounds, positions, side="right") - 1
    return np.stack([positions, rows, ngrams[positions]])[
        :, positions + shape[-1] < chunk.bounds[rows + 1]
    ]


def _alignment_score(segment: Column, passage: Column, options: LeakOptions) -> Column:
    score_pair = partial(smith_waterman, move=MATCH * options.move_words)

    @F.arrow_udf("long")
    def align(segments: pa.Array, passages: pa.Array) -> pa.Array:
        return pa.array(
            map(
                score_pair, iter_numeric_arrays(segments), iter_numeric_arrays(passages)
            ),
            pa.int64(),
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it in both the filter and the projection.
    return align.asNondeterministic()(segment, passage)
