"""Tests for line chunking and deduplication against a sequential reference implementation."""

import random
import re
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderpulse.llm import jobs
from orderpulse.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import row_counts, edge_case_rows, random_text, table
from tests.support import evaluate, physical_plan


def lines(seed, count):
    return [random_text(1000 * seed + i, 5) for i in range(count)]


def reference_chunks(text):
    doc_lines = text.split("\n")
    hashes = [xxh64_intdigest(line, 42) for line in doc_lines]
    unsigned = [
        value ^ (prev << 1 | prev >> 63) % 2**64
        for prev, value in zip([0, *hashes], hashes)
    ]
    rolling = [value - 2**64 * (value >> 63) for value in unsigned]
    boundaries = [
        i + 1
        for i in range(1, len(doc_lines) - 2)
        if rolling[i - 1] > rolling[i] <= rolling[i + 1]
    ]
    return [
        tuple(doc_lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(doc_lines)])
    ]


def reference_spans(text):
    doc_lines = text.split("\n")
    spans = set()
    start = 0
    word_counts = [len(line.encode().split()) for line in doc_lines]
    for chunk in reference_chunks(text):
        if sum(map(bool, word_counts[start : start + len(chunk)])) > 1:
            spans.add((start, start + len(chunk)))
        start += len(chunk)
    for line in filter(word_counts.__getitem__, range(len(doc_lines))):
        for indices in (range(line, len(doc_lines)), range(line, -1, -1)):
            totals = zip(indices, accumulate(word_counts[i] for i in indices))
            if (
                end := next((i for i, total in totals if total > 50), None)
            ) is not None:
                spans.add((min(line, end), max(line, end) + 1))
    return sorted(spans)


def reference_chunk_removal(rows):
    first_seen, results = {}, {}
    for doc_index, (doc_id, text) in enumerate(
        sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    ):
        doc_lines, removed = [] if text is None else text.split("\n"), set()
        for start, end in reference_spans(text or ""):
            if first_seen.setdefault(tuple(doc_lines[start:end]), (doc_index, end)) <= (
                doc_index,
                start,
            ):
                removed.update(range(start, end))
        retained = [line for i, line in enumerate(doc_lines) if i not in removed]
        count = 0 if text is None else text.count("\n") + 1
        deduped = "\n".join(retained)
        results[doc_id, text] = (
            doc_id,
            text and deduped,
            count,
            count - len(retained),
            len(text or "") - len(deduped),
        )
    return Counter(results[row] for row in rows)


def test_sample_corpus_deduplication_matches_reference(small, sample_dir):
    rows = list(
        map(
            tuple,
            jobs.read_table(small, sample_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    actual = jobs.deduplicate_passages(small, sample_dir)
    assert row_counts(actual) == reference_chunk_removal(rows)
    assert not re.search("Python|Pandas|Arrow", physical_plan(actual))


def test_handles_edge_case_rows_and_frequently_duplicated_passage(small):
    rng, passage = random.Random(1), lines(0, 40)
    rows = [
        (n, "\n".join([*lines(n, n % 7), *passage, *lines(-n - 100, n % 5)]))
        for n in range(1, 60)
    ]
    rows += [
        (n, "\n".join(rng.choices(["a", "b", "", "\r"], k=30))) for n in range(100, 120)
    ]
    rows += [
        (200, rows[0][1]),
        (201, passage[9]),
        (202, "\n".join(map(str, range(60_000)))),
        *edge_case_rows(),
    ]
    actual = remove_repeated_chunks(table(small, rows)).collect()
    assert Counter(map(tuple, actual)) == reference_chunk_removal(rows)
    removed_counts = {row.doc_id: row.n_removed_lines for row in actual}
    assert (removed_counts[1], removed_counts[200], removed_counts[201]) == (0, 42, 0)
    assert all(30 <= removed_counts[n] <= 40 for n in range(2, 60))


def test_removes_duplicate_paragraph_regardless_of_context(small):
    paragraph, short_line, (first, second, third) = (
        random_text(1, 51),
        random_text(2, 50),
        lines(3, 3),
    )
    texts = [
        [first, paragraph, short_line],
        [paragraph],
        [short_line],
        [paragraph, second, paragraph, short_line, third],
    ]
    texts += [[third, short_line, paragraph, first]]
    docs = table(
        small, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    actual = [
        row.text.splitlines() for row in sorted(remove_repeated_chunks(docs).collect())
    ]
    # The short line is removed only after the paragraph, where the two duplicate a passage from the first document.
    assert actual == [
        texts[0],
        [],
        [short_line],
        [second, third],
        [third, short_line, first],
    ]
    assert not any(
        row.n_removed_lines
        for row in remove_repeated_chunks(docs, paragraph_words=None).collect()
    )


def test_fully_removes_duplicate_multiline_passages_of_at_least_51_words(small):
    cases = [
        [26, 25],
        [50, 50],
        [17] * 3,
        [40, 20, 5],
        [1, 49, 49, 1],
        [30, 0, 30, 2, 2],
        [9] * 6,
        [25, 25],
    ]
    rows, expected = [], []
    for case_index, word_counts in enumerate(cases):
        passage = [
            random_text(10 * case_index + i, n_words)
            for i, n_words in enumerate(word_counts)
        ]
        for copy_index in range(8):
            before = lines(len(rows) + 1, copy_index % 4)
            after = lines(len(rows) + 101, 1 + copy_index % 3)
            rows.append((len(rows), "\n".join([*before, *passage, *after])))
            expected.append(
                [*before, *after]
                if copy_index and sum(word_counts) > 50
                else [*before, *passage, *after]
            )
    actual = sorted(remove_repeated_chunks(table(small, rows)).collect())
    assert [row.text.split("\n") for row in actual] == expected


def test_keeps_first_occurrence_of_self_overlapping_passage(small):
    repeated_line = lines(1, 1)
    rows = [
        (1, "\n".join(repeated_line * 15)),
        (2, "\n".join(["intro", *repeated_line * 13, "end"])),
    ]
    assert row_counts(
        remove_repeated_chunks(table(small, rows)).select("doc_id", "text")
    ) == Counter([rows[0], (2, "intro\nend")])


def test_hash_collisions_do_not_remove_distinct_chunks(skewed, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column: F.call_function("xxhash64", F.isnull(column))
    )
    rows = [(n, "\n".join(lines(n % 20, 3))) for n in range(30)]
    actual = remove_repeated_chunks(table(skewed, rows)).select("doc_id", "text")
    assert row_counts(actual) == Counter(
        (n, text if n < 20 else "") for n, text in rows
    )


def test_texts_are_shuffled_once(skewed, sample_dir):
    deduped_df = jobs.deduplicate_passages(skewed, sample_dir)
    deduped_df.collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[doc_id",
                physical_plan(deduped_df).partition("Initial Plan")[0],
            )
        )
        == 1
    )


def test_chunk_boundaries_are_stable_when_lines_are_prepended(small):
    texts = ["\n".join([*lines(shift + 1, shift), *lines(0, 50)]) for shift in range(6)]
    chunked = evaluate(
        small, split_line_chunks(F.col("text"), window_lines=3), "text string", texts
    )
    assert ["\n".join(chunks) for chunks in chunked] == texts
    assert len({tuple(chunks[-10:]) for chunks in chunked}) == 1


def test_empty_input_returns_no_rows(small):
    assert remove_repeated_chunks(table(small, [])).collect() == []
