"""Test benchmark decontamination with verbatim and edited copies of synthetic benchmark items."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm import jobs
from orderpulse.llm.decontamination import drop_contaminated, find_leaks
from orderpulse.llm.hash_filter import BloomFilter
from orderpulse.llm.words import WordHasher
from tests.llm.corpus import row_counts, edge_case_rows, random_text, table

ITEM_SCHEMA = "item_id long, text string"
HASHER = WordHasher()


def test_detects_edited_partial_and_repeated_leaks_without_false_positives(skewed):
    question = random_text(1, 40)
    long_item = random_text(2, 700)
    short_item = random_text(3, 4)
    chinese = "一只敏捷的棕色狐狸跳过了懒狗"
    words = question.split()
    leaks = {
        1: (1, question),
        2: (1, "!\n".join(words).upper()),
        3: (
            1,
            " ".join("other" if n % 5 == 0 else word for n, word in enumerate(words)),
        ),
        4: (
            1,
            " ".join(
                f"{word} indeed" if n % 8 == 3 else word
                for n, word in enumerate(words)
                if n % 8
            ),
        ),
        5: (2, " ".join(long_item.split()[665:])),
        6: (3, short_item),
        7: (4, f"他说{chinese}。"),
        8: (107, f"{random_text(8, 14)} {random_text(1107, 25)}"),
        **{n: (5, random_text(5, 30)) for n in range(100, 160)},
    }
    clean = {
        20: " ".join(words[:6]),
        21: " ".join(reversed(words)),
        22: "yes",
        23: random_text(8, 14),
    }
    snippets = {**{doc_id: text for doc_id, (_, text) in leaks.items()}, **clean}
    rows = [
        (n, f"{random_text(n + 50, n * 37 % 400)} {text} {random_text(n + 500, 99)}")
        for n, text in snippets.items()
    ]
    # An item split across two adjacent rows is not a leak.
    rows += [
        (30, " ".join(random_text(6, 16).split()[:8])),
        (31, " ".join(random_text(6, 16).split()[8:])),
        *edge_case_rows(),
    ]
    items = [
        (1, question),
        (1, question),
        (2, long_item),
        (3, short_item),
        (4, chinese),
        (5, random_text(5, 30)),
    ]
    items += [
        (6, random_text(6, 16)),
        (7, None),
        (8, ""),
        (9, "yes"),
        (None, random_text(7, 20)),
    ]
    # Items with a shared instruction prefix, and a clean document that adds all their words to the corpus vocabulary.
    items += [
        (n, f"{random_text(8, 14)} {random_text(1000 + n, 25)}")
        for n in range(100, 130)
    ]
    rows += [(40, " ".join(sorted(" ".join(text for _, text in items[-30:]).split())))]

    actual = find_leaks(
        table(skewed, rows), table(skewed, items, ITEM_SCHEMA)
    ).collect()
    expected = [
        (n, n in leaks, int(n in leaks), leaks.get(n, [None])[0]) for n, _ in rows
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    similarity = {row.doc_id: row.similarity for row in actual}
    assert similarity[1] == similarity[2] == 1 and 0.5 < similarity[3] < 1


def test_detects_heavily_edited_and_reordered_copies(small):
    words = random_text(1, 45).split()
    short_item_words = random_text(2, 18).split()
    copies = [
        ["other" if n % 3 == 2 else word for n, word in enumerate(words)],
        [word for n, word in enumerate(words) if n % 3 != 2],
        [f"{word} indeed" if n % 2 else word for n, word in enumerate(words)],
        [*short_item_words[9:], "because", *short_item_words[:9]],
    ]
    clean = [short_item_words[:9] * 3, sorted(words)]
    # Pad the copies with enough text to make their words rare in the corpus.
    rows = [
        (n, " ".join([random_text(n + 50, 500), *text, random_text(n + 60, 500)]))
        for n, text in enumerate(copies + clean)
    ]
    actual = find_leaks(
        table(small, rows),
        table(
            small,
            [(1, random_text(1, 45)), (2, random_text(2, 18)), (3, "a b c")],
            ITEM_SCHEMA,
        ),
    )
    assert [row.item_id for row in sorted(actual.collect())] == [1, 1, 1, 2, None, None]


def test_short_item_match_tolerates_one_edit_unless_remaining_words_are_common(small):
    items, copies = [
        (length, random_text(length, length)) for length in (6, 8, 10, 11)
    ], []
    for item_id, text in items:
        words = text.split()
        for i, word in enumerate(words):
            copies += [
                (item_id, [*words[:i], *edit, *words[i + 1 :]])
                for edit in (["other"], [], [word, "indeed"])
            ]
        copies.append((None, [*words[:3], "other", "other", *words[5:]]))
    items.append((1, "what is the name of Zanzibar"))
    copies += [(None, "what is the name of it".split() * 200)] + [
        (1, "what is the name of Zanzibar".split())
    ]
    # Pad the copies with enough text to make their words rare in the corpus.
    rows = [
        (n, " ".join([random_text(n + 50, 300), *text, random_text(n + 500, 300)]))
        for n, (_, text) in enumerate(copies)
    ]
    actual = find_leaks(table(small, rows), table(small, items, ITEM_SCHEMA))
    assert [row.item_id for row in sorted(actual.collect())] == [
        item_id for item_id, _ in copies
    ]


def test_detects_copied_context_regardless_of_how_many_items_share_it(small):
    contexts = {count: random_text(count, 14) for count in (16, 17, 60)}
    item_contexts = [
        (100 * count + n, context)
        for count, context in contexts.items()
        for n in range(count)
    ]
    items = [
        (item_id, f"{context} {random_text(item_id, 25)}")
        for item_id, context in item_contexts
    ]
    copies = [*contexts.values(), " ".join(contexts[60].split()[:8]), items[-1][1]]
    rows = [
        (n, f"{random_text(n + 70, 300)} {text} {random_text(n + 80, 300)}")
        for n, text in enumerate(copies)
    ]
    # A clean document that adds all the items' words to the corpus vocabulary.
    rows.append(
        (5, " ".join(sorted({word for _, text in items for word in text.split()})))
    )
    docs = table(small, rows)
    benchmark = table(small, items, ITEM_SCHEMA)
    actual = [
        (row.n_items, row.shared_passage)
        for row in sorted(find_leaks(docs, benchmark).collect())
    ]
    assert actual == [
        (16, False),
        (0, True),
        (0, True),
        (0, False),
        (1, True),
        (0, False),
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [3, 5]


def test_sample_corpus_leaks_match_exact_ngram_search(small, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    docs, items = (
        jobs.read_table(small, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = Counter(
        (doc.doc_id, bool(extract_ngrams(doc.text) & benchmark_ngrams)) for doc in docs
    )
    assert (
        row_counts(
            jobs.find_benchmark_leaks(small, sample_dir).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)


def test_drops_only_contaminated_row_when_ids_are_duplicated(small):
    docs = table(
        small,
        [
            (1, random_text(1, 30)),
            (1, random_text(2, 30)),
            (None, random_text(1, 30)),
            (None, None),
        ],
    )
    clean_docs = drop_contaminated(
        docs, table(small, [(None, random_text(1, 30))], ITEM_SCHEMA)
    )
    assert row_counts(clean_docs) == row_counts(
        docs.filter(f"NOT text <=> '{random_text(1, 30)}'")
    )


def test_empty_benchmark_yields_no_leaks(small):
    actual = find_leaks(
        table(small, [(1, "some words here")]), table(small, [], ITEM_SCHEMA)
    )
    assert actual.collect() == [(1, False, 0, None, None, None, False)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(small):
    members = small.range(5000).selectExpr("xxhash64(id)")
    bloom = BloomFilter.of(members)
    assert len(bloom.find(members.toArrow()[0].to_numpy())) == 5000
    assert len(bloom.find(np.random.default_rng(1).integers(2**63, size=500_000))) <= 3


@settings(max_examples=100)
@given(st.lists(st.none() | st.text("abAß1 ,_\n語é🥞", max_size=12), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        regex.findall(r"語|[^\W_語]+", (text or "").casefold()) for text in texts
    ]
    chunks = HASHER.read(pa.array(texts, pa.string()))
    actual = [
        chunk.hashes[start:end].tolist()
        for chunk in chunks
        for start, end in zip(chunk.bounds, chunk.bounds[1:])
    ]
    assert list(map(len, actual)) == list(map(len, expected))
    words, hashes = sum(expected, []), sum(actual, [])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
