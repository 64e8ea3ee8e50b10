"""Tests for lossless round trips through grammar compression and token store files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from orderpulse.llm import jobs
from orderpulse.llm.grammar import Grammar, _unique_with_counts
from orderpulse.llm.token_store import read_tokens, write_tokens
from orderpulse.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.corpus import edge_case_rows, random_text, table

FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0\u0301Σ~.,!",
    "Word",
    "É",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
PHRASES = st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_vocabulary_path(jobs.TRAINING_VOCABULARY), by_word=True)


@pytest.fixture(scope="module")
def whole_text_ids():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(jobs.TRAINING_VOCABULARY))
    )

    def encode_text(text, *end_ids):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end_ids],
            "<u4",
        ).tobytes()

    return encode_text


@settings(max_examples=200)
@given(st.lists(st.tuples(PHRASES, st.integers(1, 40)), min_size=1), st.data())
def test_grammar_decodes_any_range_to_original_ids(runs, data):
    ids = np.concatenate([np.tile(phrase, n_repeats) for phrase, n_repeats in runs])
    grammar = Grammar.of(ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.ids(0, len(ids)).tolist() == ids.tolist()
    assert grammar.ids(start, end).tolist() == ids[start:end].tolist()


def test_grammar_compresses_repeats_and_indexes_long_sequences_for_random_access():
    rng = np.random.default_rng(1)
    compressed = Grammar.of(np.tile(rng.integers(50_000, size=500), 200))
    assert len(compressed.sequence) + len(compressed.rules) < 2000
    ids = rng.integers(30, size=50_000)
    grammar = Grammar.of(ids)
    assert len(grammar.marks) > 50
    for start in rng.integers(49_000, size=200):
        assert np.array_equal(
            grammar.ids(start, start + start % 900), ids[start : start + start % 900]
        )


def test_unique_counts_match_when_keys_are_too_wide_to_pack():
    keys = np.random.default_rng(1).integers(50, size=500)
    assert all(
        map(
            np.array_equal,
            _unique_with_counts(keys.copy(), 50),
            _unique_with_counts(keys.copy(), 2**60),
        )
    )


@settings(max_examples=500)
@given(st.lists(st.text(max_size=3) | st.sampled_from(FRAGMENTS)))
def test_per_word_encoding_matches_whole_text_encoding(
    encoder, whole_text_ids, fragments
):
    texts = ["".join(fragments), None, " ".join(fragments)]
    assert encoder.encode(pa.array(texts)) == list(map(whole_text_ids, texts))


def test_low_code_points_encode_correctly_under_cache_eviction(
    encoder, whole_text_ids, monkeypatch
):
    monkeypatch.setattr("orderpulse.llm.tokenizing._REMEMBERED_WORDS", 100)
    for code_point in range(0x500):
        text = "{0} {0}. A{0}, {0}B?! I{0}{0};:".format(chr(code_point))
        assert encoder.encode(pa.array([text], pa.large_string())) == [
            whole_text_ids(text)
        ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(resolve_vocabulary_path("byte_bpe_50k.json"), by_word=True)


def test_sample_corpus_round_trip_matches_tokenizer_output(
    small, data_root, whole_text_ids
):
    docs = sorted(jobs.read_table(small, f"{data_root}/sf0.001", "documents").collect())
    encoded = [whole_text_ids(doc.text, 2) for doc in docs]
    lengths = [len(ids) // 4 for ids in encoded]
    expected = zip(
        (doc.doc_id for doc in docs),
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, encoded),
    )
    assert sorted(
        jobs.write_token_shards(small, f"{data_root}/sf0.001").collect()
    ) == list(expected)


def test_full_and_filtered_reads_of_edge_cases_across_partitions_and_shards(
    spark, tmp_path, encoder, whole_text_ids
):
    session = spark.newSession()
    store_dir = str(tmp_path / "odd [name]")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *edge_case_rows(),
        *((n * 7 % 100, random_text(n % 9, n)) for n in range(100)),
    ]
    write_tokens(table(session, rows), store_dir, encoder, end_id=2, shard_tokens=500)

    rows.sort(
        key=lambda row: (
            row[0] is None,
            row[0],
            xxh64_intdigest(row[1] or "", 42) ^ 2**63,
        )
    )
    encoded = [whole_text_ids(text, 2) for _, text in rows]
    lengths = [len(ids) // 4 for ids in encoded]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(lengths, initial=0),
            lengths,
            encoded,
        )
    )
    for doc_ids in (None, [3, 50, 900, 904, 12345], []):
        actual = sorted(
            read_tokens(session, store_dir, doc_ids).collect(),
            key=lambda row: row.start,
        )
        assert actual == [
            row for row in expected if doc_ids is None or row[0] in doc_ids
        ]


def test_empty_input_produces_empty_store(small):
    assert jobs.store_tokens(table(small, [])).collect() == []
