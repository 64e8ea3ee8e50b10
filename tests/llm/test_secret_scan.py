"""Tests for secret scanning against reference regexes and labelled examples. All keys and passwords are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid
from collections import Counter

from orderpulse.llm import jobs
from orderpulse.llm.secret_scan import find_secrets
from orderpulse.llm.spans import build_span_report
from orderpulse.llm.tokenizing import resolve_vocabulary_path
from tests.llm.brute_force import span_summary
from tests.llm.corpus import row_counts, edge_case_rows, table

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_report(rows):
    def find_spans(text):
        for kind, (pattern, group, min_len) in REFERENCE_RULES.items():
            yield from (
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_len
            )

    return Counter(
        (row[0], *span_summary(find_spans(row[1] or ""), list(REFERENCE_RULES)))
        for row in rows
    )


def scan(session, rows):
    return find_secrets(
        table(session, rows), resolve_vocabulary_path(jobs.SECRET_VOCABULARY)
    )


def added_spans(session, texts):
    results = scan(session, list(enumerate(texts))).collect()
    return [
        texts[n][span.start : span.end]
        for n, spans in results
        for span in spans
        if not span.base
    ]


def test_sample_corpus_matches_reference_and_clean_documents_have_no_spans(
    small, sample_dir
):
    actual = jobs.build_secret_report(small, sample_dir).collect()
    assert Counter(row[:-1] for row in actual) == reference_report(
        jobs.read_table(small, sample_dir, "documents").collect()
    )
    assert all(bool(row.spans) == any(row[1:4]) for row in actual)


def test_base_spans_match_reference_on_edge_cases_and_dense_matches(small):
    fragments = "Token TOKEN api_key APIKEY passwd = : ' \" AKIA ABCD1234 0123abcdef01 ab 🥞 x".split() + [
        " ",
        "\n",
    ]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(500)]
    rows += [
        (600, "z" * 300_000),
        (601, "a-" * 100_000 + "Q"),
        (602, "secret=hunter22 " * 8000),
        *edge_case_rows(),
    ]
    assert row_counts(
        build_span_report(scan(small, rows), REFERENCE_RULES).drop("spans")
    ) == reference_report(rows)
    assert scan(small, []).collect() == []


def test_detects_unknown_key_formats_by_token_efficiency(small):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = [
        prefix + "".join(rng.choices(alphabet, k=n))
        for prefix in ("", "xy_", "key-")
        for n in range(24, 64)
    ]
    keys += [base64.b64encode(rng.randbytes(n)).decode() for n in range(20, 60)]
    detected_keys = added_spans(small, [f"🥞 use {key} to sign in" for key in keys])
    assert set(detected_keys) <= set(keys) and len(detected_keys) >= 0.97 * len(keys)


def test_ignores_digests_identifiers_and_long_words(small):
    digest = hashlib.sha256(b"x")
    non_secrets = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        f"data:image/png;base64,{base64.b64encode(digest.digest()).decode()}",
        f"request_{uuid.UUID(bytes=digest.digest()[:16])}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV 12345678901234567890 2025-03-15T14-30-00Z",
        "AbstractSingletonProxyFactoryBean get_user_by_id_or_name MAX_RETRY_COUNT_V2 /usr/lib/x86_64-linux-gnu/libc",
        "Donaudampfschifffahrtsgesellschaft EPAEJAERJESTELMAELLISYYS",
    ]
    assert added_spans(small, non_secrets) == []
