"""Tests for PII detection against reference regexes and labelled examples. All names and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import jobs, personal_data
from orderpulse.llm.personal_kinds import PII_KINDS
from orderpulse.llm.spans import build_span_report
from orderpulse.llm.weak_supervision import LabelModel
from tests.llm.brute_force import span_summary
from tests.llm.corpus import row_counts, edge_case_rows, table
from tests.support import physical_plan


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(rows):
    def find_spans(text):
        for kind, (pattern, is_valid) in REFERENCE_RULES.items():
            yield from (
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            )

    return Counter(
        (row[0], *span_summary(find_spans(row[1] or ""), list(REFERENCE_RULES)))
        for row in rows
    )


def test_sample_corpus_matches_reference_and_clean_documents_have_no_spans(
    small, sample_dir
):
    actual = jobs.build_pii_report(small, sample_dir).collect()
    assert Counter(row[:-1] for row in actual) == reference_report(
        jobs.read_table(small, sample_dir, "documents").collect()
    )
    assert all(bool(row.spans) == any(row[1:5]) for row in actual)


def test_base_spans_match_reference_on_edge_cases_and_dense_matches(small):
    fragments = [
        *"a@@..-+()0é🥞_  \n",
        *"b.c +49 007 25 256 1234 4111111111111111 x@y.z 1.2.3.4".split(),
    ]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(500)]
    rows += enumerate(
        ["1 " * 50_000, "a@" + "b." * 50_000, "+" + "9" * 3000, "10.0.0.1, " * 8000],
        start=600,
    )
    rows += [(700, "x@y.z")] * 2 + [(None, "x@y.z"), *edge_case_rows()]
    actual = personal_data.find_pii(table(small, rows))
    assert row_counts(
        build_span_report(actual.spans, REFERENCE_RULES).drop("spans")
    ) == reference_report(rows)


def test_prefilters_preserve_matches_for_each_pii_kind(small):
    at_variants = (" at ", " AT ", "[at]", " (At) ", "{at} ")
    dot_variants = (".", " dot ", " DOT ", "[dot]", " (dot) ")
    samples = [
        f"john{at}mail-box{dot}example" for at in at_variants for dot in dot_variants
    ]
    samples += [
        "x@y.example",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "2001:db8::1",
        "dead:beef::cafe",
    ]
    samples += [
        "DE89 3704 0044 0532 0130 00",
        "123-45-6789",
        "(555) 010-0199",
        "12345678",
        "1.2.1990",
        "12 Elm Street",
    ]
    samples += ["Jane Smith", "José Q. Pérez-López"]
    rows = [
        (text,)
        for sample in samples
        for text in (sample, f"please contact {sample} today")
    ]
    docs = small.createDataFrame(rows, "text string").coalesce(1).localCheckpoint()
    for kind in PII_KINDS:
        matched_df = docs.where(F.col("text").rlike(kind.pattern))
        assert (
            row_counts(matched_df.where(F.col("text").rlike(kind.needs)))
            == row_counts(matched_df)
            != Counter()
        ), kind.name


def test_classifier_adds_spans_supported_by_labeling_functions(small):
    cases = {
        "🥞 Dear Maria Schneider, hello": [("person", "Maria Schneider")],
        "Signed by Quillon Varadane today": [("person", "Quillon Varadane")],
        "Call 030 1234567 or (212) 555-0147": [
            ("local_phone", "030 1234567"),
            ("local_phone", "(212) 555-0147"),
        ],
        "write to jo [at] example [dot] org": [
            ("spelled_email", "jo [at] example [dot] org")
        ],
        "SSN: 219-09-9999, born 01.02.1990": [
            ("national_id", "219-09-9999"),
            ("birth_date", "01.02.1990"),
        ],
        "pay to DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "who lives at 12 Baker Street in town": [("address", "12 Baker Street")],
        "2001:db8::ff00:42:8329 and account 12345678": [
            ("ipv6", "2001:db8::ff00:42:8329"),
            ("account", "12345678"),
        ],
        "phone +1 (212) 555-0147 only": [("phone", "+1 (212) 555-0147")],
        "the General Public License of New York, released 01.02.1990 at 12:30:45": [],
        "order 212-555-0147 has 12345678 bytes, said Robert Smith Ltd": [],
    }
    texts = list(cases)
    actual = personal_data.find_pii(
        table(small, list(enumerate(texts)))
    ).spans.collect()
    assert {
        texts[n]: [(s.kind, texts[n][s.start : s.end]) for s in spans]
        for n, spans in actual
    } == cases


def test_label_model_recovers_reliabilities_from_agreement_and_beats_majority_vote(
    small,
):
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.65, 0.65, 0.65])
    true_labels = rng.choice([1, -1], size=(6000, 1))
    votes = (
        true_labels
        * np.where(rng.random((6000, 5)) < reliabilities, 1, -1)
        * (rng.random((6000, 5)) < 0.8)
    )
    candidates = small.createDataFrame(
        np.hstack([votes, true_labels]).tolist(), [*"abcde", "truth"]
    )
    model = LabelModel.fit(candidates, list("abcde"), [])
    assert list(model.reliabilities.values()) == pytest.approx(reliabilities, abs=0.04)
    n_correct = candidates.where(
        (model.probability() > 0.5) == (candidates.truth > 0)
    ).count()
    assert (
        n_correct > ((votes.sum(axis=1, keepdims=True) > 0) == (true_labels > 0)).sum()
    )


def test_empty_input_has_no_spans_and_plans_have_no_python_udfs(small):
    docs = table(small, [])
    spans = personal_data.find_pii(docs).spans
    assert spans.collect() == []
    for df in (personal_data._find_matches(docs, PII_KINDS), spans):
        assert not re.search("Python|Pandas|Arrow", physical_plan(df))
