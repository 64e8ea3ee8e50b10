"""Tests for language identification on held-out documents and edge cases."""

import pytest
from pyspark.sql import functions as F

from orderpulse.llm import jobs
from orderpulse.llm.language import drop_unidentified, fit_language_model
from tests.llm.corpus import table

ENGLISH = "the weather was nothing that anybody would have thought about before walking through their garden"
GERMAN = "das wetter war nichts worüber jemand nachgedacht hätte bevor er durch seinen garten gegangen wäre"
JAPANESE = "庭を歩く前には誰も天気のことなど考えていませんでした"
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(small):
    rows = [(ENGLISH, "en"), ("and", "en"), *[(GERMAN, "de")] * 9, (JAPANESE, "ja")]
    rows += [(None, "fr"), ("1", "es"), ("x", None)]
    return fit_language_model(table(small, rows, SCHEMA))


def identify_languages(session, model, texts, **options):
    df = table(session, list(zip(texts)), "text string")
    return [
        row[0] for row in df.select(model.identify(F.col("text"), **options)).collect()
    ]


def test_held_out_documents_are_identified_and_accepted(small, sample_dir):
    docs = jobs.read_table(small, sample_dir, "documents")
    predictions = (
        jobs.detect_document_languages(small, sample_dir)
        .join(docs, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() <= 0.01


def test_training_excludes_held_out_labels(small):
    docs = small.range(40).selectExpr(
        "id AS doc_id", "'some words' AS text", "string(crc32(string(id)) % 4) AS lang"
    )
    assert set(jobs.train_language_model(docs).dictionaries) == {"0", "1", "3"}


def test_handles_edge_case_texts(small, model):
    assert list(model.dictionaries) == ["en", "de", "ja"]
    texts = [
        None,
        "",
        "12 + 3 🥞",
        GERMAN.upper(),
        JAPANESE[5:],
        f"{ENGLISH} " * 50 + f"{GERMAN} " * 5000,
        "q",
    ]
    predictions = identify_languages(small, model, texts)
    assert [prediction.lang_pred for prediction in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "ja",
        "de",
        "en",
    ]
    assert [prediction.rejected for prediction in predictions] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]


def test_drops_mixed_language_rows_below_min_margin(small, model):
    docs = table(
        small, [(1, ENGLISH), (1, ENGLISH), (2, f"{ENGLISH} {GERMAN}"), (3, None)]
    )
    assert (
        drop_unidentified(docs, model, min_margin=0.2).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_single_language_and_empty_models(small):
    english_model = fit_language_model(table(small, [(ENGLISH, "en")], SCHEMA))
    predictions = identify_languages(small, english_model, [ENGLISH, JAPANESE])
    assert [
        (prediction.lang_pred, prediction.rejected) for prediction in predictions
    ] == [("en", False), ("en", True)]
    assert identify_languages(
        small, fit_language_model(table(small, [], SCHEMA)), [ENGLISH]
    ) == [("und", 0.0, True)]
    assert identify_languages(small, english_model, []) == []


def test_raises_when_labels_exceed_max_languages(small):
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            table(small, [("a", "en"), ("b", "de")], SCHEMA), max_languages=1
        )
