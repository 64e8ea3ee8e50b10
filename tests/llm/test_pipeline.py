"""End-to-end tests for the corpus pipeline, using the sample documents with injected test cases."""

from collections import Counter

import corpus_pipeline
from orderpulse.llm import jobs
from orderpulse.llm.token_store import read_tokens
from orderpulse.storage import scratch
from tests.llm.corpus import edge_case_rows, table

SCHEMA = "doc_id long, text string, lang string, source string"


def write_inputs(session, data_root, input_dir, rows):
    table(session, rows, SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    jobs.read_table(session, f"{data_root}/sf0.001", "benchmark").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(
    small, data_root, tmp_path, monkeypatch
):
    sample_path = f"{data_root}/sf0.001"
    docs, benchmark = (
        jobs.read_table(small, sample_path, name).collect()
        for name in ("documents", "benchmark")
    )
    english_words = " ".join(
        reversed(" ".join(doc.text for doc in docs if doc.lang == "en").split())
    ).split()
    clean = " ".join(english_words[:2000])
    prefix = " ".join(english_words[2000:3000])
    injected = {
        1000: clean,
        1001: clean,
        1002: f"{clean} the",
        1003: f"{prefix} {benchmark[0].text}",
        1004: "12 34 !!",
    }
    rows = [doc[:4] for doc in docs] + [
        (*row, None, None) for row in [*injected.items(), *edge_case_rows()[:-1]]
    ]
    results, materialize = {}, scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df, label: results.setdefault(label, materialize(df, label)),
    )

    manifest = corpus_pipeline.run(
        small, write_inputs(small, data_root, tmp_path, rows), f"{tmp_path}/tokens"
    )

    assert list(results) == [name for name, _ in corpus_pipeline.STAGES]
    assert all(
        result.dtypes == table(small, [], SCHEMA).dtypes
        for result in list(results.values())[:-1]
    )
    identified, deduped, decontaminated, mixed, stored = (
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in results.values()
    )
    assert (
        decontaminated < deduped < identified
        and set(mixed) <= set(decontaminated)
        and stored == mixed
    )
    assert [
        sorted(injected.keys() & ids.keys())
        for ids in (identified, deduped, decontaminated)
    ] == [
        [1000, 1001, 1002, 1003],
        [1000, 1003],
        [1000],
    ]
    assert sum(doc.doc_id in identified for doc in docs) >= 0.99 * len(docs)
    assert mixed.total() > 1.2 * decontaminated.total()
    assert read_tokens(small, f"{tmp_path}/tokens").count() == manifest.count()


def test_pipeline_handles_empty_input(small, data_root, tmp_path):
    assert (
        corpus_pipeline.run(
            small, write_inputs(small, data_root, tmp_path, [])
        ).collect()
        == []
    )
