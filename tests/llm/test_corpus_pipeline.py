"""Tests for the corpus pipeline. All documents, including low-quality text and PII, are synthetic."""

import pytest

import corpus_pipeline
from holdfast.llm.merge_dropout import decode
from holdfast.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.llm import corpus
from tests.support import collect_by_key

DOCUMENT_COLUMNS = list(CORPUS_TABLES["documents"].items())


@pytest.mark.parametrize("has_large_lookups", [False, True])
def test_pipeline_applies_every_stage(spark, tmp_path, request, has_large_lookups):
    if has_large_lookups:
        request.getfixturevalue("without_broadcasts")
    clean_docs = {
        doc_id: corpus.generate_text(doc_id, 2000 if doc_id == 1 else 120)
        for doc_id in range(80)
    }
    benchmark_text = corpus.generate_text("question", 25)
    email_body = corpus.generate_text("letter", 90)
    dirty_docs = {
        100: corpus.generate_text("junk", 400).replace(" ", " ### "),
        101: clean_docs[0],
        102: f"{clean_docs[1]} more",
        103: f"{corpus.generate_text('host', 90)} {benchmark_text}",
        104: f"{email_body} ann@example.org",
        105: None,
        106: "",
    }
    source = corpus.write_corpus(
        tmp_path,
        documents=[*clean_docs.items(), *dirty_docs.items(), (2, clean_docs[2])],
        labels=[(doc_id, 1, 0) for doc_id in range(0, 80, 2)],
        benchmark=[(1, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, source)
    assert result.dtypes == [
        *DOCUMENT_COLUMNS,
        ("token_ids", "array<int>"),
        ("n_tokens", "bigint"),
    ]
    rows_by_id = collect_by_key(decode(result, output="decoded"), "doc_id")
    assert {doc_id: row.decoded for doc_id, row in rows_by_id.items()} == {
        **clean_docs,
        104: f"{email_body} [EMAIL]",
    }
    assert all(
        row.text == row.decoded and row.n_chars == len(row.text)
        for row in rows_by_id.values()
    )


def test_keeps_one_copy_of_heavily_duplicated_clean_text(spark, tmp_path):
    texts = [corpus.generate_text(min(doc_id, 400), 120) for doc_id in range(600)]
    labels = [(doc_id, 1, 0) for doc_id in range(0, 400, 2)]
    source = corpus.write_corpus(tmp_path, documents=enumerate(texts), labels=labels)
    docs = read_corpus_table(spark, source, "documents")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, source)
    assert sorted(collect_by_key(docs, "doc_id")) == list(range(401))


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[(None, corpus.generate_text(1, 60))] * 2,
    ]
    source = corpus.write_corpus(tmp_path, documents=rows)
    docs = corpus.with_conflicting_columns(
        read_corpus_table(spark, source, "documents")
    )
    results = [stage(spark, docs, source) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == DOCUMENT_COLUMNS for result in results[:-1])
    assert [len(result.collect()) for result in results] == [2, 9, 12, 12, 12]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path)).collect() == []
