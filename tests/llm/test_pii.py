"""All addresses, numbers and credentials in this file are synthetic test data."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from holdfast.llm import queries
from holdfast.llm.pii import export_trees, fit_pii_model, redact, with_pii_spans
from holdfast.llm.pii_candidates import find_candidates
from holdfast.llm.pii_examples import generate_synthetic_examples
from tests.llm import corpus
from tests.support import collect_by_key

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"a_@. -(\né0",
    "b.c",
    "+1",
    "256",
    "1.2.3",
    "00000",
    "x@y.z",
    "4111 1111 1111 1111",
)


def find_high_confidence_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


@pytest.fixture(scope="module")
def passages(spark):
    return corpus.make_numbered_documents(
        spark, [None, *(corpus.generate_text(seed, 40) for seed in range(300))]
    )


@pytest.fixture(scope="module")
def model(passages):
    return fit_pii_model(generate_synthetic_examples(passages))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_high_confidence_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert {
        span
        for span, is_high_confidence in find_candidates(text).items()
        if is_high_confidence
    } == set(find_high_confidence_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "7", "0", "1.", "1 ", "a@", "+1", "a.b", "f:", "A1-", "(1"]
)
def test_candidate_search_does_not_hang_on_long_repetitive_input(unit):
    text = unit * 60_000 + " x@example.org"
    assert find_candidates(text)["email", len(text) - 13, len(text)]


def test_redacts_based_on_format_and_context(spark, model):
    # The addresses, numbers and credentials below are synthetic test data.
    cases = {
        "Write to 😀 ann.lee@example.org.": "Write to 😀 [EMAIL].",
        "ask bob [at] example [dot] com first": "ask [EMAIL] first",
        "Please call (415) 555-0134 today": "Please call [PHONE] today",
        "seen at 2001:db8::8a2e:7 and 192.0.2.44": "seen at [IP] and [IP]",
        "my card 4111 1111 1111 1112 was lost": "my card [CARD] was lost",
        "order 4111111111111111 passes the check": "order [CARD] passes the check",
        "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"': 'token = "[SECRET]"',
        "row 4111111111111111 5500005555555559 ends": "row [CARD] [CARD] ends",
        "row +1 (415) 555-0134 4111111111111111 ends": "row [PHONE] [CARD] ends",
        "both root@10.0.0.1 at once": "both [EMAIL] at once",
    }
    non_pii_texts = [
        "see commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 for it",
        "your order 4111111111111112 has shipped",
        "on 2021-03-14 at 12:30:45, 1 250 000 people paid $1999.99",
        "Apache License, Version 2.0, install left-pad@latest",
        "ISBN 978-3-161-48410-0, pages 1998-2004",
    ]
    redacted_df = redact(
        corpus.make_numbered_documents(spark, [*cases, *non_pii_texts]), model
    )
    assert corpus.collect_ordered_column(redacted_df, "text") == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_detects_held_out_pii_with_calibrated_scores(passages, model):
    examples = with_pii_spans(
        generate_synthetic_examples(passages, 2000, seed=9), model
    ).collect()
    labelled_spans = [
        (span, row.pii_spans) for row in examples for span in row.spans if span.kind
    ]
    assert (
        np.mean(
            [span in [s[:3] for s in detected] for span, detected in labelled_spans]
        )
        > 0.93
    )
    predicted_spans = [
        (s, row.spans) for row in examples for s in row.pii_spans if not s.certain
    ]
    precision = np.mean(
        [span[:3] in ground_truth for span, ground_truth in predicted_spans]
    )
    assert precision > 0.96
    assert np.mean([span.score for span, _ in predicted_spans]) == pytest.approx(
        precision, abs=0.03
    )


def test_exported_trees_match_mllib_scores(spark):
    features = np.random.default_rng(0).integers(0, 5, (200, 3)).astype(float)
    labelled_rows = [
        (float(row[0] + row[1] > row[2] * 2), Vectors.dense(row)) for row in features
    ]
    gbt_model = GBTClassifier(maxIter=3).fit(
        spark.createDataFrame(labelled_rows, ["label", "features"])
    )
    expected = [gbt_model.predictRaw(vector)[1] for _, vector in labelled_rows]
    assert export_trees(spark, gbt_model).margins(features) == pytest.approx(expected)


def test_query_orders_spans_by_kind_then_start(spark, model, tmp_path, monkeypatch):
    text = (
        "😀 +1 415 555 0134, b@example.org 10.0.0.1 a@example.org, phone: 415-555-0134"
    )
    monkeypatch.setattr(queries, "fit_pii_model", lambda examples: model)
    source = corpus.write_corpus(tmp_path, documents=[(1, text), (2, None)])
    rows = collect_by_key(queries.personal_data(spark, source), "doc_id")
    base_spans = ",".join(
        ":".join(map(str, span)) for span in find_high_confidence_spans(text)
    )
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    assert rows[1] == (
        1,
        2,
        1,
        0,
        1,
        digest,
        f"{base_spans},phone:{len(text) - 12}:{len(text)}",
    )
    assert rows[2] == (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    long_text = corpus.generate_text("long", 50_000)
    texts = [*corpus.EDGE_CASE_TEXTS, *[f"{long_text} a@example.org"] * 2]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in texts])
    )
    redacted_df = redact(docs, model)
    assert redacted_df.columns == docs.columns
    expected = [*corpus.EDGE_CASE_TEXTS, *[f"{long_text} [EMAIL]"] * 2]
    assert [row.text for row in redacted_df.collect()] == expected
    corpus.assert_preserves_other_columns(with_pii_spans(docs, model))
    assert "Exchange" not in corpus.get_physical_plan(redacted_df)
    assert redact(docs.limit(0), model).collect() == []
    assert generate_synthetic_examples(docs.limit(0), 50).count() == 50


def test_fit_raises_without_annotations(passages):
    with pytest.raises(ValueError, match="Too few"):
        fit_pii_model(generate_synthetic_examples(passages).limit(0))
