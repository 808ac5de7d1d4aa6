import math
import re
from collections import Counter

import pytest

from holdfast.llm.quality import (
    MAX_COPY_SHARE,
    PSEUDO_COUNT,
    drop_low_quality,
    fit_log_ratios,
    with_quality,
)
from holdfast.llm.queries import document_quality
from holdfast.llm.queries_sql import TEXT_METRICS
from holdfast.llm.tables import CORPUS_TABLES, read_corpus_table, get_trusted_documents
from tests.llm import corpus
from tests.support import assert_same_rows, column, create_dataframe


def grams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_text_metrics_match_sql(spark, source, tmp_path):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a b\n \na b\n \na b \n\n#<*>",
        "x x x x",
        "p q r s p q r",
        "q r p",
    ]
    for corpus_dir in (
        source,
        corpus.write_corpus(tmp_path, documents=enumerate(texts)),
    ):
        expected = corpus.query_corpus(corpus_dir, TEXT_METRICS)
        assert_same_rows(
            document_quality(spark, corpus_dir).select(expected.columns), expected
        )


def test_log_ratio_matches_unhashed_ngram_counts(spark):
    texts = ["a b, c a b.", "c c a!! b!!", "b a c a", "a!! a!! d"] * 20
    raw_counts, target_counts = (
        Counter(g for text in subset for g in grams(text))
        for subset in (texts, texts[::2])
    )
    scale = target_counts.total() / raw_counts.total()
    prior = PSEUDO_COUNT
    log_ratios = {
        gram: math.log(
            (target_counts[gram] + prior) / (raw_counts[gram] * scale + prior)
        )
        for gram in raw_counts
    }
    docs = corpus.make_numbered_documents(spark, texts).repartition(3)
    scored_df = with_quality(
        docs, fit_log_ratios(docs, docs.filter("doc_id % 2 = 0"), 2**20)
    )
    expected = [
        sum(map(log_ratios.get, grams(text))) / len(grams(text)) for text in texts
    ]
    assert corpus.collect_ordered_column(scored_df, "log_ratio") == pytest.approx(
        expected
    )


def test_predictions_match_held_out_labels(spark, source):
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs, get_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    scored_df = with_quality(docs, log_ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        scored_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert (
        set(confusion_matrix) == {(1, True), (0, False)}
        and confusion_matrix[0, False] >= 10
    )


@pytest.mark.parametrize("are_copies_labelled", [False, True])
def test_heavy_duplication_does_not_change_predictions(
    spark, tmp_path, are_copies_labelled
):
    clean_texts = [corpus.generate_text(n, 120) for n in range(500)]
    # Synthetic low-quality texts, plus near-duplicates of one text that each change a single word.
    junk_texts = [
        corpus.generate_text(f"junk {n}", 120).replace(" ", " ### ") for n in range(40)
    ]
    words = corpus.words("copied", 200)
    near_duplicates = [
        " ".join([*words[: n % 200], f"w{n}", *words[n % 200 + 1 :]])
        for n in range(400)
    ]
    labelled_ids = range(
        0, len(clean_texts) + len(near_duplicates) * are_copies_labelled, 2
    )
    source = corpus.write_corpus(
        tmp_path,
        documents=enumerate(
            [*clean_texts, *near_duplicates, *junk_texts, *junk_texts[:1] * 200]
        ),
        labels=[(n, 1, 0) for n in labelled_ids],
    )
    scored_df = document_quality(spark, source).filter("NOT base_failed")
    confusion_matrix = Counter(scored_df.selectExpr("doc_id < 900", "kept").collect())
    assert (
        confusion_matrix[True, True] == 900
        and not confusion_matrix[False, True]
        and confusion_matrix[False, False] > 20
    )


def test_downweights_only_large_duplicate_clusters_regardless_of_partitioning(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(n // 2, 80) for n in range(60)),
    ]
    few_duplicates_df, many_duplicates_df = (
        corpus.make_numbered_documents(
            spark, texts + [corpus.generate_text("x", 80)] * n
        )
        for n in (2, 300)
    )
    trusted_df = few_duplicates_df.filter("doc_id % 3 = 1 AND doc_id < 70")
    baseline = fit_log_ratios(few_duplicates_df, trusted_df)
    assert (
        fit_log_ratios(few_duplicates_df, trusted_df, max_copy_share=MAX_COPY_SHARE)
        == baseline
    ).all()
    partitioned_dfs = many_duplicates_df.coalesce(1), many_duplicates_df.repartition(5)
    coalesced_ratios, repartitioned_ratios = (
        fit_log_ratios(docs, trusted_df, max_copy_share=MAX_COPY_SHARE)
        for docs in partitioned_dfs
    )
    assert (
        coalesced_ratios == repartitioned_ratios
    ).all() and coalesced_ratios == pytest.approx(baseline, abs=0.02)
    assert fit_log_ratios(many_duplicates_df, trusted_df) != pytest.approx(
        baseline, abs=0.2
    )


def test_thresholds_are_inclusive_and_empty_trusted_set_rejects_nothing(spark):
    unique_words = [f"w{n}" for n in range(50)]
    half_repeated = unique_words[:45] + unique_words[:15]
    texts = map(
        " ".join,
        (unique_words, unique_words[1:], half_repeated, half_repeated + ["w15"]),
    )
    docs = corpus.make_numbered_documents(spark, [*texts, None, ""])
    scored_df = with_quality(docs, fit_log_ratios(docs, docs.limit(0)))
    assert corpus.collect_ordered_column(scored_df, "kept") == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    empty_df = corpus.documents(spark, [])
    log_ratios = fit_log_ratios(empty_df, empty_df)
    assert with_quality(empty_df, log_ratios).collect() == []
    valid_row = (None, corpus.generate_text(1, 80))
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [valid_row, valid_row, (1, None)])
    )
    corpus.assert_preserves_other_columns(
        with_quality(docs, log_ratios), "n_words", "kept"
    )
    assert (
        drop_low_quality(docs, log_ratios).collect()
        == docs.filter("doc_id IS NULL").collect()
    )


def test_trusted_documents_require_consistent_positive_labels(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
    ]
    labels = create_dataframe(spark, [*labels, (None, 1, 0)], CORPUS_TABLES["labels"])
    trusted_df = get_trusted_documents(
        corpus.make_numbered_documents(spark, "abcdef"), labels
    )
    assert sorted(column(trusted_df, "doc_id")) == [0, 1]
