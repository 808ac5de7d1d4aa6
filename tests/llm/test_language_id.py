from dataclasses import replace
from random import Random

import numpy as np
import pytest

from holdfast.llm.language_id import TrainingConfig, fit_language_model, with_language
from holdfast.llm.queries import language_predictions
from holdfast.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.llm import corpus
from tests.support import create_dataframe

LANGUAGES = sorted(corpus.SYLLABLES)
TRAINING_CONFIG = TrainingConfig(max_texts_per_language=300, n_shards=2)


def make_labelled_texts(spark, seed, n_rows, noise_rate=0.0):
    """Generate texts in three synthetic languages, with a `noise_rate` fraction labelled at random."""
    rng, rows = Random(seed), []
    for n in range(n_rows):
        lang = rng.choice(LANGUAGES)
        label = rng.choice(LANGUAGES) if rng.random() < noise_rate else lang
        rows.append(
            (n, corpus.generate_text((seed, n), rng.randint(3, 40), lang), label)
        )
    return create_dataframe(spark, rows, CORPUS_TABLES["documents"])


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_texts(spark, 1, 1200), TRAINING_CONFIG)


def test_predicts_language_of_held_out_documents(spark, source):
    docs = read_corpus_table(spark, source, "documents")
    rows = (
        language_predictions(spark, source)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 100 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_scores_are_calibrated_with_noisy_labels(spark):
    noisy_model = fit_language_model(
        make_labelled_texts(spark, 2, 2400, 0.3), TrainingConfig(n_shards=2)
    )
    rows = with_language(
        make_labelled_texts(spark, 3, 1500, 0.3), noisy_model
    ).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy > 0.75
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.05)


def test_model_is_unaffected_by_partitioning_invalid_rows_and_extra_columns(
    spark, model
):
    invalid_rows = [(1, None, "ka"), (2, "42!", "xx"), (3, "no label", None)]
    train_df = make_labelled_texts(spark, 1, 1200).union(
        create_dataframe(spark, invalid_rows, CORPUS_TABLES["documents"])
    )
    refitted = fit_language_model(
        corpus.with_conflicting_columns(train_df).repartition(5), TRAINING_CONFIG
    )
    assert (
        refitted.languages == model.languages
        and refitted.temperature == model.temperature
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_l1_penalty_makes_model_sparse(spark, model):
    sparse_model = fit_language_model(
        make_labelled_texts(spark, 1, 1200), replace(TRAINING_CONFIG, l1=1.0)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )
    rows = with_language(make_labelled_texts(spark, 4, 300), sparse_model).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, model):
    mixed_language_text = (
        f"{corpus.generate_text(1, 2000, 'ka')} {corpus.generate_text(1, 40_000, 'st')}"
    )
    docs = corpus.make_numbered_documents(
        spark, [*corpus.EDGE_CASE_TEXTS, "shi", " ko ", mixed_language_text]
    )
    predictions = sorted(with_language(docs, model).drop("text").collect())
    assert predictions[:4] == [(n, "und", 0.0) for n in range(4)]
    assert (
        all(row.lang_pred in LANGUAGES for row in predictions[4:])
        and predictions[-1][1] == "st"
    )
    assert (
        sorted(with_language(docs.repartition(7), model).drop("text").collect())
        == predictions
    )


def test_handles_no_labels_single_label_ties_and_empty_tables(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, "kamo")] * 2)
    )
    corpus.assert_preserves_other_columns(with_language(docs, model), "score")
    assert with_language(docs.limit(0), model).collect() == []

    def collect_predictions(language_model):
        return set(
            with_language(docs, language_model).select("lang_pred", "score").collect()
        )

    assert collect_predictions(
        fit_language_model(make_labelled_texts(spark, 1, 0))
    ) == {("und", 0.0)}
    assert collect_predictions(
        fit_language_model(make_labelled_texts(spark, 1, 9).filter("lang = 'ru'"))
    ) == {("ru", 1.0)}
    ((lang_pred, score),) = collect_predictions(
        replace(model, weights=np.zeros_like(model.weights))
    )
    assert lang_pred == "ka" and score == pytest.approx(1 / 3)
