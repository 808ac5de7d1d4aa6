"""Tests that approximate results stay within their error bounds."""

import random

import pytest

from holdfast.operators import estimates, evaluation
from holdfast.queries import (
    features,
    features_sql,
    history,
    history_sql,
    scores,
    scores_sql,
)
from holdfast.queries.warehouse_sql import STORED_SCORES
from tests.support import collect_by_key, create_dataframe, pairwise_auc, connect_duckdb

OUTCOMES_SCHEMA = {"churned": "int", "churn_probability": "double"}


@pytest.fixture(params=["source", "awkward_source", "empty_source"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_min_fraction_at_or_above(threshold, values, fraction):
    n = len(values)
    assert threshold in values
    assert sum(value > threshold for value in values) <= (fraction + 0.001) * n + 1
    assert sum(value >= threshold for value in values) >= (fraction - 0.001) * n - 1


@pytest.mark.parametrize(
    "score",
    [
        lambda x: x,
        lambda x: 0.5 + x * 1e-12,
        lambda x: 0.2 if 0.2 < x < 0.8 else x * 100 - 30,
        lambda x: -0.0 if x < 0.5 else 0.0,
    ],
    ids=["spread", "crowded", "mostly_tied", "all_zero"],
)
def test_exact_and_approx_auc_match_pairwise_auc(spark, score):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.2) for _ in range(3_000)]
    values = [score(rng.random() + 0.2 * label) for label in labels]
    outcomes_df = create_dataframe(spark, zip(labels, values), OUTCOMES_SCHEMA)
    exact_auc = pairwise_auc(labels, values)

    assert evaluation.auc_roc(outcomes_df).first().auc == exact_auc
    bounds = estimates.estimate_auc_bounds(outcomes_df).first()
    assert 0 <= bounds.auc_low <= exact_auc <= bounds.auc_high <= 1
    assert bounds.auc_high - bounds.auc_low <= 0.004
    assert bounds.auc == pytest.approx(exact_auc, abs=0.002)


@pytest.mark.parametrize("rows", [[], [(1, 0.5)], [(0, 0.5), (0, 0.1)]])
def test_auc_is_null_without_both_classes(spark, rows):
    outcomes_df = create_dataframe(spark, rows, OUTCOMES_SCHEMA)
    assert evaluation.auc_roc(outcomes_df).first().auc is None
    assert estimates.estimate_auc_bounds(outcomes_df).first()[2:] == (None, None, None)


def test_approx_campaign_selects_all_customers_at_or_above_cutoff(spark, folder):
    stored_scores = connect_duckdb(folder).sql(STORED_SCORES).fetchall()
    scores_by_id = {
        customer_id: score for customer_id, score in stored_scores if score is not None
    }
    campaign = collect_by_key(scores.approx_campaign_list(spark, folder))
    cutoffs = {row.cutoff for row in campaign.values()}
    assert len(cutoffs) == bool(scores_by_id)
    for cutoff in cutoffs:
        assert_min_fraction_at_or_above(cutoff, list(scores_by_id.values()), 0.2)
        assert set(campaign) == {
            customer_id
            for customer_id, score in scores_by_id.items()
            if score >= cutoff
        }


def test_approx_decile_counts_are_exact_for_estimated_boundaries(spark, folder):
    known_outcomes = connect_duckdb(folder).sql(scores_sql.KNOWN_OUTCOMES)
    remaining = known_outcomes.select("churn_probability, churned").fetchall()
    values = [score for score, _ in remaining]
    deciles = scores.approx_decile_lift(spark, folder).collect()
    assert [row.decile for row in deciles] == (list(range(1, 11)) if values else [])
    for row in deciles:
        assert_min_fraction_at_or_above(row.lower_limit, values, row.decile / 10)
        labels = [churned for score, churned in remaining if score >= row.lower_limit]
        remaining = [outcome for outcome in remaining if outcome[0] < row.lower_limit]
        assert (row.n_customers, row.n_churners) == (len(labels), sum(labels))
    assert not remaining


def test_approx_feature_quantiles_are_within_rank_error(spark, folder):
    features_pdf = connect_duckdb(folder).sql(features_sql.ENGINEER_FEATURES).df()
    actual = features.approx_feature_quantiles(spark, folder).collect()
    assert len(actual) == 34
    for row in actual:
        values = features_pdf[row.feature].dropna().tolist()
        assert row.n_values == len(values)
        if values:
            assert_min_fraction_at_or_above(
                row.estimate, values, 1 - row.percentile / 100
            )
        else:
            assert row.estimate is None


def test_approx_rolling_counts_are_within_five_percent(spark, folder):
    actual = collect_by_key(
        history.approx_rolling_active_customers(spark, folder), "as_of_date"
    )
    expected = (
        connect_duckdb(folder)
        .sql(history_sql.EXACT_ROLLING_ACTIVE_CUSTOMERS)
        .fetchall()
    )
    assert len(actual) == len(expected)
    for day, n_rows, *distinct_counts in expected:
        assert actual[day].n_rows == n_rows
        assert list(actual[day][2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2 * bool(n_rows)
        )
