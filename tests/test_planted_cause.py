"""Tests that every classifier query recovers the synthetic churn signal despite edge-case rows."""

import csv
from collections import Counter

import numpy as np
import pytest

from holdfast.plans import dashboard
from holdfast.queries import dashboards_sql, loading_sql, modelling, streams, warehouse
from holdfast.session import map_concurrently
from tests.planted_tables import SIGNAL_FEATURE
from tests.support import pairwise_auc, connect_duckdb

# The signal feature alone gives an AUC of about 0.95; the edge-case rows have random labels.
MIN_AUC = 0.85

QUERIES = [
    modelling.dashboard_export,
    modelling.retention_full_run,
    modelling.model_cross_validation,
    warehouse.warehouse_train_and_score,
    warehouse.churn_forecast,
    streams.stream_score_customer_files,
    modelling.train_churn_models,
    modelling.churn_reason_codes,
    modelling.retention_lift_run,
    modelling.out_of_time_backtest,
    modelling.score_customers,
    modelling.feature_importance,
]


@pytest.fixture(scope="module")
def results(spark, planted_source):
    return map_concurrently(
        spark, lambda query: query(spark, planted_source).toPandas(), QUERIES
    )


@pytest.fixture(scope="module")
def sql(planted_source):
    return connect_duckdb(planted_source)


def compute_auc(predictions, score="churn_probability", label="churned") -> float:
    assert predictions[score].between(0, 1).all()
    labelled = predictions.dropna(subset=label)
    return pairwise_auc(labelled[label], labelled[score])


@pytest.mark.parametrize("name", ["boosted", "logistic"])
def test_both_models_exceed_min_auc_on_holdout(results, name):
    holdout = results[modelling.train_churn_models].query("split == 'test'")
    auc = compute_auc(holdout, f"{name}_probability")
    assert set(holdout[f"{name}_auc"]) == {auc}
    assert auc > MIN_AUC


def test_every_fold_and_candidate_exceeds_min_auc(results):
    report = results[modelling.model_cross_validation]
    assert len(report) == 9 and report.auc.min() > MIN_AUC


def test_importances_and_reason_codes_rank_signal_feature_first(results):
    assert results[modelling.feature_importance].feature[0] == SIGNAL_FEATURE
    top_reasons = results[modelling.churn_reason_codes].query("reason_rank == 1")
    assert (top_reasons.feature == SIGNAL_FEATURE).mean() > 0.95


def test_every_customer_is_scored_by_trained_model(results, sql):
    scores = results[modelling.score_customers]
    assert sorted(scores.customer_id) == sorted(
        sql.table("customer_records").df().customer_id
    )
    merged = scores.merge(results[modelling.train_churn_models])
    assert merged.churn_probability.tolist() == pytest.approx(
        merged.boosted_probability.tolist()
    )


def test_stream_scoring_exceeds_min_auc_on_unseen_records(results, sql):
    accepted = sql.sql(loading_sql.CUSTOMER_CSV_INGEST).df()
    scored = accepted.merge(results[streams.stream_score_customer_files], how="outer")
    assert len(scored) == len(accepted) and compute_auc(scored) > MIN_AUC


def test_lift_matches_holdout_sorted_by_risk(results):
    holdout = results[modelling.train_churn_models].query("split == 'test'")
    ranked = holdout.sort_values(
        ["boosted_probability", "customer_id"], ascending=[False, True]
    )
    labels = ranked.churned.to_numpy()
    precision = labels[: len(labels) // 5].mean()
    deciles = results[modelling.retention_lift_run]
    assert deciles.decile.tolist() == list(range(1, 11))
    assert deciles.n_churners.tolist() == [
        decile.sum() for decile in np.array_split(labels, 10)
    ]
    assert deciles.lift_pct.tolist() == pytest.approx(
        [100 * (precision / labels.mean() - 1)] * 10
    )


def test_dashboard_export_returns_every_written_line(results, sql):
    lines = results[modelling.dashboard_export].sort_values(["report", "row_no"])
    scores = results[modelling.score_customers]
    ranked = scores.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    n_pairs = len(sql.sql(dashboards_sql.SEGMENT_CHURN_ANALYSIS).df())
    campaign_size = len(scores) // 5
    assert list(Counter(lines.report).values()) == [
        5,
        n_pairs,
        5,
        15,
        10,
        campaign_size,
        6,
    ]
    assert lines.row_no.tolist() == (lines.groupby("report").cumcount() + 1).tolist()
    campaign = csv.reader(lines[lines.report == dashboard.CAMPAIGN].csv_line)
    assert [fields[0] for fields in campaign] == ranked.customer_id.tolist()[
        :campaign_size
    ]


def test_full_run_row_counts_reconcile_with_input(results, sql):
    counts = results[modelling.retention_full_run].set_index("output_name").n_rows
    accepted = sql.sql(loading_sql.CUSTOMER_CSV_INGEST).df()
    assert len(counts) == 9
    assert counts["prepared"] == len(accepted)
    assert counts["rejected"] == len(sql.sql(loading_sql.CUSTOMER_CSV_REJECTS).df())
    assert counts[dashboard.CAMPAIGN] == accepted.customer_id.nunique() // 5


def test_warehouse_models_exceed_min_auc_on_unseen_labels(results, sql):
    assert (
        compute_auc(
            results[warehouse.warehouse_train_and_score].query("split == 'test'")
        )
        > MIN_AUC
    )
    assert (
        compute_auc(results[modelling.out_of_time_backtest], label="churns_in_60d")
        > MIN_AUC
    )
    ground_truth = sql.sql(
        "SELECT customer_id, (churned_at IS NOT NULL)::INT AS churned FROM customers"
    )
    assert (
        compute_auc(results[warehouse.churn_forecast].merge(ground_truth.df()))
        > MIN_AUC
    )
