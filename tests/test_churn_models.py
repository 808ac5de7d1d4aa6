"""Tests for the churn models, using holdout evaluation and NumPy reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.models import churn, reasons, saved, splits
from holdfast.operators.snapshots import SNAPSHOT_TABLES
from holdfast.plans import modelling
from holdfast.queries import features, features_sql, history, history_sql, warehouse
from holdfast.queries import modelling as queries
from holdfast.schemas import MissingInputError
from holdfast.sources.store import Store
from holdfast.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_by_key,
    column,
    pairwise_auc,
    connect_duckdb,
    write_tables,
)


def assert_beats_contract_baseline(
    connection, table, rows, score_col, label_col="churned"
):
    """Assert that the model's AUC exceeds that of a baseline flagging every monthly contract."""
    contracts = dict(
        connection.sql(f"SELECT customer_id, contract_type FROM {table}").fetchall()
    )
    labels = [row[label_col] for row in rows]
    baseline_auc = pairwise_auc(
        labels, [contracts[row["customer_id"]] == "monthly" for row in rows]
    )
    assert pairwise_auc(labels, [row[score_col] for row in rows]) > baseline_auc


@pytest.mark.parametrize("name", ["boosted", "logistic"])
def test_models_beat_baseline_on_holdout_set(spark, training_run, sql, name):
    holdout_rows = [row for row in training_run[1] if row.split == "test"]
    probabilities = [row[f"{name}_probability"] for row in holdout_rows]
    auc = pairwise_auc([row.churned for row in holdout_rows], probabilities)
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert {row[f"{name}_auc"] for row in training_run[1]} == {auc}
    assert Store(spark, training_run[0]).notes[saved.HOLDOUT_AUCS][name] == auc
    assert_beats_contract_baseline(
        sql, "customer_records", holdout_rows, f"{name}_probability"
    )


def test_holdout_split_is_deterministic_and_about_20_percent(
    spark, source, training_run
):
    split = collect_by_key(features.holdout_split(spark, source))
    assert {row.customer_id: row.split for row in training_run[1]} == {
        customer_id: row.split for customer_id, row in split.items()
    }
    assert 0.15 < np.mean([row.split == "test" for row in split.values()]) < 0.25


def test_training_is_independent_of_holdout_labels_and_partitioning(
    spark, extract, training_run, tmp_path
):
    records_df = spark.read.parquet(extract)
    test_ids_df = (
        splits.holdout_split(records_df)
        .where("split = 'test'")
        .select("customer_id", "split")
    )
    flipped_df = records_df.join(test_ids_df, "customer_id", "left").withColumn(
        "churned", F.expr("nvl2(split, 1 - churned, churned)")
    )
    flipped_df.repartition(3).write.parquet(f"{tmp_path}/flipped")
    retrained = collect_by_key(
        modelling.train_models(spark, f"{tmp_path}/flipped", f"{tmp_path}/models")
    )
    for row in training_run[1]:
        assert retrained[row.customer_id].boosted_probability == pytest.approx(
            row.boosted_probability
        )


def test_reloaded_models_reproduce_training_scores(
    spark, extract, training_run, tmp_path
):
    model_path, training_rows = training_run
    scores = collect_by_key(
        modelling.score_customers(spark, extract, model_path, str(tmp_path))
    )
    assert len(scores) == spark.read.parquet(extract).count()
    assert all(
        scores[r.customer_id].churn_probability == r.boosted_probability
        for r in training_rows
    )

    model_store = Store(spark, model_path)
    logistic = saved.load_model(model_store, churn.LOGISTIC)
    scores = collect_by_key(
        logistic.score(
            modelling.read_scoring_data(extract, model_store), churn.LOGISTIC
        )
    )
    assert all(
        scores[r.customer_id].churn_probability == r.logistic_probability
        for r in training_rows
    )


def test_scoring_handles_nulls_unseen_values_and_missing_labels(
    spark, awkward_source, model_path, tmp_path
):
    records_df = spark.read.parquet(table_path(awkward_source, "customer_records"))
    records_df.drop("churned").write.parquet(f"{tmp_path}/unlabelled")
    scores_df = modelling.score_customers(
        spark, f"{tmp_path}/unlabelled", model_path, str(tmp_path)
    )
    assert (
        scores_df.where("churn_probability BETWEEN 0 AND 1").count()
        == records_df.count()
    )


def test_scoring_raises_descriptive_errors_on_invalid_input(
    spark, extract, model_path, tmp_path
):
    with pytest.raises(MissingInputError, match="holds no"):
        modelling.score_customers(spark, extract, f"{tmp_path}/nothing", str(tmp_path))
    records_df = spark.read.parquet(extract)
    records_df.drop("support_escalations").write.parquet(f"{tmp_path}/narrow")
    with pytest.raises(MissingInputError, match="support_escalations"):
        modelling.score_customers(
            spark, f"{tmp_path}/narrow", model_path, str(tmp_path)
        )
    records_df.union(records_df).write.parquet(f"{tmp_path}/doubled")
    with pytest.raises(ValueError, match="filled and unique"):
        modelling.score_customers(
            spark, f"{tmp_path}/doubled", model_path, str(tmp_path)
        )


def test_importances_are_ranked_normalized_and_favour_correlated_features(
    spark, sql, model_path
):
    ranked = (
        Store(spark, model_path)
        .read(saved.FEATURE_IMPORTANCE)
        .toPandas()
        .set_index("feature")
    )
    assert ranked.importance_rank.tolist() == list(range(1, 28))
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    feature_matrix = load_labelled_features(sql)
    by_correlation = (
        feature_matrix.corr().churned.drop("churned").abs().sort_values().index
    )
    assert (
        ranked.importance[by_correlation[-5:]].sum()
        > ranked.importance[by_correlation[:5]].sum()
    )


def load_labelled_features(connection) -> pd.DataFrame:
    labels_sql = (
        "SELECT customer_id, churned FROM customer_records WHERE churned IN (0, 1)"
    )
    relation = connection.sql(
        f"FROM ({features_sql.FEATURE_MATRIX}) JOIN ({labels_sql}) USING (customer_id)"
    )
    return relation.df().drop(columns="customer_id")


def test_odds_ratios_match_newton_raphson_reference(spark, any_source):
    feature_matrix = load_labelled_features(connect_duckdb(any_source)).assign(
        intercept=1.0
    )
    labels = feature_matrix.pop("churned").to_numpy(float)
    inputs = feature_matrix.to_numpy(float)
    weights = np.zeros(28)
    penalty = np.diag([1.0] * 27 + [0.0])
    for _ in range(25):
        predicted = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (predicted - labels) + penalty @ weights
        )
    actual = dict(queries.logistic_odds_ratios(spark, any_source).collect())
    assert actual == pytest.approx(
        dict(zip(feature_matrix.columns, np.exp(weights))), rel=2e-3
    )


def test_single_class_yields_scores_but_null_auc_and_odds_ratios(spark, tmp_path):
    non_churners = [
        {"customer_id": str(i), "tenure_months": i, "churned": 0} for i in range(30)
    ]
    source = write_tables(tmp_path, customer_records=non_churners)
    assert (
        column(queries.logistic_odds_ratios(spark, source), "odds_ratio") == [None] * 28
    )
    rows = queries.train_churn_models(spark, source).collect()
    assert {(row.boosted_auc, row.logistic_auc) for row in rows} == {(None, None)}
    assert all(
        0 <= row.boosted_probability < 0.1 > row.logistic_probability >= 0
        for row in rows
    )


def test_campaign_customer_without_reason_codes_keeps_one_row(spark, tmp_path):
    records = [
        {"customer_id": f"{i:02d}", "tenure_months": 3, "churned": i % 2}
        for i in range(10)
    ]
    source = write_tables(tmp_path, customer_records=records)
    reason_codes = collect_by_key(queries.churn_reason_codes(spark, source))
    assert {customer_id: row[3:] for customer_id, row in reason_codes.items()} == {
        "00": (None,) * 4,
        "01": (None,) * 4,
    }


def test_feature_contributions_sum_to_log_odds(spark, extract, model_path, tmp_path):
    model_store = Store(spark, model_path)
    model = saved.load_model(model_store)
    leaf_contributions = saved.load_leaf_contributions(model_store, model)
    scored = collect_by_key(
        reasons.with_leaves(modelling.read_scoring_data(extract, model_store), model)
    )
    contributions = defaultdict(Counter)
    for customer_id, row in scored.items():
        for tree, leaf in enumerate(row.leaves):
            contributions[customer_id].update(leaf_contributions.by_tree[tree][leaf])
        log_odds = math.log(row.churn_probability / (1 - row.churn_probability))
        assert leaf_contributions.baseline + contributions[
            customer_id
        ].total() == pytest.approx(log_odds, abs=1e-9)

    reason_rows = modelling.explain_campaign(
        spark, extract, model_path, str(tmp_path)
    ).collect()
    ids_by_risk = sorted(
        scored,
        key=lambda customer_id: (-scored[customer_id].churn_probability, customer_id),
    )
    assert {row.customer_id for row in reason_rows} == set(
        ids_by_risk[: len(scored) // 5]
    )
    for row in reason_rows:
        feature, contribution = contributions[row.customer_id].most_common()[
            row.reason_rank - 1
        ]
        assert (row.feature, row.log_odds_added) == (
            feature,
            pytest.approx(contribution),
        )


def test_cross_validation_covers_every_customer_once(spark, source, training_run):
    report = queries.model_cross_validation(spark, source).toPandas()
    by_candidate = report.groupby("candidate")
    labelled_rows = training_run[1]
    assert len(report) == 9
    assert set(by_candidate.n_test.sum()) == {len(labelled_rows)}
    assert set(by_candidate.n_churners.sum()) == {
        sum(row.churned for row in labelled_rows)
    }
    assert report.mean_auc.tolist() == pytest.approx(
        by_candidate.auc.transform("mean").tolist()
    )
    assert set(report[report.is_best].candidate) == {by_candidate.auc.mean().idxmax()}
    assert 0.7 < report.mean_auc.max() < 0.85


def test_backtest_predicts_future_churn(spark, source, sql):
    rows = queries.out_of_time_backtest(spark, source).collect()
    outcomes_sql = f"""
        SELECT customer_id, ((churned_at <= '2024-01-29') IS TRUE)::INT
        FROM ({history_sql.FEATURE_BACKFILL}) JOIN customers USING (customer_id)
        WHERE snapshot_date = '2023-11-30' AND churned = 0"""
    assert sorted(row[:2] for row in rows) == sorted(sql.sql(outcomes_sql).fetchall())
    assert_beats_contract_baseline(
        sql, "customers", rows, "churn_probability", "churns_in_60d"
    )


def test_forecast_predicts_churn_without_data_leakage(spark, source, sql, tmp_path):
    as_of = date(2023, 12, 15)
    snapshot_dir = tmp_path / "past"
    snapshot_dir.mkdir()
    for table in SNAPSHOT_TABLES:
        rows = sql.table(table).filter(f"(created_at::DATE > '{as_of}') IS NOT TRUE")
        if table == "customers":
            churned_at_expr = f"if(churned_at <= '{as_of}', churned_at, NULL)"
            rows = rows.select(f"* REPLACE ({churned_at_expr} AS churned_at)")
        rows.write_parquet(table_path(str(snapshot_dir), table))
    scores_df = warehouse.churn_forecast(spark, source, as_of)
    assert_same_rows(
        scores_df, warehouse.churn_forecast(spark, str(snapshot_dir), as_of)
    )

    outcomes_sql = f"""
        SELECT customer_id, ((churned_at <= DATE '{as_of}' + 60) IS TRUE)::INT FROM customers
        WHERE (created_at::DATE > '{as_of}' OR churned_at <= '{as_of}') IS NOT TRUE"""
    labels_by_id = dict(sql.sql(outcomes_sql).fetchall())
    rows = [
        {**row.asDict(), "churned": labels_by_id.pop(row.customer_id)}
        for row in scores_df.collect()
    ]
    assert not labels_by_id
    assert_beats_contract_baseline(sql, "customers", rows, "churn_probability")


def test_every_active_customer_gets_forecast_and_lifetime_value(spark, tmp_path):
    signup_and_churn_dates = {
        "undated": (None, None),
        "loyal": ("2023-01-10", None),
        "today": ("2024-02-15 18:00", None),
        "gone": ("2023-01-10", "2024-01-10"),
        "undated and gone": (None, "2023-05-01"),
        "tomorrow": ("2024-02-16", None),
    }
    customers = [
        {
            "customer_id": customer_id,
            "created_at": start and parse_timestamp(start),
            "churned_at": end and parse_timestamp(end),
        }
        for customer_id, (start, end) in signup_and_churn_dates.items()
    ]
    source = write_tables(tmp_path, customers=customers)
    forecast = collect_by_key(warehouse.churn_forecast(spark, source))
    lifetime_values = collect_by_key(history.customer_lifetime_value(spark, source))
    assert forecast.keys() == lifetime_values.keys() == {"undated", "loyal", "today"}
    assert 0 <= forecast["undated"].churn_probability <= 1
    # One of two customers churned in month 12, so survival is 1.0 for 11 months and 0.5 for 13.
    assert (
        lifetime_values["undated"].tenure_months,
        lifetime_values["undated"].expected_months,
    ) == (None, 17.5)


def test_warehouse_model_assigns_score_and_decile_to_every_customer(spark, source, sql):
    rows = warehouse.warehouse_train_and_score(spark, source).collect()
    rows.sort(key=lambda row: (-row.churn_probability, row.customer_id))
    assert len(rows) == sql.sql("SELECT count(*) FROM customers").fetchall()[0][0]
    assert [row.decile for row in rows] == sorted(i % 10 + 1 for i in range(len(rows)))
    holdout_rows = [row for row in rows if row.split == "test"]
    assert_beats_contract_baseline(sql, "customers", holdout_rows, "churn_probability")
