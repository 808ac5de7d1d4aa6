"""Test recalibration, confidence intervals and model promotion against NumPy references."""

import numpy as np
import pytest

from holdfast.models.churn import BoostedTrees
from holdfast.operators import uncertainty
from holdfast.plans import promotion
from holdfast.queries import scores
from holdfast.sources.store import Store
from holdfast.sources.tables import read_table, table_path
from tests.planted_tables import generate_synthetic_tables
from tests.support import (
    collect_by_key,
    column,
    create_dataframe,
    pairwise_auc,
    connect_duckdb,
    write_tables,
)

OUTCOMES_SCHEMA = {
    "customer_id": "string",
    "churned": "int",
    "churn_probability": "double",
}


def generate_outcomes(n_rows, seed=0):
    """Return labels and correlated scores, sorted by descending score with many ties."""
    rng = np.random.default_rng(seed)
    probabilities = np.sort(rng.random(n_rows).round(2))[::-1]
    return (rng.random(n_rows) < 0.6 * probabilities).astype(int), probabilities


def fit_isotonic_reference(rows):
    """Return the isotonic regression fit for each sorted ``(score, churners, customers)`` row."""
    pools = []
    for _, churners, customers in rows:
        pools.append(np.array([churners, customers, 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return [churners / customers for churners, customers, n in pools for _ in range(n)]


@pytest.mark.parametrize("tables", ["source", "awkward_source"])
def test_recalibration_pools_adjacent_violators(spark, tables, request):
    source = request.getfixturevalue(tables)
    counts_by_score = connect_duckdb(source).sql(
        """SELECT churn_probability, sum(churned), count(*)
           FROM customer_records JOIN churn_predictions USING (customer_id)
           WHERE churned IN (0, 1) AND churn_probability BETWEEN 0 AND 1 GROUP BY 1 ORDER BY 1"""
    )
    curve = [row[0] for row in counts_by_score.fetchall()], fit_isotonic_reference(
        counts_by_score.fetchall()
    )
    rows = collect_by_key(scores.score_recalibration(spark, source))
    assert len(rows) == read_table(spark, source, "churn_predictions").count()
    for _, score, calibrated in rows.values():
        is_probability = score is not None and 0 <= score <= 1
        assert calibrated == (
            pytest.approx(np.interp(score, *curve)) if is_probability else None
        )


def test_calibration_and_intervals_are_null_without_outcomes(spark, tmp_path):
    source = write_tables(tmp_path, churn_predictions=[("a", 0.5)])
    assert scores.score_recalibration(spark, source).collect() == [("a", 0.5, None)]
    intervals = scores.lift_confidence_intervals(spark, source).collect()
    assert [row[1:] for row in intervals] == [(0, None, None, None)] * 4


def test_confidence_intervals_match_customer_level_bootstrap(spark):
    labels, probabilities = generate_outcomes(5_000)

    def compute_metrics(indices):
        sample_labels = labels[indices]
        sample_scores = probabilities[indices]
        negative_scores = sample_scores[sample_labels == 0][::-1]
        rank_sums = sum(
            negative_scores.searchsorted(sample_scores[sample_labels == 1], side)
            for side in ("left", "right")
        )
        base_rate = sample_labels.mean()
        top_rate = sample_labels[:1_000].mean()
        return (
            base_rate,
            top_rate,
            100 * (top_rate / base_rate - 1),
            rank_sums.mean() / 2 / len(negative_scores),
        )

    rng = np.random.default_rng(1)
    bootstrap_metrics = [
        compute_metrics(np.sort(rng.integers(5_000, size=5_000))) for _ in range(3_000)
    ]
    ids = (f"{n:05d}" for n in range(5_000))
    outcomes_df = create_dataframe(
        spark, zip(ids, labels, probabilities), OUTCOMES_SCHEMA
    )
    intervals = uncertainty.compute_confidence_intervals(outcomes_df).collect()
    expected_bounds = np.quantile(bootstrap_metrics, [0.025, 0.975], axis=0).T
    for row, expected_estimate, (low, high) in zip(
        intervals, compute_metrics(np.arange(5_000)), expected_bounds, strict=True
    ):
        assert row.estimate == pytest.approx(expected_estimate)
        assert row[3:] == pytest.approx((low, high), abs=(high - low) / 15)
    assert (
        uncertainty.compute_confidence_intervals(outcomes_df.repartition(3)).collect()
        == intervals
    )


def test_paired_auc_standard_error_matches_pairwise_reference(spark):
    labels, scores_a = generate_outcomes(300)
    scores_b = np.random.default_rng(2).normal(scores_a, 0.3)
    schema = {**OUTCOMES_SCHEMA, "other": "double"}
    df = create_dataframe(
        spark, zip(map(str, range(300)), labels, scores_a, scores_b), schema
    )
    concordance = [
        np.sign(s[labels == 1, None] - s[labels == 0]) / 2 + 0.5
        for s in (scores_a, scores_b)
    ]
    placement_diffs = [(concordance[0] - concordance[1]).mean(axis) for axis in (0, 1)]
    standard_error = (
        sum(values.var(ddof=1) / len(values) for values in placement_diffs) ** 0.5
    )
    comparison = uncertainty.compare_aucs(df, "churn_probability", "other")
    assert comparison == pytest.approx(
        (concordance[0].mean(), concordance[1].mean(), standard_error)
    )
    single_churner_df = df.where(f"churned = 0 OR customer_id = '{labels.argmax()}'")
    assert (
        uncertainty.compare_aucs(single_churner_df, "churn_probability", "other")
        == (None,) * 3
    )


def test_promotes_better_model_but_not_equal_model(spark, tmp_path):
    records = generate_synthetic_tables()["customer_records"]
    baseline_predictions = [(f"P{n:04d}", n % 10 / 10) for n in range(1_100)] + [
        ("elsewhere", 0.25)
    ]
    source = write_tables(
        tmp_path / "in",
        customer_records=records,
        churn_predictions=baseline_predictions,
    )
    target = Store(spark, f"{tmp_path}/target")

    def run_promotion():
        paths = (
            table_path(source, "customer_records"),
            f"{tmp_path}/models",
            source,
            target.path,
        )
        return promotion.promote_if_better(
            spark, *paths, BoostedTrees(n_trees=2)
        ).toPandas()

    first_run = run_promotion()
    compared_rows = first_run[first_run.compared]
    assert len(first_run) == len(records) and first_run.promoted.all()
    assert first_run.new_auc[0] == pytest.approx(
        pairwise_auc(
            compared_rows.merge(
                connect_duckdb(source).table("customer_records").df()
            ).churned,
            compared_rows.new_probability,
        )
    )
    assert first_run.churn_probability.equals(first_run.new_probability)
    assert (
        collect_by_key(target.read("churn_predictions"))["elsewhere"].churn_probability
        == 0.25
    )

    prediction_dirs = target.folders("churn_predictions")
    second_run = run_promotion()
    assert (
        not second_run.promoted.any()
        and target.folders("churn_predictions") == prediction_dirs
    )
    assert column(target.read(promotion.DECISIONS).orderBy("version"), "promoted") == [
        True,
        False,
    ]
