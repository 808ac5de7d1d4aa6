"""Confidence intervals and significance tests for lift and ROC AUC."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import create_small_dataframe
from holdfast.operators import evaluation
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import (
    CONTACT_BUDGET,
    rank_by_risk,
    count_rows_in_budget,
)
from holdfast.session import checkpoint, map_concurrently, run_concurrently

N_BINS = 1_000
N_RESAMPLES = 4_000
SEED = 42

_INTERVAL_SCHEMA = {
    "metric": "string",
    "n_customers": "bigint",
    "estimate": "double",
    "ci_low": "double",
    "ci_high": "double",
}


class AucComparison(NamedTuple):
    """Two ROC AUCs measured on the same customers, and the standard error of their difference."""

    first: float | None = None
    second: float | None = None
    std_error: float | None = None


def compare_aucs(outcomes: DataFrame, first_col: str, second_col: str) -> AucComparison:
    """Run DeLong's paired test on two score columns; all None if a class has under two customers.

    A customer's placement value is the fraction of the opposite class ranked correctly relative to
    them. Each AUC is the mean placement, and the standard error comes from the paired differences.
    """
    df = checkpoint(outcomes.select("customer_id", "churned", first_col, second_col))
    placements_by_col = map_concurrently(
        df.sparkSession,
        lambda score_col: _placements(df, score_col),
        [first_col, second_col],
    )
    for score_col, placements in placements_by_col.items():
        df = lookup_join(df, placements, [score_col], spread_by="customer_id")
    first_placement, second_placement = (
        F.expr(f"{score_col}_placements[churned]")
        for score_col in (first_col, second_col)
    )
    by_class = df.groupBy("churned").agg(
        F.avg(first_placement),
        F.avg(second_placement),
        F.var_samp(first_placement - second_placement) / F.count("*"),
    )
    class_stats = sorted(by_class.dropna().collect())
    if len(class_stats) < 2:
        return AucComparison()
    return AucComparison(
        *class_stats[1][1:3], math.sqrt(sum(row[3] for row in class_stats))
    )


def compute_confidence_intervals(
    outcomes: DataFrame, budget: float = CONTACT_BUDGET, confidence: float = 0.95
) -> DataFrame:
    """Compute exact precisions, lift and ROC AUC, each with a percentile bootstrap interval.

    These metrics depend only on how the two classes are distributed along the ranking. Spark
    therefore aggregates all customers into ``N_BINS`` rank bins, and each resample is a multinomial
    draw from the bin counts, so its cost is independent of the number of customers.
    """
    spark, outcomes = outcomes.sparkSession, checkpoint(outcomes)
    ranking, score_counts = run_concurrently(
        spark,
        lambda: rank_by_risk(outcomes),
        lambda: evaluation.compute_cumulative_score_counts(outcomes, ["n_customers"]),
    )
    # Ties count as half in the AUC, so its bins must keep equal scores together.
    score_bin = F.expr(f"(running_n_customers - 1) * {N_BINS} div total_n_customers")
    lift, auc, rank_samples, score_samples = run_concurrently(
        spark,
        evaluation.retention_lift(ranking, budget).first,
        lambda: score_counts.agg(evaluation.auc_from_ranks()).first().auc,
        lambda: _draw_bootstrap_samples(
            ranking.rows, ranking.tile(N_BINS), *evaluation.outcome_count_exprs()
        ),
        lambda: _draw_bootstrap_samples(
            score_counts, score_bin, F.sum("n_customers"), F.sum("n_churners")
        ),
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        bootstrap_metrics = _compute_targeting_metrics(
            *rank_samples, count_rows_in_budget(budget, ranking.size)
        ) | {"auc": _compute_auc(*score_samples)}

    rows = []
    for metric, values in bootstrap_metrics.items():
        estimate = auc if metric == "auc" else lift[metric]
        bounds = [None, None]
        if estimate is not None:
            bounds = np.nanquantile(
                values, [(1 - confidence) / 2, (1 + confidence) / 2]
            ).tolist()
        rows.append((metric, ranking.size, estimate, *bounds))
    return create_small_dataframe(spark, rows, _INTERVAL_SCHEMA)


def _placements(df: DataFrame, score_col: str) -> DataFrame:
    """Compute the ``[non-churner, churner]`` placement values for each distinct score."""
    scores = df.selectExpr("churned", f"{score_col} AS churn_probability")
    churners_above = "(running_n_churners - n_churners / 2)"
    non_churners_above = f"running_n_customers - n_customers / 2 - {churners_above}"
    return checkpoint(
        evaluation.compute_cumulative_score_counts(
            scores, ["n_customers", "n_churners"]
        ).selectExpr(
            f"churn_probability AS {score_col}",
            f"""array(try_divide({churners_above}, total_n_churners),
                      1 - try_divide({non_churners_above}, total_n_customers - total_n_churners)
                ) AS {score_col}_placements""",
        )
    )


def _draw_bootstrap_samples(
    df: DataFrame, bin_col: Column, n_customers: Column, n_churners: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return churner and non-churner counts per resample and bin, highest-risk bin first."""
    bin_counts = sorted(df.groupBy(bin_col).agg(n_customers, n_churners).collect())
    cell_counts = np.array(
        [(churned, total - churned) for _, total, churned in bin_counts] or [(0, 0)]
    ).ravel()
    sample_size = cell_counts.sum()
    samples = np.random.default_rng(SEED).multinomial(
        sample_size, cell_counts / max(sample_size, 1), N_RESAMPLES
    )
    return samples[:, ::2].astype(float), samples[:, 1::2].astype(float)


def _compute_targeting_metrics(
    churners: np.ndarray, non_churners: np.ndarray, n_contacted: int
) -> dict:
    bin_sizes = churners + non_churners
    contacted = np.clip(
        n_contacted - (bin_sizes.cumsum(axis=1) - bin_sizes), 0, bin_sizes
    )
    precision = (contacted * churners / np.maximum(bin_sizes, 1)).sum(
        axis=1
    ) / n_contacted
    baseline = churners.sum(axis=1) / bin_sizes.sum(axis=1)
    lift_pct = 100 * (precision / baseline - 1)
    return {
        "baseline_precision": baseline,
        "model_precision": precision,
        "lift_pct": lift_pct,
    }


def _compute_auc(churners: np.ndarray, non_churners: np.ndarray) -> np.ndarray:
    concordant_pairs = (non_churners * (churners.cumsum(axis=1) - churners / 2)).sum(
        axis=1
    )
    return concordant_pairs / (churners.sum(axis=1) * non_churners.sum(axis=1))
