"""Approximate score reports that replace the global sort with a quantile sketch and one count pass.

Sketch results depend on partition merge order, so the cutoffs are collected once and inlined as
literals. Everything computed from them is exact and deterministic across retries.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double_literal_sql
from holdfast.operators.ordering import CONTACT_BUDGET
from holdfast.operators.quantiles import SKETCH_ACCURACY
from holdfast.session import checkpoint

# With this many bins, the ROC AUC bounds are at most about 0.0022 apart.
AUC_BINS = 500


def estimate_score_cutoffs(
    scored: DataFrame, top_fractions: Sequence[float]
) -> list[float]:
    """Return the approximate score cutoff for each top fraction, or ``[]`` for empty input."""
    quantiles = [1 - fraction for fraction in top_fractions]
    sketch = F.percentile_approx("churn_probability", quantiles, SKETCH_ACCURACY)
    return scored.agg(sketch).collect()[0][0] or []


def select_campaign_by_cutoff(
    scored: DataFrame, budget: float = CONTACT_BUDGET
) -> DataFrame:
    """Select roughly the top ``budget`` fraction by a score cutoff. Ties are never split."""
    cutoff = double_literal_sql(
        next(iter(estimate_score_cutoffs(scored, [budget])), None)
    )
    return scored.filter(f"churn_probability >= {cutoff}").selectExpr(
        "customer_id", "churn_probability", f"{cutoff} AS cutoff"
    )


def estimate_decile_lift(outcomes: DataFrame) -> DataFrame:
    """Estimate the decile lift table. Tied scores share a decile, so some deciles may be empty."""
    outcomes = _materialize_outcomes(outcomes)
    cutoffs = [
        double_literal_sql(cutoff)
        for cutoff in estimate_score_cutoffs(outcomes, [d / 10 for d in range(1, 10)])
    ]
    decile_sql = " + ".join(
        ["1", *(f"int(churn_probability < {cutoff})" for cutoff in cutoffs)]
    )
    decile_structs = ", ".join(
        f"""struct({decile} AS decile, {cutoff} AS lower_limit,
                   count_if(decile = {decile}) AS n_customers,
                   count_if(decile = {decile} AND churned = 1) AS n_churners)"""
        for decile, cutoff in enumerate([*cutoffs, "min(churn_probability)"], start=1)
    )
    churn_rate = "try_divide(n_churners, n_customers)"
    return (
        outcomes.selectExpr("*", f"{decile_sql} AS decile")
        .selectExpr(f"inline(array({decile_structs}))", "avg(churned) AS overall_rate")
        .filter("overall_rate IS NOT NULL")
        .selectExpr(
            "* EXCEPT (overall_rate)",
            f"{churn_rate} AS churn_rate",
            f"try_divide({churn_rate}, overall_rate) AS lift",
        )
    )


def estimate_auc_bounds(outcomes: DataFrame, n_bins: int = AUC_BINS) -> DataFrame:
    """Compute lower and upper bounds on ROC AUC, with their midpoint as the estimate.

    A pair's order is unknown only within a bin that holds multiple distinct scores. Bins are split
    at quantiles of the non-churners' scores, and each cutoff gets its own bin, so frequent ties add
    no error and a mixed bin holds at most about ``1 / n_bins`` of the non-churners. That fraction
    limits the distance between the bounds.
    """
    outcomes = _materialize_outcomes(outcomes)
    cutoffs = estimate_score_cutoffs(
        outcomes.filter("churned = 0"), [i / n_bins for i in range(n_bins + 1)]
    )
    edges = {
        -math.inf,
        0.0,
        math.inf,
        *cutoffs,
        *(math.nextafter(cutoff, math.inf) for cutoff in cutoffs),
    }
    bucketizer = Bucketizer(splits=sorted(edges), inputCol="score", outputCol="bin")
    # Adding 0 normalizes -0.0, which Bucketizer's binary search would order before 0.0.
    bin_counts = (
        bucketizer.transform(
            outcomes.selectExpr("churned", "churn_probability + 0 AS score")
        )
        .groupBy("bin")
        .agg(
            F.expr("count_if(churned = 1) AS churners"),
            F.expr("count_if(churned = 0) AS stayers"),
            F.expr("min(score) < max(score) AS is_mixed"),
        )
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(bin, churners, stayers))),
        struct(0L AS below, 0D AS wins),
        (so_far, b) -> struct(so_far.below + b.stayers AS below,
                              so_far.wins + b.churners * (so_far.below + b.stayers / 2) AS wins)
    ).wins"""
    total_pairs = "double(n_churners) * n_active"
    return bin_counts.selectExpr(
        "ifnull(sum(churners), 0) AS n_churners",
        "ifnull(sum(stayers), 0) AS n_active",
        f"{concordant_pairs} AS wins",
        "sum(if(is_mixed, churners * (stayers / 2), 0)) AS leeway",
    ).selectExpr(
        "n_churners",
        "n_active",
        f"try_divide(wins, {total_pairs}) AS auc",
        f"try_divide(wins - leeway, {total_pairs}) AS auc_low",
        f"try_divide(wins + leeway, {total_pairs}) AS auc_high",
    )


def _materialize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Checkpoint labels and scores so that the upstream join runs only once."""
    return checkpoint(outcomes.select("churned", "churn_probability"))
