"""Exact ranking and targeting metrics for churn scores.

The operators take ``outcomes``: rows with ``customer_id``, ``churned`` 0 or 1 and a non-null
``churn_probability``. All customer ranking goes through ``operators.ordering``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double_literal_sql
from holdfast.functions.numbers import millionths, micros_to_dollars
from holdfast.operators.ordering import (
    CONTACT_BUDGET,
    Ranking,
    risk_sort_order,
    with_running_totals,
    compute_running_totals_by_step,
)

# Default assumed value of retaining one customer, in dollars.
VALUE_PER_CUSTOMER = 500.0


def filter_labelled_scores(scored: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the rows that have both a label and a score."""
    valid = scored.filter("churned IN (0, 1) AND churn_probability IS NOT NULL")
    return valid.select("customer_id", "churned", "churn_probability", *extra_cols)


def auc_roc(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the fraction of concordant churner/non-churner pairs, ties counting half."""
    return (
        compute_cumulative_score_counts(outcomes, ["n_customers"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("ifnull(sum(n_churners), 0) AS n_churners"),
            F.expr("ifnull(sum(n_customers - n_churners), 0) AS n_active"),
            auc_from_ranks(),
        )
    )


def compute_roc_curve(outcomes: DataFrame) -> DataFrame:
    """Compute true positives, false positives and precision at each distinct score threshold."""
    false_positives = "(running_n_customers - running_n_churners)"
    return compute_cumulative_score_counts(
        outcomes, ["n_customers", "n_churners"]
    ).selectExpr(
        "churn_probability AS threshold",
        "running_n_churners AS true_positives",
        f"{false_positives} AS false_positives",
        "try_divide(running_n_churners, total_n_churners) AS true_positive_rate",
        f"try_divide({false_positives}, total_n_customers - total_n_churners) AS false_positive_rate",
        "running_n_churners / running_n_customers AS flagged_precision",
    )


def decile_lift_table(ranking: Ranking) -> DataFrame:
    """Compute the churn rate and cumulative lift for each decile."""
    deciles = ranking.rows.groupBy(ranking.tile().alias("step")).agg(
        *outcome_count_exprs()
    )
    cumulative_rate = "running_n_churners / running_n_customers"
    return (
        compute_running_totals_by_step(deciles, 10, ["n_customers", "n_churners"])
        .filter("n_customers > 0")
        .selectExpr(
            "step AS decile",
            "n_customers",
            "n_churners",
            "n_churners / n_customers AS churn_rate",
            f"try_divide({cumulative_rate}, total_n_churners / total_n_customers) AS cumulative_lift",
        )
    )


def retention_lift(
    ranking: Ranking,
    budget: float = CONTACT_BUDGET,
    value_per_customer: float = VALUE_PER_CUSTOMER,
) -> DataFrame:
    """Compare targeting the top ``budget`` fraction by risk with an equally sized random sample."""
    n_contacted = ranking.count_within(budget)
    true_positives = f"count_if(churned = 1 AND risk_rank <= {n_contacted})"
    precision = f"try_divide({true_positives}, {n_contacted})"
    extra_churners = f"{true_positives} - bigint(rint(try_divide({n_contacted}D * sum(churned), count(*))))"
    return ranking.rows.selectExpr(
        "count(*) AS n_customers",
        f"{n_contacted}L AS n_contacted",
        "avg(churned) AS baseline_precision",
        f"{precision} AS model_precision",
        f"100 * (try_divide({precision}, avg(churned)) - 1) AS lift_pct",
        f"{extra_churners} AS extra_churners_identified",
        f"({extra_churners}) * {double_literal_sql(value_per_customer)} AS estimated_revenue_saved_usd",
    )


def compute_budget_curve(ranking: Ranking) -> DataFrame:
    """Compute the churners and their ``monthly_charges`` captured at budgets of 1% to 100%."""
    min_budget_pct = f"(100 * risk_rank - 1) div {max(ranking.size, 1)} + 1 AS step"
    gains = (
        ranking.rows.filter("churned = 1")
        .groupBy(F.expr(min_budget_pct))
        .agg(
            F.count("*").alias("churners"),
            F.sum(millionths("monthly_charges")).alias("mrr"),
        )
    )
    n_contacted = f"{ranking.size}L * step div 100"
    precision = f"try_divide(running_churners, {n_contacted})"
    return compute_running_totals_by_step(gains, 100, ["churners", "mrr"]).select(
        F.expr("step AS budget_pct"),
        F.expr(f"{n_contacted} AS n_contacted"),
        F.expr("running_churners AS n_churners"),
        micros_to_dollars(F.col("running_mrr")).alias("churner_mrr"),
        F.expr(f"{precision} AS model_precision"),
        F.expr("try_divide(running_churners, total_churners) AS capture_rate"),
        F.expr(
            f"try_divide({precision}, try_divide(total_churners, {ranking.size})) AS lift"
        ),
    )


def compute_calibration(outcomes: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed churn rate per score band."""
    band = f"int(greatest(ceil({n_bands} * churn_probability), 1)) AS score_band"
    return (
        outcomes.filter("churn_probability BETWEEN 0 AND 1")
        .groupBy(F.expr(band))
        .agg(
            *outcome_count_exprs(),
            F.avg("churn_probability").alias("avg_probability"),
            F.avg("churned").alias("churn_rate"),
            F.expr("avg(pow(churn_probability - churned, 2)) AS brier_score"),
        )
        .orderBy("score_band")
    )


def evaluate_by_group(
    outcomes: DataFrame, group_col: str, budget: float = CONTACT_BUDGET
) -> DataFrame:
    """Compute ROC AUC per group, plus precision and lift in each group's top ``budget`` fraction."""
    ranked = with_running_totals(
        outcomes.selectExpr("*", "1 AS n"), ["n"], risk_sort_order(), [group_col]
    )
    score_counts = (
        ranked.selectExpr("*", f"bigint(total_n * {budget}BD) AS n_contacted")
        .groupBy(group_col, "n_contacted", "churn_probability")
        .agg(
            *outcome_count_exprs(),
            F.max("running_n").alias("running_n_customers"),
            F.expr("count_if(churned = 1 AND running_n <= n_contacted) AS n_reached"),
        )
    )
    return (
        score_counts.groupBy(group_col)
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.sum("n_churners").alias("n_churners"),
            auc_from_ranks(),
            F.expr("try_divide(sum(n_reached), max(n_contacted)) AS model_precision"),
        )
        .selectExpr(
            "*", "try_divide(model_precision, n_churners / n_customers) AS lift"
        )
    )


def outcome_count_exprs() -> list[Column]:
    return [F.count("*").alias("n_customers"), F.sum("churned").alias("n_churners")]


def compute_cumulative_score_counts(
    outcomes: DataFrame, count_cols: list[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct score, with running totals in descending score order."""
    score_counts = outcomes.groupBy(*group_cols, "churn_probability").agg(
        *outcome_count_exprs()
    )
    return with_running_totals(
        score_counts, count_cols, [F.desc("churn_probability")], group_cols
    )


def auc_from_ranks() -> Column:
    """Compute AUC as the normalized Mann-Whitney U statistic over cumulative score counts.

    The churners' mid-ranks are doubled to keep them integral, and summed as decimals because pair
    counts can overflow 64 bits.
    """
    n_churners = "CAST(sum(n_churners) AS decimal(18, 0))"
    doubled_rank = "CAST(2 * running_n_customers - n_customers AS decimal(18, 0))"
    doubled_discordant = (
        f"sum(n_churners * {doubled_rank}) - {n_churners} * {n_churners}"
    )
    doubled_pairs = f"{n_churners} * (2 * sum(n_customers - n_churners))"
    doubled_concordant = f"{doubled_pairs} - ({doubled_discordant})"
    return F.expr(
        f"try_divide(double({doubled_concordant}), double({doubled_pairs})) AS auc"
    )
