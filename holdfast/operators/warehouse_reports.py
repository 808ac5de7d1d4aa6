"""Stakeholder reports on the warehouse. Null keys form their own group, and rounding is half-up."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import half_away, money_sum, rounded_mean
from holdfast.functions.risk import risk_signal, risk_tier
from holdfast.operators.feature_base import (
    Tables,
    deduplicate_billing,
    build_signal_base,
)
from holdfast.operators.joins import left_join_on_customer
from holdfast.operators.ordering import CONTACT_BUDGET, rank_by_risk, select_top_risk
from holdfast.session import materialize

TREND_KEY = ("churn_month", "customer_segment", "contract_type")


def churn_by_segment_contract(base: DataFrame) -> DataFrame:
    """Compute the churn rate per customer segment and contract type, highest first."""
    group_cols = ("customer_segment", "contract_type")
    count_exprs = F.count("*").alias("total_customers"), F.sum("churned").alias(
        "churned_count"
    )
    report = base.groupBy(*group_cols).agg(
        *count_exprs, _churn_rate_pct(), *_avg_charges_and_tenure_exprs()
    )
    return report.orderBy(F.desc("churn_rate_pct"), *group_cols)


def churn_by_risk_signal(base: DataFrame) -> DataFrame:
    """Compute the churn rate for customers grouped by their first matching risk signal."""
    report = base.groupBy(risk_signal()).agg(
        F.count("*").alias("n_customers"), _churn_rate_pct()
    )
    return report.orderBy(F.desc("churn_rate_pct"), "risk_signal")


def segment_summary(base: DataFrame, segments: DataFrame) -> DataFrame:
    """Summarize churn, charges and tenure per stored segment and retention tactic."""
    group_cols = ("segment_label", "retention_tactic")
    report = (
        base.join(segments, "customer_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_customers"),
            _churn_rate_pct(),
            *_avg_charges_and_tenure_exprs(),
        )
    )
    reordered = report.selectExpr("* EXCEPT (retention_tactic)", "retention_tactic")
    return reordered.orderBy(F.desc("churn_rate_pct"), *group_cols)


def decile_lift(base: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute each risk decile's churn rate and its lift over all customers, scored or not."""
    labels = base.select("customer_id", "churned")
    scores = predictions.select("customer_id", "churn_probability")
    ranking = rank_by_risk(labels.join(scores, "customer_id"))
    return compute_lift_from_deciles(
        ranking.rows.withColumn("decile", ranking.tile()), base
    )


def compute_lift_from_deciles(decile_df: DataFrame, base: DataFrame) -> DataFrame:
    """Compute ``decile_lift`` for labelled rows that already have a ``decile`` column."""
    n_total, n_churners = base.selectExpr(
        "count(*)", "count_if(churned = 1)"
    ).collect()[0]
    lift_pct_sql = (
        f"try_divide(100D * sum(churned) * {n_total}, count(*) * {n_churners}D)"
    )
    return (
        decile_df.groupBy("decile")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("churned").alias("n_churners"),
            _churn_rate_pct(),
            (half_away(F.expr(lift_pct_sql)) / 100).alias("lift"),
        )
        .orderBy("decile")
    )


def count_monthly_cancellations(customers: DataFrame, charges: DataFrame) -> DataFrame:
    """Aggregate cancellations, including future-dated ones, and lost revenue by month.

    ``customers`` may be a streaming DataFrame. ``charges`` must have at most one row per customer.
    """
    return (
        left_join_on_customer(customers.filter("churned_at IS NOT NULL"), charges)
        .withColumn("churn_month", F.trunc("churned_at", "month"))
        .groupBy(*TREND_KEY)
        .agg(
            F.count("*").alias("churned_customers"),
            money_sum("monthly_charges").alias("lost_mrr"),
        )
    )


def monthly_churn_trend(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Return cancellations and lost monthly recurring revenue (MRR), latest month first."""
    cancellations = count_monthly_cancellations(customers, deduplicate_billing(billing))
    return cancellations.orderBy(F.desc("churn_month"), *TREND_KEY[1:])


def compute_revenue_at_risk(
    base: DataFrame, predictions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Weight active customers' MRR by churn probability, per segment and risk tier."""
    return (
        left_join_on_customer(base.filter("churned = 0"), predictions, segments)
        .groupBy("segment_label", risk_tier())
        .agg(
            F.count("*").alias("n_customers"),
            money_sum("monthly_charges").alias("mrr"),
            F.expr("sum(monthly_charges * churn_probability) AS expected_lost_mrr"),
        )
    )


def active_customer_campaign(
    tables: Tables, as_of: date, budget: float = CONTACT_BUDGET
) -> DataFrame:
    """Return the highest-risk active customers in contact order, with their risk signal."""
    joined = left_join_on_customer(
        build_signal_base(tables, as_of).filter("churned = 0"),
        tables["churn_predictions"],
        deduplicate_billing(tables["billing"]),
        tables["customer_segments"],
    )
    detail_cols = ("monthly_charges", "segment_label", "retention_tactic")
    candidates = joined.select(
        "customer_id", "churn_probability", risk_signal(), *detail_cols
    )
    return select_top_risk(materialize(candidates, "candidates"), budget).select(
        "customer_id",
        F.col("risk_rank").alias("contact_rank"),
        "churn_probability",
        risk_tier(),
        "risk_signal",
        *detail_cols,
    )


def _churn_rate_pct() -> Column:
    return rounded_mean("churned", 2, half_away, percent=True).alias("churn_rate_pct")


def _avg_charges_and_tenure_exprs() -> list[Column]:
    return [
        rounded_mean("monthly_charges", 2, half_away).alias("avg_monthly_charges"),
        rounded_mean("tenure_months", 1, half_away).alias("avg_tenure_months"),
    ]
