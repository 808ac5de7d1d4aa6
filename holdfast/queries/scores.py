"""Ranking and evaluation queries for the stored churn scores."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import risk_tier
from holdfast.models.recalibration import recalibrate
from holdfast.operators import estimates, evaluation, uncertainty
from holdfast.operators.ordering import rank_by_risk
from holdfast.sources.tables import read_table, read_tables


def assign_risk_tier(spark: SparkSession, source: str) -> DataFrame:
    """Add a risk tier (Low, Medium or High) to each stored score."""
    return read_table(spark, source, "churn_predictions").select("*", risk_tier())


def assign_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Return each scored customer's exact global rank and decile, where 1 is the highest risk."""
    ranking = rank_by_risk(read_table(spark, source, "churn_predictions"))
    return ranking.rows.select(
        "customer_id", "risk_rank", ranking.tile().alias("decile")
    )


def auc_roc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.auc_roc(_read_outcomes(spark, source))


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the true positive rate, false positive rate and precision at every threshold."""
    return evaluation.compute_roc_curve(_read_outcomes(spark, source))


def decile_lift_table(spark: SparkSession, source: str) -> DataFrame:
    """Compute churn rate and cumulative lift by risk decile."""
    return evaluation.decile_lift_table(rank_by_risk(_read_outcomes(spark, source)))


def retention_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the lift from contacting the top 20% by risk instead of a random 20%."""
    return evaluation.retention_lift(rank_by_risk(_read_outcomes(spark, source)))


def lift_budget_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churners and churner revenue captured at each contact budget from 1% to 100%."""
    return evaluation.compute_budget_curve(
        rank_by_risk(_read_outcomes(spark, source, "monthly_charges"))
    )


def score_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates; risk tiers assume they match."""
    return evaluation.compute_calibration(_read_outcomes(spark, source))


def score_recalibration(spark: SparkSession, source: str) -> DataFrame:
    """Return each stored score with its probability recalibrated to observed churn rates."""
    return recalibrate(
        read_table(spark, source, "churn_predictions"), _read_outcomes(spark, source)
    )


def lift_confidence_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the precision metrics, lift and ROC AUC with 95% confidence intervals."""
    return uncertainty.compute_confidence_intervals(_read_outcomes(spark, source))


def model_quality_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute ROC AUC, precision and lift for each customer segment."""
    return evaluation.evaluate_by_group(
        _read_outcomes(spark, source, "customer_segment"), "customer_segment"
    )


def approx_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ROC AUC with guaranteed bounds, without sorting."""
    return estimates.estimate_auc_bounds(_read_outcomes(spark, source))


def approx_decile_lift(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the decile lift table from approximate score quantiles, without a global ranking."""
    return estimates.estimate_decile_lift(_read_outcomes(spark, source))


def approx_campaign_list(spark: SparkSession, source: str) -> DataFrame:
    """Select roughly the top 20% of customers by risk, using an approximate score cutoff."""
    return estimates.select_campaign_by_cutoff(
        read_table(spark, source, "churn_predictions")
    )


def _read_outcomes(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    records, scores = read_tables(
        spark, source, "customer_records", "churn_predictions"
    ).values()
    return evaluation.filter_labelled_scores(
        records.join(scores, "customer_id"), *extra_columns
    )
