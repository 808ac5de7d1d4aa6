"""Dashboard tables built from scored and segmented customer records.

Unlike the warehouse reports, these floor tenure at one month and use half-even rounding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import half_even, rounded_mean
from holdfast.functions.risk import (
    DASHBOARD_COHORTS,
    Cohorts,
    retention_tactic,
    risk_tier,
)
from holdfast.operators.features import with_tenure_floor
from holdfast.operators.ordering import CONTACT_BUDGET, select_top_risk
from holdfast.operators.profiling import count_cohorts

DASHBOARD_FILTERS = (
    "customer_segment",
    "contract_type",
    "region",
    "acquisition_channel",
)
DIGITS = 4
N_TOP_FEATURES = 15

_AVERAGED_COLUMNS = {
    "churn_rate": "churned",
    "avg_monthly_charges": "monthly_charges",
    "avg_churn_probability": "churn_probability",
    "avg_tenure": "tenure_months",
}


def executive_overview(scored: DataFrame) -> DataFrame:
    """Return the five headline KPIs, formatted for display."""

    def format_mean(column: str, digits: int, percent: bool = False) -> Column:
        rounded = rounded_mean(column, digits, half_even, percent)
        return F.translate(F.format_number(rounded, digits), ",", "")

    kpis = {
        "Total Customers": F.format_number(F.count("*"), 0),
        "Overall Churn Rate": F.concat(
            format_mean("churned", 2, percent=True), F.lit("%")
        ),
        "High Risk Customers": F.format_number(_count_high_risk(), 0),
        "Avg Monthly Charges": F.concat(F.lit("$"), format_mean("monthly_charges", 2)),
        "Avg Tenure (months)": format_mean("tenure_months", 1),
    }
    return (
        with_tenure_floor(scored)
        .agg(*(expr.alias(metric) for metric, expr in kpis.items()))
        .unpivot([], list(kpis), "metric", "value")
    )


def analyze_churn_by_segment(scored: DataFrame) -> DataFrame:
    """Compare actual churn and predicted risk by customer segment and contract type."""
    metrics = (
        "churn_rate",
        "avg_monthly_charges",
        "avg_churn_probability",
        "avg_tenure",
    )
    return _compute_group_means(scored, ["customer_segment", "contract_type"], metrics)


def build_segment_report(segmented: DataFrame) -> DataFrame:
    """Summarize each behavioural segment and add the retention tactic for its label."""
    metrics = (
        "churn_rate",
        "avg_monthly_charges",
        "avg_tenure",
        "avg_churn_probability",
    )
    return _compute_group_means(segmented, ["segment_label"], metrics).select(
        "*", retention_tactic()
    )


def get_top_features(importances: DataFrame, count: int = N_TOP_FEATURES) -> DataFrame:
    """Return the top ``count`` features by importance rank."""
    return importances.orderBy("importance_rank").limit(count)


def build_campaign_list(
    segmented: DataFrame, budget: float = CONTACT_BUDGET
) -> DataFrame:
    """Return the top ``budget`` fraction of all customers, ordered by descending risk.

    Unscored customers are never included.
    """
    customer_cols = ("customer_id", "customer_segment", "contract_type")
    candidates = with_tenure_floor(segmented).select(
        *customer_cols,
        "monthly_charges",
        "tenure_months",
        "churn_probability",
        "segment_label",
    )
    return select_top_risk(candidates, budget).select(
        *customer_cols,
        F.bround("monthly_charges", DIGITS).alias("monthly_charges"),
        "tenure_months",
        F.bround("churn_probability", DIGITS).alias("churn_probability"),
        risk_tier(),
        "segment_label",
        retention_tactic(),
    )


def compute_churn_drivers(
    customers: DataFrame, cohorts: Cohorts = DASHBOARD_COHORTS
) -> DataFrame:
    """Compute each cohort's rounded churn rate and the ratio of that value to the overall rate."""
    basis_points = half_even(F.expr("try_divide(10000D * n_churners, n_labelled)"))
    ratio_pct = F.try_divide(
        basis_points * F.col("all_labelled"), F.col("all_churners") * 100.0
    )
    return count_cohorts(customers, cohorts).select(
        F.col("cohort").alias("risk_signal"),
        (basis_points / 10_000).alias("churn_rate"),
        (half_even(ratio_pct) / 100).alias("vs_average"),
    )


def build_filter_cube(scored: DataFrame) -> DataFrame:
    """Precompute the headline KPIs for every combination of dashboard filters.

    Pre-aggregating at the finest grain avoids expanding each customer row into 16 grouping sets.
    """
    metrics = ("churn_rate", "avg_monthly_charges", "avg_churn_probability")
    preaggregated = scored.groupBy(*DASHBOARD_FILTERS).agg(
        F.count("*").alias("n_customers"),
        _count_high_risk().alias("n_high_risk"),
        *(F.sum(_AVERAGED_COLUMNS[name]).alias(f"{name}_sum") for name in metrics),
        *(F.count(_AVERAGED_COLUMNS[name]).alias(f"{name}_count") for name in metrics),
    )
    active_filters = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in DASHBOARD_FILTERS
    )
    return (
        preaggregated.cube(*DASHBOARD_FILTERS)
        .agg(
            F.expr(f"concat_ws(',', {active_filters}) AS grouped_by"),
            F.sum("n_customers").alias("n_customers"),
            F.sum("n_high_risk").alias("n_high_risk"),
            *(
                F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in metrics
            ),
        )
        .selectExpr("grouped_by", "* EXCEPT (grouped_by)")
    )


def _count_high_risk() -> Column:
    return F.count_if(risk_tier() == "High")


def _compute_group_means(
    customers: DataFrame, group_cols: list[str], metrics: tuple[str, ...]
) -> DataFrame:
    """Average ``metrics`` per group, dropping null keys. ``n_customers`` counts labelled rows."""
    return (
        with_tenure_floor(customers)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("churned").alias("n_customers"),
            *(
                rounded_mean(_AVERAGED_COLUMNS[name], DIGITS, half_even).alias(name)
                for name in metrics
            ),
        )
        .orderBy(*group_cols)
    )
