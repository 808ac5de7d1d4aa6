"""The eight behavioural ratios and flags that the churn models use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double_literal_sql
from holdfast.functions.risk import INACTIVE, LONG_TENURE
from holdfast.operators.quantiles import describe_columns
from holdfast.schemas import OPTIONAL_MEASURE_DEFAULTS

HIGH_SPENDER_QUANTILE = 0.75
RATIO_FEATURES = (
    "support_rate",
    "spend_per_month",
    "engagement_score",
    "escalation_rate",
)


def absence_flag(column: str) -> str:
    """Return the name of the flag for rows whose source file lacks the optional ``column``."""
    return f"lacks_{column}"


def compute_high_spender_threshold(customers: DataFrame) -> float | None:
    """Return the exact upper quartile of ``monthly_charges``, or None if it has no values."""
    stats = describe_columns(customers, ["monthly_charges"], HIGH_SPENDER_QUANTILE)
    return stats["monthly_charges"].quantile


def with_tenure_floor(customers: DataFrame) -> DataFrame:
    """Clip ``tenure_months`` to a minimum of 1, preserving nulls."""
    return customers.withColumn(
        "tenure_months", F.expr(_clip_to_one_sql("tenure_months"))
    )


def engineer_features(customers: DataFrame) -> DataFrame:
    """Add the derived features, computing the high-spender threshold from the same input."""
    return derive_features(customers, compute_high_spender_threshold(customers))


def derive_features(customers: DataFrame, spender_limit: float | None) -> DataFrame:
    """Add the row-level derived features, using ``spender_limit`` as the high-spender threshold.

    When an input is null, ratios are null and flags are 0.
    """
    duration = _column_or_default_sql(customers, "avg_session_duration_mins")
    escalations = _column_or_default_sql(customers, "support_escalations")
    spend_per_month = "total_charges / tenure_months"
    feature_exprs = {
        "support_rate": "num_support_calls / tenure_months",
        "spend_per_month": spend_per_month,
        "engagement_score": f"double(num_logins_30d) * {duration} / 30",
        "is_recently_inactive": _flag_sql(INACTIVE),
        "is_long_tenure": _flag_sql(LONG_TENURE),
        "is_high_spender": _high_spender_flag_sql(spender_limit),
        "escalation_rate": f"{escalations} / {_clip_to_one_sql('num_support_calls')}",
        "charge_increase_flag": _flag_sql(f"monthly_charges > {spend_per_month}"),
    }
    return (
        with_tenure_floor(customers)
        .withColumns({name: F.expr(sql) for name, sql in feature_exprs.items()})
        .drop(*map(absence_flag, OPTIONAL_MEASURE_DEFAULTS))
    )


def with_high_spender_flag(
    engineered: DataFrame, spender_limit: float | None
) -> DataFrame:
    """Recompute ``is_high_spender`` on engineered rows using the given threshold."""
    return engineered.withColumn(
        "is_high_spender", F.expr(_high_spender_flag_sql(spender_limit))
    )


def _high_spender_flag_sql(threshold: float | None) -> str:
    return _flag_sql(f"monthly_charges > {double_literal_sql(threshold)}")


def _column_or_default_sql(customers: DataFrame, column: str) -> str:
    """Return SQL for ``column``, using its default if absent. Existing nulls are preserved."""
    default = OPTIONAL_MEASURE_DEFAULTS[column]
    if absence_flag(column) in customers.columns:
        return f"if({absence_flag(column)}, {default}, {column})"
    return column if column in customers.columns else str(default)


def _clip_to_one_sql(column: str) -> str:
    return f"if({column} < 1, 1, {column})"


def _flag_sql(condition: str) -> str:
    return f"if({condition}, 1, 0)"
