"""Business rules for churn risk signals, risk tiers and per-segment retention tactics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.literals import typed_literal, double_literal_sql

Cohorts = Mapping[str, str]

INACTIVE_AFTER_DAYS = 30
MAX_USUAL_SUPPORT_CALLS = 5

# Churn risk signals, as SQL predicates on a customer row. Null values never match.
INACTIVE = f"days_since_last_activity > {INACTIVE_AFTER_DAYS}"
HIGH_SUPPORT = f"num_support_calls > {MAX_USUAL_SUPPORT_CALLS}"
LOW_NPS = "nps_score < 5"
MONTHLY_CONTRACT = "contract_type = 'monthly'"
NEW_CUSTOMER = "tenure_months < 6"
LOW_ENGAGEMENT = "num_logins_30d < 3"

# Signals that a customer is likely to be retained.
LONG_TENURE = "tenure_months > 24"
SATISFIED = "support_escalations = 0 AND nps_score >= 8"

# Each consumer uses its own cohort labels. Warehouse reports use the first matching signal; the
# dashboard and exploratory analysis count a customer in every matching cohort.
EARLY_WARNING_COHORTS: Cohorts = {
    "Inactive 30+ days": INACTIVE,
    "High support calls": HIGH_SUPPORT,
    "Low NPS (<5)": LOW_NPS,
    "Monthly contract": MONTHLY_CONTRACT,
    "New customer (<6mo)": NEW_CUSTOMER,
}
DASHBOARD_COHORTS: Cohorts = {
    "Inactive 30+ days": INACTIVE,
    "Monthly contract": MONTHLY_CONTRACT,
    "High support calls (>5)": HIGH_SUPPORT,
    "Low NPS (<5)": LOW_NPS,
    "New customer (<6 months)": NEW_CUSTOMER,
    "No escalations, high NPS": SATISFIED,
}
EXPLORATION_COHORTS: Cohorts = {
    "Inactive 30+ days": INACTIVE,
    "Monthly contract": MONTHLY_CONTRACT,
    "High support (>5 calls)": HIGH_SUPPORT,
    "Low NPS (<5)": LOW_NPS,
    "New customer (<6mo)": NEW_CUSTOMER,
    "Low engagement (<3 logins)": LOW_ENGAGEMENT,
}

# Inclusive upper bound on churn probability for each risk tier, in ascending order.
TIER_THRESHOLDS = {"Low": 0.3, "Medium": 0.6, "High": 1.0}

# The retention tactic for each behavioural segment.
RETENTION_TACTICS = {
    "At-Risk Churners": "Proactive outreach + discount",
    "High-Value Loyal": "Loyalty rewards program",
    "Low Engagement": "Re-engagement campaign",
    "New Customers": "Onboarding check-in",
    "Price Sensitive": "Annual plan discount",
}


def risk_signal(signals: Cohorts = EARLY_WARNING_COHORTS) -> Column:
    """Return the label of the first of ``signals`` that a customer matches, or ``Other``."""
    return F.coalesce(_first_matching_label(signals), F.lit("Other")).alias(
        "risk_signal"
    )


def risk_tier(thresholds: Mapping[str, float] = TIER_THRESHOLDS) -> Column:
    """Return the risk tier for ``churn_probability``. Upper bounds are inclusive; 0 gives null."""
    tier_conditions = {
        name: f"churn_probability > 0 AND churn_probability <= {double_literal_sql(threshold)}"
        for name, threshold in thresholds.items()
    }
    return _first_matching_label(tier_conditions).alias("churn_risk_tier")


def retention_tactic() -> Column:
    """Look up the retention tactic for ``segment_label``; unknown labels give null."""
    tactics = typed_literal(RETENTION_TACTICS, "map<string, string>")
    return F.try_element_at(tactics, "segment_label").alias("retention_tactic")


def _first_matching_label(conditions: Cohorts) -> Column:
    return F.coalesce(
        *(F.when(F.expr(predicate), label) for label, predicate in conditions.items())
    )
