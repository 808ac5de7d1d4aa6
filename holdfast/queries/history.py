"""Historical churn and activity queries."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import lifecycle
from holdfast.operators.activity import LOGIN_WINDOW_DAYS, rolling_active_customers
from holdfast.operators.snapshots import get_previous_month_ends
from holdfast.plans import history
from holdfast.queries import REPORT_DATE, SESSION_LOG_START
from holdfast.session import new_scratch_path
from holdfast.sources.tables import read_table, read_tables

# Cutoffs for the incremental loads of the daily activity table; None loads all remaining rows.
ACTIVITY_LOADS = (datetime(2024, 2, 1), datetime(2024, 2, 10), None)


def feature_backfill(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backfill point-in-time activity features and labels for the last six month ends."""
    target = new_scratch_path(spark, "snapshots")
    return history.backfill_features(
        spark, source, target, get_previous_month_ends(as_of, 6)
    )


def daily_activity_merge(spark: SparkSession, source: str) -> DataFrame:
    """Build per-customer daily activity in three incremental loads, merging late-arriving rows."""
    target = new_scratch_path(spark, "activity")
    return history.merge_daily_activity(spark, source, target, ACTIVITY_LOADS)


def monthly_churn_rate(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count opening, new, churned and closing customers by contract for the last 12 full months."""
    customers_df = read_table(spark, source, "customers")
    return lifecycle.compute_monthly_churn_rate(
        customers_df, get_previous_month_ends(as_of, 12)
    )


def cohort_retention(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly retention for the sign-up cohorts of the last 24 full months."""
    month_ends = get_previous_month_ends(as_of, 24)
    return lifecycle.cohort_retention(
        read_table(spark, source, "customers"), month_ends[0], month_ends[-1]
    )


def tenure_survival(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve over tenure for each contract type."""
    return lifecycle.estimate_survival_curves(
        read_table(spark, source, "customers"), as_of
    )


def customer_lifetime_value(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate each active customer's retained months and revenue over the next two years."""
    customers_df, billing_df = read_tables(
        spark, source, "customers", "billing"
    ).values()
    return lifecycle.estimate_lifetime_value(customers_df, billing_df, as_of)


def engagement_before_churn(
    spark: SparkSession,
    source: str,
    as_of: date = REPORT_DATE,
    log_start: date = SESSION_LOG_START,
) -> DataFrame:
    """Compute weekly login activity for the 12 weeks before churn."""
    customers_df, sessions_df = read_tables(
        spark, source, "customers", "login_sessions"
    ).values()
    return lifecycle.compute_engagement_before_churn(
        customers_df, sessions_df, log_start, as_of
    )


def approx_rolling_active_customers(
    spark: SparkSession,
    source: str,
    as_of: date = REPORT_DATE,
    log_start: date = SESSION_LOG_START,
) -> DataFrame:
    """Estimate rolling 30-day active customers and logins for each day with a complete window."""
    first_window_end = log_start + timedelta(days=LOGIN_WINDOW_DAYS)
    sessions_df = read_table(spark, source, "login_sessions")
    return rolling_active_customers(sessions_df, first_window_end, as_of)
