"""Activity rollups, the feature base and the stakeholder reports on the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import activity, audit
from holdfast.operators import feature_base as base
from holdfast.operators import warehouse_reports as reports
from holdfast.plans import warehouse
from holdfast.queries import REPORT_DATE
from holdfast.session import new_scratch_path
from holdfast.sources.tables import read_table, read_tables


def support_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count all-time support calls and escalations per customer."""
    return activity.support_activity(read_table(spark, source, "support_tickets"))


def login_activity(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each customer's 30-day login engagement and days since last activity."""
    return activity.login_activity(read_table(spark, source, "login_sessions"), as_of)


def transaction_activity(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each customer's transaction count and total spend over the last 90 days."""
    return activity.transaction_activity(
        read_table(spark, source, "customer_transactions"), as_of
    )


def nps_average(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's all-time mean NPS score."""
    return activity.nps_average(read_table(spark, source, "nps_responses"))


def churn_feature_base(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build one labelled feature row per customer and register the result as a SQL view."""
    tables = read_tables(spark, source, *base.FEATURE_TABLES)
    return base.publish_view(base.build_feature_base(tables, as_of))


def legacy_feature_base(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reproduce the legacy join-then-aggregate view, including counts inflated by join fan-out."""
    return warehouse.rebuild_legacy_view(
        spark, source, new_scratch_path(spark, "legacy"), as_of
    )


def feature_base_reconciliation(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count, per column, the customers whose values differ from the legacy feature view."""
    tables = read_tables(spark, source, *base.FEATURE_TABLES)
    return base.reconcile_features(
        base.build_feature_base(tables, as_of), base.legacy_feature_base(tables, as_of)
    )


def churn_by_segment_contract(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate churn by customer segment and contract type, highest churn first."""
    customers, billing = read_tables(spark, source, "customers", "billing").values()
    return reports.churn_by_segment_contract(
        base.build_account_features(customers, billing, as_of)
    )


def churn_by_risk_signal(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate churn by first matching risk signal, as a sanity check on the model's features."""
    tables = read_tables(spark, source, *base.SIGNAL_TABLES)
    return reports.churn_by_risk_signal(base.build_signal_base(tables, as_of))


def segment_summary(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarise churn, charges and tenure by stored segment and retention tactic."""
    table_names = ("customers", "billing", "customer_segments")
    customers, billing, segments = read_tables(spark, source, *table_names).values()
    return reports.segment_summary(
        base.build_account_features(customers, billing, as_of), segments
    )


def decile_lift(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute churn rate and lift per decile of the stored scores, using the warehouse labels."""
    customers, predictions = read_tables(
        spark, source, "customers", "churn_predictions"
    ).values()
    return reports.decile_lift(
        base.with_tenure_and_churn_label(customers, as_of), predictions
    )


def monthly_churn_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate cancellations and lost MRR by month, customer segment and contract type."""
    return reports.monthly_churn_trend(
        *read_tables(spark, source, "customers", "billing").values()
    )


def revenue_at_risk(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate active customers' MRR and expected MRR loss by segment and risk tier."""
    table_names = ("customers", "billing", "churn_predictions", "customer_segments")
    customers, billing, predictions, segments = read_tables(
        spark, source, *table_names
    ).values()
    accounts = base.build_account_features(customers, billing, as_of)
    return reports.compute_revenue_at_risk(accounts, predictions, segments)


def warehouse_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each table for null and orphaned IDs, duplicate keys, coverage and customer skew."""
    return audit.audit_integrity(
        read_tables(spark, source, "customers", *audit.TABLE_KEYS)
    )


def active_customer_campaign(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the outreach list: the top 20% of active customers by churn risk."""
    return warehouse.export_active_campaign(
        spark, source, new_scratch_path(spark, "campaign"), as_of
    )


def warehouse_reports_run(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the feature base and the five stakeholder reports, and summarise the outputs."""
    return warehouse.run_reports(
        spark, source, new_scratch_path(spark, "reports"), as_of
    )


def churn_forecast(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict each active customer's 60-day churn probability, training on the previous 60 days."""
    return warehouse.forecast_churn(
        spark, source, new_scratch_path(spark, "forecast"), as_of
    )


def warehouse_train_and_score(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Train on the feature base, write back predictions for all customers and validate the lift."""
    return warehouse.train_and_score(
        spark, source, new_scratch_path(spark, "scoring"), as_of
    )
