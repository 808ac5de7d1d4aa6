"""Dashboard queries over the customer extract and the warehouse's predictions and segments."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import dashboards
from holdfast.operators.joins import left_join_on_customer
from holdfast.operators.ordering import CONTACT_BUDGET
from holdfast.plans.dashboard import export_campaign
from holdfast.session import new_scratch_path
from holdfast.sources.tables import read_tables


def executive_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return five formatted KPIs covering customers, churn, risk, charges and tenure."""
    return dashboards.executive_overview(
        _read_joined_records(spark, source, "churn_predictions")
    )


def segment_churn_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate actual churn, predicted risk, charges and tenure by segment and contract type."""
    return dashboards.analyze_churn_by_segment(
        _read_joined_records(spark, source, "churn_predictions")
    )


def kmeans_segment_report(spark: SparkSession, source: str) -> DataFrame:
    """Report size, churn, charges, tenure, risk and retention tactic per behavioural segment."""
    segmented_df = _read_joined_records(
        spark, source, "churn_predictions", "customer_segments"
    )
    return dashboards.build_segment_report(segmented_df)


def churn_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Compare the churn rates of six overlapping cohorts with the overall rate."""
    return dashboards.compute_churn_drivers(_read_joined_records(spark, source))


def churn_dashboard_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute KPIs for every combination of the dashboard's four filters."""
    return dashboards.build_filter_cube(
        _read_joined_records(spark, source, "churn_predictions")
    )


def retention_campaign_list(
    spark: SparkSession, source: str, budget: float = CONTACT_BUDGET
) -> DataFrame:
    """Export the top ``budget`` fraction of customers by risk, with tier, segment and tactic."""
    return export_campaign(spark, source, new_scratch_path(spark, "campaign"), budget)


def _read_joined_records(
    spark: SparkSession, source: str, *table_names: str
) -> DataFrame:
    return left_join_on_customer(
        *read_tables(spark, source, "customer_records", *table_names).values()
    )
