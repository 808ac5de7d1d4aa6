"""Exploratory data analysis (EDA) queries on the raw customer extract."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import risk_signal
from holdfast.operators import profiling
from holdfast.plans.exploration import explore
from holdfast.session import new_scratch_path
from holdfast.sources.tables import read_table, read_tables, table_path


def dataset_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the extract's size, churned and active counts, and column types."""
    return profiling.dataset_overview(read_table(spark, source, "customer_records"))


def missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values per column, omitting columns that have none."""
    return profiling.missing_values(read_table(spark, source, "customer_records"))


def churn_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churn rate by contract type and, separately, by customer segment."""
    return profiling.churn_rate_by(read_table(spark, source, "customer_records"))


def class_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of six behavioural features for churned and for active customers."""
    return profiling.class_histograms(read_table(spark, source, "customer_records"))


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations among the main numeric features and the churn label."""
    return profiling.correlation_matrix(read_table(spark, source, "customer_records"))


def label_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Rank the main numeric features by absolute correlation with churn."""
    return profiling.label_correlations(read_table(spark, source, "customer_records"))


def signal_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the size and churn rate of six overlapping risk signal cohorts."""
    return profiling.signal_analysis(read_table(spark, source, "customer_records"))


def risk_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute the risk ratio of the exposed to the comparison group for five churn drivers."""
    return profiling.compute_risk_ratios(read_table(spark, source, "customer_records"))


def assign_risk_signal(spark: SparkSession, source: str) -> DataFrame:
    """Return the first matching risk signal for each customer."""
    return read_table(spark, source, "customer_records").select(
        "customer_id", risk_signal()
    )


def segment_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Compare each stored segment's feature statistics with the overall average."""
    tables = read_tables(spark, source, "customer_records", "customer_segments")
    return profiling.profile_segments(*tables.values())


def exploration_run(spark: SparkSession, source: str) -> DataFrame:
    """Write the EDA reports and return an output manifest."""
    output_dir = new_scratch_path(spark, "exploration")
    return explore(
        spark,
        table_path(source, "customer_records"),
        f"{output_dir}/models",
        output_dir,
    )
