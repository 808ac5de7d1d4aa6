"""Streaming queries. Each processes all currently available input and returns its final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.modelling import train_models
from holdfast.queries import LOAD_TIME, REPORT_DATE
from holdfast.session import new_scratch_path
from holdfast.sources.tables import table_path
from holdfast.streaming.activity_features import keep_activity_features
from holdfast.streaming.churn_trend import keep_churn_trend
from holdfast.streaming.daily_engagement import keep_daily_engagement
from holdfast.streaming.file_scoring import score_arriving_files
from holdfast.streaming.inactivity_spells import keep_inactivity_spells
from holdfast.streaming.runner import Pace
from holdfast.streaming.support_alerts import keep_support_alerts
from holdfast.streaming.tier_changes import keep_tier_changes


def stream_activity_features(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute per-customer login and spend features from the session and transaction streams."""
    input_paths = table_path(source, "login_sessions"), table_path(
        source, "customer_transactions"
    )
    return keep_activity_features(
        spark, *input_paths, new_scratch_path(spark, "stream"), as_of
    )


def stream_daily_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Count daily logins and active customers per segment, counting very late rows separately."""
    sessions_path = table_path(source, "login_sessions")
    return keep_daily_engagement(
        spark, sessions_path, source, new_scratch_path(spark, "stream")
    )


def stream_support_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Emit one alert per customer with more than five support calls."""
    tickets_path = table_path(source, "support_tickets")
    return keep_support_alerts(spark, tickets_path, new_scratch_path(spark, "stream"))


def stream_inactivity_spells(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Detect inactivity periods longer than 30 days, with the return date if there is one."""
    sessions_path = table_path(source, "login_sessions")
    return keep_inactivity_spells(
        spark, sessions_path, new_scratch_path(spark, "stream"), as_of
    )


def stream_churn_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly cancellations and lost revenue from the customer stream."""
    customers_path = table_path(source, "customers")
    return keep_churn_trend(
        spark, customers_path, source, new_scratch_path(spark, "stream")
    )


def stream_risk_tier_changes(spark: SparkSession, source: str) -> DataFrame:
    """Detect each customer's risk tier changes in the scoring feed."""
    feed_path = table_path(source, "scoring_feed")
    return keep_tier_changes(
        spark, feed_path, new_scratch_path(spark, "stream"), LOAD_TIME
    )


def stream_score_customer_files(spark: SparkSession, source: str) -> DataFrame:
    """Score each valid line of the incoming customer files with a model trained on the extract."""
    model_path = new_scratch_path(spark, "models")
    output_path = new_scratch_path(spark, "stream")
    train_models(spark, table_path(source, "customer_records"), model_path)
    # Use a single micro-batch: the lines of one CSV file may span several of the table's files.
    lines_path = table_path(source, "customer_file_lines")
    single_batch = Pace(bytes_per_batch=None)
    return score_arriving_files(
        spark, lines_path, model_path, output_path, single_batch, "parquet"
    )
