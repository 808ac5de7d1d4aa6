"""Ingestion queries for raw customer files and the scoring feed."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import customer_files, feeds
from holdfast.plans import feed_loads, ingestion
from holdfast.queries import LOAD_TIME
from holdfast.session import new_scratch_path
from holdfast.sources.tables import read_table, read_tables, table_path


def customer_csv_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest valid customer file lines into a single typed table and quarantine the rest."""
    lines_path = table_path(source, "customer_file_lines")
    store = ingestion.ingest_customer_files(
        spark, lines_path, new_scratch_path(spark, "ingest")
    )
    return store.read(ingestion.ACCEPTED).select(*customer_files.RECORD_COLUMNS)


def customer_csv_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return lines that fail validation, with the rejection reason, for correction upstream."""
    lines_df = read_table(spark, source, "customer_file_lines")
    return customer_files.rejected(customer_files.validate_lines(lines_df))


def load_and_prepare(spark: SparkSession, source: str) -> DataFrame:
    """Load the customer files into a single feature table, allowing missing optional columns."""
    lines_path = table_path(source, "customer_file_lines")
    target = new_scratch_path(spark, "prepare")
    store = ingestion.prepare_customer_files(
        spark, lines_path, target, for_modelling=False
    )
    return store.read(ingestion.PREPARED)


def customer_segments_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the feed's segment assignments into the segment table, enforcing its constraints."""
    return feed_loads.load_segments(
        spark, source, new_scratch_path(spark, "segments"), LOAD_TIME
    )


def churn_predictions_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the feed's scores into the prediction table, keeping one score per customer."""
    return feed_loads.load_predictions(
        spark, source, new_scratch_path(spark, "scores"), LOAD_TIME
    )


def scoring_feed_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return feed rows that a load would quarantine, with the reason, for correction upstream."""
    return feeds.get_rejected_rows(read_table(spark, source, "scoring_feed"))


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Preview how loading the feed would move customers and revenue between segments."""
    table_names = ("customer_segments", "scoring_feed", "billing")
    segments_df, feed_df, billing_df = read_tables(spark, source, *table_names).values()
    return feeds.compute_segment_migration(
        feeds.merge_segments(segments_df, feed_df, LOAD_TIME), billing_df
    )
