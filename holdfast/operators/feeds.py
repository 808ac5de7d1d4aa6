"""Upsert a scoring feed into the warehouse's prediction and segment tables.

The latest records are selected with ``max_by``, which is partially aggregated before the shuffle,
so even a heavily skewed customer contributes only one row per task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_literal
from holdfast.functions.numbers import money_sum
from holdfast.operators.feature_base import deduplicate_billing
from holdfast.operators.joins import left_join_on_customer, union_by_name

# The segment table declares its id and its label as VARCHAR(50).
MAX_KEY_LENGTH = 50

_ASSIGNMENT_COLUMNS = ("segment_id", "segment_label", "retention_tactic", "scored_at")


def fill_missing_scored_at(feed: DataFrame, load_time: datetime) -> DataFrame:
    """Fill null ``scored_at`` values with ``load_time``."""
    return feed.withColumn(
        "scored_at", F.coalesce("scored_at", timestamp_literal(load_time))
    )


def check_assignments(feed: DataFrame) -> DataFrame:
    """Validate rows for the segment table, adding a rejection ``reason`` (null if valid)."""
    reason = f"""CASE
        WHEN customer_id IS NULL THEN 'no_id'
        WHEN length(customer_id) > {MAX_KEY_LENGTH} THEN 'id_too_long'
        WHEN length(segment_label) > {MAX_KEY_LENGTH} THEN 'label_too_long'
    END"""
    return feed.withColumn("reason", F.expr(reason))


def check_scores(feed: DataFrame) -> DataFrame:
    """Validate rows for the prediction table, adding a rejection ``reason`` (null if valid)."""
    reason = """CASE
        WHEN customer_id IS NULL THEN 'no_id'
        WHEN churn_probability IS NULL THEN 'no_score'
        WHEN churn_probability NOT BETWEEN 0 AND 1 THEN 'score_out_of_range'
    END"""
    return feed.withColumn("reason", F.expr(reason))


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows rejected by either table, with ``target_table`` and ``reason``."""
    checks = {"churn_predictions": check_scores, "customer_segments": check_assignments}
    return union_by_name(
        check(feed).selectExpr(
            "feed_id", f"'{table}' AS target_table", "reason", "customer_id"
        )
        for table, check in checks.items()
    ).filter("reason IS NOT NULL")


def merge_segments(
    existing: DataFrame, feed: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert each customer's latest assignment, adding ``is_new`` and the prior ``from_label``.

    Nulls sort first, so an existing row without ``scored_at`` counts as the oldest. Timestamp ties
    go to the feed row with the highest ``feed_id``, since existing rows have none.
    """
    valid = fill_missing_scored_at(
        check_assignments(feed).filter("reason IS NULL"), load_time
    )
    candidates = union_by_name(
        [
            existing.selectExpr("*", "segment_label AS from_label", "false AS is_new"),
            valid.selectExpr(
                "customer_id", *_ASSIGNMENT_COLUMNS, "feed_id", "true AS is_new"
            ),
        ]
    )
    return (
        candidates.groupBy("customer_id")
        .agg(
            F.max_by(
                F.struct(*_ASSIGNMENT_COLUMNS), F.struct("scored_at", "feed_id")
            ).alias("winner"),
            F.bool_and("is_new").alias("is_new"),
            F.max("from_label").alias("from_label"),
        )
        .select("customer_id", "winner.*", "is_new", "from_label")
    )


def merge_predictions(
    existing: DataFrame, feed: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert each customer's latest valid score and record the merge ``outcome``."""
    latest_scores = (
        fill_missing_scored_at(check_scores(feed).filter("reason IS NULL"), load_time)
        .groupBy("customer_id")
        .agg(
            F.max_by("churn_probability", F.struct("scored_at", "feed_id")).alias(
                "fresh"
            )
        )
    )
    outcome = """CASE
        WHEN was_stored IS NULL THEN 'inserted'
        WHEN fresh IS NULL OR fresh = churn_probability THEN 'kept'
        ELSE 'updated'
    END"""
    return (
        existing.selectExpr("customer_id", "churn_probability", "true AS was_stored")
        .join(latest_scores, "customer_id", "full")
        .selectExpr(
            "customer_id",
            "coalesce(fresh, churn_probability) AS churn_probability",
            f"{outcome} AS outcome",
        )
    )


def compute_segment_migration(merged: DataFrame, billing: DataFrame) -> DataFrame:
    """Aggregate customer count and MRR per label transition in the ``merge_segments`` output."""
    return (
        left_join_on_customer(merged, deduplicate_billing(billing))
        .groupBy("is_new", "from_label", F.col("segment_label").alias("to_label"))
        .agg(
            F.count("*").alias("n_customers"), money_sum("monthly_charges").alias("mrr")
        )
    )
