"""Maintain a change log of risk tiers, correcting it when a scoring run arrives late.

A score newer than the customer's latest stored score is compared with that score only. The full
history is read only for customers in a late run, and only rows changed by the batch are written.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_now
from holdfast.functions.risk import risk_tier
from holdfast.operators.feeds import fill_missing_scored_at
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordering import with_previous_value
from holdfast.session import checkpoint, run_concurrently
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import Draft, Store
from holdfast.streaming.runner import Pace, read_stream, run_stream

HISTORY_TABLE = KeyedTable("score_history", ("customer_id", "scored_at"))
LATEST_SCORES_TABLE = KeyedTable("latest_scores", ("customer_id",))
CHANGES_TABLE = KeyedTable("risk_tier_changes", ("customer_id", "scored_at"))

_SCORE_COLUMNS = ("scored_at", "feed_id", "churn_probability")
_IS_NO_CHANGE = "from_tier IS NULL OR from_tier = to_tier"


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return the most recently delivered score for each customer and scoring run.

    ``is_new`` marks scores from the current batch; ``was_stored`` marks runs that already had one.
    """
    last_delivered = F.max(F.struct("feed_id", "churn_probability", "is_new")).alias(
        "winner"
    )
    per_run = scores.groupBy(*HISTORY_TABLE.key).agg(
        last_delivered, F.expr("NOT bool_and(is_new) AS was_stored")
    )
    return per_run.select(*HISTORY_TABLE.key, "winner.*", "was_stored")


def get_affected_transitions(scores: DataFrame) -> DataFrame:
    """Return transitions to or from new scores that change the tier or may already be logged."""
    tiers = scores.withColumn("step", F.struct(risk_tier().alias("tier"), "is_new"))
    return (
        with_previous_value(tiers, "step", "scored_at", ["customer_id"])
        .selectExpr("*", "previous_step.tier AS from_tier", "step.tier AS to_tier")
        .filter(
            f"(is_new OR previous_step.is_new) AND (was_stored OR NOT ({_IS_NO_CHANGE}))"
        )
        .select(*CHANGES_TABLE.key, "from_tier", "to_tier", "churn_probability")
    )


def keep_tier_changes(
    spark: SparkSession,
    feed_path: str,
    target: str,
    load_time: datetime | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Insert, update or delete the tier changes affected by each batch and return the change log."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        valid_scores = batch.filter(
            F.col("customer_id").isNotNull() & risk_tier().isNotNull()
        )
        new_scores = fill_missing_scored_at(
            valid_scores, load_time or utc_now()
        ).select("customer_id", *_SCORE_COLUMNS)
        stored_dfs = (
            df.withColumn("is_new", F.lit(False)) for df in _context(draft, new_scores)
        )
        scores = union_by_name(
            [new_scores.withColumn("is_new", F.lit(True)), *stored_dfs]
        )
        scores = checkpoint(deduplicate_scores(scores))
        latest_scores = scores.groupBy("customer_id").agg(
            F.max(F.struct(*_SCORE_COLUMNS, "is_new")).alias("last")
        )

        def upsert_new_scores(table: KeyedTable, df: DataFrame) -> None:
            table.upsert(
                draft, df.filter("is_new").select("customer_id", *_SCORE_COLUMNS)
            )

        run_concurrently(
            spark,
            lambda: upsert_new_scores(HISTORY_TABLE, scores),
            lambda: upsert_new_scores(
                LATEST_SCORES_TABLE, latest_scores.select("customer_id", "last.*")
            ),
            lambda: CHANGES_TABLE.upsert(
                draft, get_affected_transitions(scores), withdraw_where=_IS_NO_CHANGE
            ),
        )

    store = Store(spark, target)
    feed_stream = read_stream(spark, feed_path, "scoring_feed", pace)
    run_stream(CHANGES_TABLE.name, feed_stream, store, process_batch, pace)
    return CHANGES_TABLE.read(store)


def _context(draft: Draft, new_scores: DataFrame) -> list[DataFrame]:
    """Return the stored scores that may be adjacent to the new scores in time order."""
    if LATEST_SCORES_TABLE.name not in draft:
        return []
    latest_scores = checkpoint(LATEST_SCORES_TABLE.rows_for(draft, new_scores))
    latest_timestamps = latest_scores.selectExpr(
        "customer_id", "scored_at AS latest_at"
    )
    late_scores = lookup_join(
        new_scores, latest_timestamps, ["customer_id"], "feed_id"
    ).filter("scored_at <= latest_at")
    return [latest_scores, HISTORY_TABLE.rows_for(draft, late_scores)]
