"""Jobs that upsert a scoring feed into the warehouse's keyed tables.

A table and its quarantine table are published atomically, so an interrupted load changes neither.
If the target lacks the table, it is initialized from the source's copy, or else starts empty.
Source and target may be the same directory. A rejected row stays quarantined until its ``feed_id``
is redelivered.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import utc_now
from holdfast.operators import feeds
from holdfast.plans.modelling import PREDICTIONS, SEGMENTS
from holdfast.schemas import TABLE_SCHEMAS
from holdfast.sources.store import Store
from holdfast.sources.tables import empty_table, find_source_with_table, read_table


def load_segments(
    spark: SparkSession, source: str, target: str, load_time: datetime | None = None
) -> DataFrame:
    """Upsert the feed's segment assignments. Late-arriving rows never overwrite newer ones."""

    def merge(existing: DataFrame, feed: DataFrame) -> DataFrame:
        return feeds.merge_segments(existing, feed, load_time or utc_now()).select(
            *TABLE_SCHEMAS[SEGMENTS]
        )

    return _load_feed(spark, source, target, SEGMENTS, feeds.check_assignments, merge)


def load_predictions(
    spark: SparkSession, source: str, target: str, load_time: datetime | None = None
) -> DataFrame:
    """Upsert the feed's scores, recording each customer's merge result in ``outcome``."""

    def merge(existing: DataFrame, feed: DataFrame) -> DataFrame:
        return feeds.merge_predictions(existing, feed, load_time or utc_now())

    return _load_feed(spark, source, target, PREDICTIONS, feeds.check_scores, merge)


def _load_feed(
    spark: SparkSession,
    source: str,
    target: str,
    table: str,
    validate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    store = Store(spark, target)
    with store.update() as draft:
        feed = read_table(spark, source, "scoring_feed")
        table_source = find_source_with_table(spark, table, target, source)
        existing = (
            read_table(spark, table_source, table)
            if table_source
            else empty_table(spark, table)
        )
        quarantine_table, rejected = f"{table}_rejected", validate(feed).filter(
            "reason IS NOT NULL"
        )
        if quarantine_table in draft:
            rejected = rejected.unionByName(
                draft.read(quarantine_table).join(feed, "feed_id", "anti")
            )
        draft.replace_all({table: merge(existing, feed), quarantine_table: rejected})
    return store.read(table)
