"""Count daily logins and active customers per segment, quarantining very late sessions.

Lateness is determined by each row's ``created_at`` and ``loaded_at``. A watermark would also drop
rows based on arrival order, and deduplicating without one would keep every login in memory
indefinitely. Logins are therefore stored in a date-partitioned log. Each batch reads only its
affected dates from the log, once, and appends the new logins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import day
from holdfast.operators.daily_activity import (
    DAY_KEY,
    LOGIN_KEY,
    dated,
    get_affected_dates,
)
from holdfast.operators.joins import (
    lookup_join,
    filter_to_batch_customers,
    union_by_name,
)
from holdfast.session import checkpoint, run_concurrently
from holdfast.sources.dated_log import DatePartitionedLog
from holdfast.sources.keyed_table import KeyedTable, append_with_compaction
from holdfast.sources.store import Draft, Store
from holdfast.sources.tables import read_table
from holdfast.streaming.runner import Pace, read_stream, run_stream

ALLOWED_LATENESS_DAYS = 7

ENGAGEMENT_TABLE = KeyedTable("daily_engagement", ("activity_date",))
LOGINS_LOG = DatePartitionedLog("daily_engagement_logins")
LATE_SESSIONS = "late_sessions"

_IS_LATE = f"loaded_at > created_at + INTERVAL {ALLOWED_LATENESS_DAYS} DAYS"


def classify_logins(sessions: DataFrame, counted_logins: DataFrame | None) -> DataFrame:
    """Return one row per login in the batch or log, flagged as already counted, new or late-only."""
    login_dfs = [
        sessions.selectExpr(
            *LOGIN_KEY, "customer_segment", "is_late", "false AS is_counted"
        )
    ]
    if counted_logins is not None:
        login_dfs.append(counted_logins.selectExpr(*LOGIN_KEY, "true AS is_counted"))
    return (
        union_by_name(login_dfs)
        .groupBy(*LOGIN_KEY)
        .agg(
            F.expr("max(customer_segment) AS customer_segment"),
            F.expr("bool_or(is_counted) AS is_counted"),
            F.expr("count_if(NOT is_late) > 0 AND NOT bool_or(is_counted) AS is_new"),
            F.expr("count_if(is_late) AS n_late_rows"),
        )
    )


def update_engagement_counts(
    stored_counts: DataFrame | None, logins: DataFrame
) -> DataFrame:
    """Add each day's new logins, newly active customers and late rows to the stored counts."""
    deltas = (
        logins.groupBy(*DAY_KEY)
        .agg(
            F.expr("max(customer_segment) AS customer_segment"),
            F.expr("count_if(is_new) AS n_logins"),
            F.expr(
                "bigint(bool_or(is_new) AND NOT bool_or(is_counted)) AS n_active_customers"
            ),
            F.expr("sum(n_late_rows) AS n_late_rows"),
        )
        .filter("n_logins + n_late_rows > 0")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_logins", "n_active_customers", "n_late_rows")
    ]
    combined = (
        deltas if stored_counts is None else union_by_name([deltas, stored_counts])
    )
    return combined.groupBy("activity_date", "customer_segment").agg(*sum_exprs)


def keep_daily_engagement(
    spark: SparkSession,
    sessions_path: str,
    warehouse: str,
    target: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update and return the daily engagement table for the warehouse's customers."""
    customers = read_table(spark, warehouse, "customers").select(
        "customer_id", "customer_segment"
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch_customers = checkpoint(
            filter_to_batch_customers(customers, batch, "customer_id")
        )
        sessions = lookup_join(
            dated(batch), batch_customers, ["customer_id"], "session_id, loaded_at"
        )
        sessions = checkpoint(
            sessions.withColumn("is_late", F.expr(f"({_IS_LATE}) IS TRUE"))
        )
        affected_dates = get_affected_dates(sessions)
        counted_logins = stored_counts = None
        if ENGAGEMENT_TABLE.name in draft:
            counted_logins = filter_to_batch_customers(
                LOGINS_LOG.read_days(draft, affected_dates),
                batch_customers,
                "session_id",
            )
            stored_counts = ENGAGEMENT_TABLE.read(draft).filter(
                F.col("activity_date").isin([*map(day, affected_dates)])
            )
        logins = checkpoint(classify_logins(sessions, counted_logins))
        new_logins = logins.filter("is_new").select(*LOGIN_KEY)
        late_sessions = sessions.filter("is_late").drop("is_late", "customer_segment")
        run_concurrently(
            spark,
            lambda: LOGINS_LOG.append(
                draft, new_logins, get_affected_dates(new_logins)
            ),
            lambda: append_with_compaction(
                draft, LATE_SESSIONS, late_sessions, ["activity_date"]
            ),
            lambda: ENGAGEMENT_TABLE.upsert(
                draft, update_engagement_counts(stored_counts, logins)
            ),
        )

    store = Store(spark, target)
    sessions = read_stream(spark, sessions_path, "login_sessions", pace)
    run_stream(ENGAGEMENT_TABLE.name, sessions, store, process_batch, pace)
    return ENGAGEMENT_TABLE.read(store)
