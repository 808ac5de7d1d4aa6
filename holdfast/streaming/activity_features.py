"""Incrementally maintain per-customer login and spend features from session and transaction streams.

Each row of a micro-batch is mapped to partial sums without a shuffle. The partials are appended to
a date-partitioned log, regardless of their date, and added to their customers' features; only each
task's per-customer totals and the recent session ids are shuffled. When the as-of date changes, the
windows are recomputed from the relevant days of the log, so no session or transaction is read
twice. The query uses no Spark state and no watermark, because late rows must always be counted.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import day, utc_now
from holdfast.functions.numbers import millionths, micros_to_dollars
from holdfast.operators.activity import LOGIN_WINDOW_DAYS, SPEND_WINDOW_DAYS
from holdfast.operators.daily_activity import LOGIN_KEY, dated, get_affected_dates
from holdfast.operators.joins import filter_to_batch_customers, union_by_name
from holdfast.session import checkpoint, run_concurrently
from holdfast.sources.dated_log import DatePartitionedLog
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import Draft, Store
from holdfast.streaming.runner import Pace, read_stream, run_stream

FEATURES_TABLE = KeyedTable("activity_features", ("customer_id",))
TOTALS_TABLE = KeyedTable("activity_totals", ("customer_id",))
PARTIALS_LOG = DatePartitionedLog("activity_partials", period_days=7, gather=False)

_AS_OF_KEY = "activity_summed_on"
_SUM_COLUMNS = ("mins", "n_timed", "n_transactions", "spend_millionths")


def compute_daily_partials(events: DataFrame) -> DataFrame:
    """Map each unioned session or transaction row to partial sums for its customer and date.

    Few rows share a customer, date and session, so pre-aggregating would not be worth the shuffle.
    """
    return dated(events).select(
        *LOGIN_KEY,
        F.col("session_duration_mins").alias("mins"),
        F.expr("bigint(session_duration_mins IS NOT NULL) AS n_timed"),
        F.expr("bigint(is_session IS NULL) AS n_transactions"),
        millionths("amount").alias("spend_millionths"),
        F.expr("if(is_session, created_at, NULL) AS last_activity_at"),
    )


def compute_window_totals(
    partials: DataFrame,
    as_of: date,
    previous_totals: DataFrame | None,
    counted_sessions: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``partials`` over the windows ending on ``as_of`` and add ``previous_totals``.

    Sessions in ``counted_sessions`` are already included in the previous login counts.
    """
    partials_to_date = partials.withColumn(
        "age", F.datediff(day(as_of), "activity_date")
    ).filter("age >= 0")
    windows = zip(_SUM_COLUMNS, [LOGIN_WINDOW_DAYS] * 2 + [SPEND_WINDOW_DAYS] * 2)
    window_exprs = [
        f"if(age <= {days}, {name}, NULL) AS {name}" for name, days in windows
    ]
    recent_sessions = partials_to_date.filter(
        f"age <= {LOGIN_WINDOW_DAYS} AND session_id IS NOT NULL"
    )
    deltas = [
        partials_to_date.selectExpr("customer_id", "last_activity_at", *window_exprs),
        _get_new_logins(recent_sessions, counted_sessions).selectExpr(
            "customer_id", "1L AS n_logins"
        ),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "n_logins")]
    by_customer = union_by_name(
        deltas if previous_totals is None else [*deltas, previous_totals]
    ).groupBy("customer_id")
    return by_customer.agg(
        *sum_exprs, F.max("last_activity_at").alias("last_activity_at")
    )


def derive_activity_features(totals: DataFrame) -> DataFrame:
    return totals.select(
        "customer_id",
        F.zeroifnull("n_logins").alias("num_logins_30d"),
        F.try_divide("mins", "n_timed").alias("avg_session_duration_mins"),
        "last_activity_at",
        F.zeroifnull("n_transactions").alias("num_transactions_90d"),
        micros_to_dollars(F.col("spend_millionths")).alias("total_spend_90d"),
    )


def keep_activity_features(
    spark: SparkSession,
    sessions_path: str,
    transactions_path: str,
    target: str,
    as_of: date | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert features for the customers affected by each batch and return the feature table.

    ``as_of`` defaults to the current UTC date. An existing target can be resumed with any other date.
    """

    def get_report_date() -> date:
        return as_of or utc_now().date()

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        report_date = get_report_date()
        partials = checkpoint(compute_daily_partials(batch))
        affected_dates = get_affected_dates(partials)
        append_partials = partial(PARTIALS_LOG.append, draft, partials, affected_dates)
        if draft.notes.setdefault(_AS_OF_KEY, str(report_date)) != str(report_date):
            append_partials()
            _recompute_windows(draft, report_date, affected_dates)
            return
        counted_sessions = PARTIALS_LOG.read_days(
            draft, _get_window_dates(report_date, LOGIN_WINDOW_DAYS)
        )
        if counted_sessions is not None:
            counted_sessions = filter_to_batch_customers(
                counted_sessions, partials, "session_id"
            )
        totals = compute_window_totals(
            partials,
            report_date,
            TOTALS_TABLE.rows_for(draft, partials),
            counted_sessions,
        )
        run_concurrently(
            spark, append_partials, lambda: _upsert_totals_and_features(draft, totals)
        )

    sessions = read_stream(spark, sessions_path, "login_sessions", pace)
    transactions = read_stream(spark, transactions_path, "customer_transactions", pace)
    events = union_by_name(
        [sessions.selectExpr("*", "true AS is_session"), transactions]
    )
    store = Store(spark, target)
    run_stream(FEATURES_TABLE.name, events, store, process_batch, pace)
    if store.notes[_AS_OF_KEY] != str(get_report_date()):
        with store.update() as draft:
            _recompute_windows(draft, get_report_date())
    return FEATURES_TABLE.read(store)


def _get_new_logins(
    sessions: DataFrame, counted_sessions: DataFrame | None
) -> DataFrame:
    """Return the distinct sessions that are not in ``counted_sessions``.

    Unlike an anti-join, grouping lets each task deduplicate sessions before the shuffle.
    """
    key_columns = ("customer_id", "session_id")
    if counted_sessions is None:
        return sessions.select(*key_columns).distinct()
    flagged_dfs = [
        sessions.selectExpr(*key_columns, "0 AS counted"),
        counted_sessions.selectExpr(*key_columns, "1 AS counted"),
    ]
    by_login = (
        union_by_name(flagged_dfs)
        .groupBy(*key_columns)
        .agg(F.max("counted").alias("counted"))
    )
    return by_login.filter("counted = 0").select(*key_columns)


def _recompute_windows(
    draft: Draft, as_of: date, appended_dates: Collection[date] = ()
) -> None:
    """Recompute every customer's window totals for a new as-of date.

    When the date advances, the stored totals supply the last activity before the dates being read.
    """
    previous_as_of, draft.notes[_AS_OF_KEY] = date.fromisoformat(
        draft.notes[_AS_OF_KEY]
    ), str(as_of)
    dates_to_read, previous_totals = {
        log_date for log_date in PARTIALS_LOG.days(draft) if log_date <= as_of
    }, None
    if previous_as_of < as_of:
        unprocessed_dates = (
            log_date for log_date in dates_to_read if log_date > previous_as_of
        )
        dates_to_read = {
            *unprocessed_dates,
            *appended_dates,
            *_get_window_dates(as_of, SPEND_WINDOW_DAYS),
        }
        previous_totals = TOTALS_TABLE.read(draft).select(
            "customer_id", "last_activity_at"
        )
    totals = compute_window_totals(
        PARTIALS_LOG.read_days(draft, dates_to_read), as_of, previous_totals
    )
    draft.retire(TOTALS_TABLE.name, FEATURES_TABLE.name)
    _upsert_totals_and_features(draft, totals)


def _upsert_totals_and_features(draft: Draft, totals: DataFrame) -> None:
    FEATURES_TABLE.upsert(
        draft, derive_activity_features(TOTALS_TABLE.upsert(draft, totals))
    )


def _get_window_dates(as_of: date, n_days: int) -> set[date]:
    return {as_of - timedelta(days=offset) for offset in range(n_days + 1)}
