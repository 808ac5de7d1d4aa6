"""Incremental aggregation of the per-customer daily activity table.

Every metric except distinct logins can be merged directly across loads. A session may reappear in
a later load, so logins that have already been counted are tracked in a separate ledger table for
deduplication.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import millionths, micros_to_dollars
from holdfast.operators.joins import union_by_name

DAY_KEY = ("customer_id", "activity_date")
LOGIN_KEY = (*DAY_KEY, "session_id")


def dated(activity: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id`` or ``created_at``, and add ``activity_date``."""
    valid_df = activity.filter("customer_id IS NOT NULL AND created_at IS NOT NULL")
    return valid_df.withColumn("activity_date", F.to_date("created_at"))


def get_affected_dates(*dfs: DataFrame) -> list[date]:
    """Return the sorted, distinct ``activity_date`` values across the given DataFrames."""
    dates_df = union_by_name(df.select("activity_date") for df in dfs).distinct()
    return sorted(row.activity_date for row in dates_df.collect())


def find_new_logins(sessions: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return the distinct logins in the dated sessions that are not yet in the ledger."""
    logins = sessions.select(*LOGIN_KEY).distinct()
    return (
        logins if ledger is None else logins.join(ledger, list(LOGIN_KEY), "left_anti")
    )


def add_load(
    existing_df: DataFrame | None,
    new_logins: DataFrame,
    sessions: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Merge an incremental load of dated rows into the existing daily aggregates.

    The unrounded spend is also stored, so errors from rounding to cents do not accumulate.
    """
    last_loaded_sql = "loaded_at AS last_loaded_at"
    increments = [
        new_logins.selectExpr(*DAY_KEY, "1L AS n_logins"),
        sessions.selectExpr(
            *DAY_KEY, "session_duration_mins AS session_mins", last_loaded_sql
        ),
        transactions.withColumn("spend_millionths", millionths("amount")).selectExpr(
            *DAY_KEY, "1L AS n_transactions", "spend_millionths", last_loaded_sql
        ),
    ]
    return (
        union_by_name(increments if existing_df is None else [*increments, existing_df])
        .groupBy(*DAY_KEY)
        .agg(
            F.zeroifnull(F.sum("n_logins")).alias("n_logins"),
            F.sum("session_mins").alias("session_mins"),
            F.zeroifnull(F.sum("n_transactions")).alias("n_transactions"),
            micros_to_dollars(F.sum("spend_millionths")).alias("spend"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.sum("spend_millionths").alias("spend_millionths"),
        )
    )
