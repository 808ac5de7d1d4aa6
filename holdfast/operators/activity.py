"""Rollups of the activity tables: support tickets, logins, transactions and NPS responses.

Each rollup is a plain aggregation, so map-side partial aggregation prevents shuffle skew even when
one customer has a third of all rows. Distinct sessions are shuffled by customer *and* session,
which also distributes such a hot key across partitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import day, start_of_day
from holdfast.functions.numbers import money_sum
from holdfast.operators.joins import union_by_name

LOGIN_WINDOW_DAYS = 30
SPEND_WINDOW_DAYS = 90

# 2^14 registers: a standard error of 0.8% for 16 kB per sketch.
DISTINCT_SKETCH_BITS = 14


def created_through(as_of: Column) -> Column:
    """True for rows created no later than the end of the day ``as_of``."""
    return F.col("created_at") < start_of_day(as_of, 1)


def created_within(as_of: Column, days: int) -> Column:
    """True for rows created from the start of the day ``days`` before ``as_of`` onwards."""
    return F.col("created_at") >= start_of_day(as_of, -days)


def prune_partitions_before(
    df: DataFrame, partition_column: str, start_date: Column
) -> DataFrame:
    """Prune partitions before ``start_date``, if ``df`` has the given date partition column."""
    return (
        df.filter(F.col(partition_column) >= start_date)
        if partition_column in df.columns
        else df
    )


def filter_recent(df: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Keep the rows that satisfy ``created_within``, pruning partitions where possible."""
    pruned_df = prune_partitions_before(df, "created_date", F.date_sub(as_of, days))
    return pruned_df.filter(created_within(as_of, days))


def support_metrics() -> list[Column]:
    """Count tickets (duplicates included) and escalations; null ``escalated`` counts as false."""
    return [
        F.count("*").alias("num_support_calls"),
        F.count_if("escalated").alias("support_escalations"),
    ]


def login_metrics(is_recent: Column) -> list[Column]:
    """Aggregate engagement over recent sessions, and the last activity time over all sessions."""
    return [
        F.count_distinct(F.when(is_recent, F.col("session_id"))).alias(
            "num_logins_30d"
        ),
        F.avg(F.when(is_recent, F.col("session_duration_mins"))).alias(
            "avg_session_duration_mins"
        ),
        F.max("created_at").alias("last_activity_at"),
    ]


def transaction_metrics() -> list[Column]:
    """Count and sum transactions. The count includes refunds and rows with a null amount."""
    return [
        F.count("*").alias("num_transactions_90d"),
        money_sum("amount").alias("total_spend_90d"),
    ]


def nps_metrics() -> list[Column]:
    return [F.avg("score").alias("nps_score")]


def days_since_last_activity(as_of: Column) -> Column:
    """Count calendar days since ``last_activity_at``; null if the customer has never logged in."""
    return F.datediff(as_of, "last_activity_at").cast("bigint")


def aggregate_by_customer(activity: DataFrame, metrics: list[Column]) -> DataFrame:
    """Aggregate by customer, excluding rows with a null ``customer_id``."""
    return (
        activity.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(*metrics)
    )


def support_activity(tickets: DataFrame) -> DataFrame:
    """Count each customer's support calls and escalations over all history."""
    return aggregate_by_customer(tickets, support_metrics())


def login_activity(
    sessions: DataFrame, as_of: date, days: int = LOGIN_WINDOW_DAYS
) -> DataFrame:
    """Compute each customer's recent login metrics and the days since their last login."""
    as_of_col = day(as_of)
    metrics = login_metrics(created_within(as_of_col, days))
    return aggregate_by_customer(
        sessions.filter(created_through(as_of_col)), metrics
    ).withColumn("days_since_last_activity", days_since_last_activity(as_of_col))


def transaction_activity(
    transactions: DataFrame, as_of: date, days: int = SPEND_WINDOW_DAYS
) -> DataFrame:
    """Count and sum each customer's recent transactions; refunds reduce the sum."""
    as_of_col = day(as_of)
    recent_df = filter_recent(transactions, as_of_col, days).filter(
        created_through(as_of_col)
    )
    return aggregate_by_customer(recent_df, transaction_metrics())


def nps_average(responses: DataFrame) -> DataFrame:
    """Average each customer's NPS scores over all history."""
    return aggregate_by_customer(responses, nps_metrics())


def rolling_active_customers(
    sessions: DataFrame, start_date: date, end_date: date, days: int = LOGIN_WINDOW_DAYS
) -> DataFrame:
    """Estimate the distinct customers and logins in each day's rolling engagement window.

    Sessions are scanned once into two HyperLogLog sketches per day. Only the sketches are copied
    into the overlapping windows, so the shuffle does not grow with the number of sessions.
    """
    start, end = day(start_date), day(end_date)
    daily_sketches = (
        filter_recent(sessions, start, days)
        .filter(F.col("customer_id").isNotNull() & created_through(end))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
                "customers"
            ),
            F.hll_sketch_agg("session_id", DISTINCT_SKETCH_BITS).alias("logins"),
        )
    )
    window_end_dates = F.sequence(
        F.greatest("day", start), F.least(F.date_add("day", days), end)
    )
    date_spine = sessions.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.sequence(start, end)).alias("as_of_date")
    )
    return (
        union_by_name(
            [
                daily_sketches.withColumn("as_of_date", F.explode(window_end_dates)),
                date_spine,
            ]
        )
        .groupBy("as_of_date")
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers", True)).alias(
                "active_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("logins", True)).alias("n_logins"),
        )
        .orderBy("as_of_date")
    )
