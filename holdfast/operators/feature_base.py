"""Aggregate the warehouse tables into one labelled feature row per customer.

Every activity table is aggregated to one row per customer before any join. The joins are therefore
one-to-one, reuse the partitioning of the aggregations, and cannot be skewed.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import churned_by, day, calendar_months_between
from holdfast.functions.numbers import millionths, micros_to_dollars
from holdfast.operators import activity
from holdfast.operators.joins import left_join_on_customer, full_join_rollups
from holdfast.operators.reshaping import explode_expressions

Tables = Mapping[str, DataFrame]

VIEW_NAME = "churn_feature_base"
SIGNAL_TABLES = ("customers", "support_tickets", "login_sessions", "nps_responses")
FEATURE_TABLES = (*SIGNAL_TABLES, "billing", "customer_transactions")
COUNT_COLUMNS = (
    "num_support_calls",
    "support_escalations",
    "num_logins_30d",
    "num_transactions_90d",
)

_BILLING_COLUMNS = ("monthly_charges", "total_charges", "contract_months_remaining")
_VIEW_COLUMNS = (
    "customer_id",
    "acquisition_channel",
    "contract_type",
    "payment_method",
    "internet_service",
    "customer_segment",
    "region",
    "tenure_months",
    *_BILLING_COLUMNS,
    "num_support_calls",
    "support_escalations",
    "num_logins_30d",
    "avg_session_duration_mins",
    "last_activity_at",
    "days_since_last_activity",
    "num_transactions_90d",
    "total_spend_90d",
    "nps_score",
    "churned",
)


def with_tenure_and_churn_label(customers: DataFrame, as_of: date) -> DataFrame:
    """Add ``tenure_months`` and the ``churned`` label, evaluated at the ``as_of`` date."""
    as_of_col = day(as_of)
    return customers.withColumns(
        {
            "tenure_months": calendar_months_between("created_at", as_of_col),
            "churned": churned_by(as_of_col),
        }
    )


def deduplicate_billing(billing: DataFrame) -> DataFrame:
    """Return one billing row per customer. A customer's rows are duplicates, so any one is valid."""
    return activity.aggregate_by_customer(billing, _billing_agg_exprs())


def build_account_features(
    customers: DataFrame, billing: DataFrame, as_of: date
) -> DataFrame:
    """Build the feature base columns that do not depend on an activity table."""
    return left_join_on_customer(
        with_tenure_and_churn_label(customers, as_of), deduplicate_billing(billing)
    )


def build_signal_base(tables: Tables, as_of: date) -> DataFrame:
    """Build the feature base columns used by the churn risk signals."""
    return left_join_on_customer(
        with_tenure_and_churn_label(tables["customers"], as_of),
        full_join_rollups(_build_signal_rollups(tables, as_of)),
    )


def build_feature_base(tables: Tables, as_of: date) -> DataFrame:
    """Build one row per customer. Without activity, counts are 0 and sums and means are null."""
    transaction_rollup = activity.transaction_activity(
        tables["customer_transactions"], as_of
    )
    joined = left_join_on_customer(
        build_account_features(tables["customers"], tables["billing"], as_of),
        full_join_rollups([*_build_signal_rollups(tables, as_of), transaction_rollup]),
    )
    return joined.select(*_VIEW_COLUMNS).fillna(0, COUNT_COLUMNS)


def publish_view(base: DataFrame) -> DataFrame:
    """Make ``base`` the view ``churn_feature_base`` for SQL users, replacing an earlier one."""
    base.createOrReplaceTempView(VIEW_NAME)
    return base


def legacy_feature_base(tables: Tables, as_of: date) -> DataFrame:
    """Reproduce the results of the legacy view, which joins all tables before aggregating.

    That join fans out each row once per combination of the customer's rows in the other tables,
    and includes only the last 30 days of sessions, with no upper date bound. Multiplying by the row
    counts gives the same values without materializing the fan-out. Counts that overflow 64 bits
    are null.
    """
    as_of_col = day(as_of)
    sessions = activity.filter_recent(
        tables["login_sessions"], as_of_col, activity.LOGIN_WINDOW_DAYS
    )
    transactions = activity.filter_recent(
        tables["customer_transactions"], as_of_col, activity.SPEND_WINDOW_DAYS
    )
    spend = F.sum(millionths("amount")).alias("spend_millionths")
    rollup_specs = {
        "billing_rows": (tables["billing"], _billing_agg_exprs()),
        "ticket_rows": (tables["support_tickets"], activity.support_metrics()),
        "session_rows": (sessions, activity.login_metrics(F.lit(True))),
        "transaction_rows": (transactions, [*activity.transaction_metrics(), spend]),
        "response_rows": (tables["nps_responses"], activity.nps_metrics()),
    }
    rollups = [
        activity.aggregate_by_customer(df, [*agg_exprs, F.count("*").alias(count_col)])
        for count_col, (df, agg_exprs) in rollup_specs.items()
    ]

    def apply_fan_out(metric: str, source_count_col: str) -> Column:
        return reduce(
            F.try_multiply,
            [count_col for count_col in rollup_specs if count_col != source_count_col],
            F.col(metric),
        )

    legacy_metrics = {
        "num_support_calls": apply_fan_out("num_support_calls", "ticket_rows"),
        "support_escalations": apply_fan_out("support_escalations", "ticket_rows"),
        "num_transactions_90d": apply_fan_out(
            "num_transactions_90d", "transaction_rows"
        ),
        "total_spend_90d": micros_to_dollars(
            apply_fan_out("spend_millionths", "transaction_rows")
        ),
        "days_since_last_activity": activity.days_since_last_activity(as_of_col),
    }
    return (
        left_join_on_customer(
            with_tenure_and_churn_label(tables["customers"], as_of),
            full_join_rollups(rollups),
        )
        .fillna(dict.fromkeys(COUNT_COLUMNS, 0) | dict.fromkeys(rollup_specs, 1))
        .withColumns(legacy_metrics)
        .select(*_VIEW_COLUMNS)
    )


def reconcile_features(base: DataFrame, legacy: DataFrame) -> DataFrame:
    """Count the customers whose values differ between two feature tables, per numeric column."""
    numeric_cols = [
        name for name, dtype in base.dtypes if dtype in ("int", "bigint", "double")
    ]
    value_pairs = [
        f"""struct('{name}' AS column_name, double(base.{name}) AS base_value,
                   double(legacy.{name}) AS legacy_value)""" for name in numeric_cols
    ]
    abs_diff = "abs(legacy_value - base_value)"
    is_match = f"base_value <=> legacy_value OR {abs_diff} <= 1e-9 * abs(base_value)"
    return (
        explode_expressions(
            base.alias("base").join(legacy.alias("legacy"), "customer_id"),
            [],
            value_pairs,
        )
        .select("value.*")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_customers"),
            F.expr(f"count_if(({is_match}) IS NOT TRUE) AS n_different"),
            F.expr(f"max(if({is_match}, 0, {abs_diff})) AS largest_difference"),
        )
    )


def _build_signal_rollups(tables: Tables, as_of: date) -> list[DataFrame]:
    return [
        activity.support_activity(tables["support_tickets"]),
        activity.login_activity(tables["login_sessions"], as_of),
        activity.nps_average(tables["nps_responses"]),
    ]


def _billing_agg_exprs() -> list[Column]:
    return [F.max(name).alias(name) for name in _BILLING_COLUMNS]
