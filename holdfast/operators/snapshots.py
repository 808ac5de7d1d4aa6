"""Point-in-time snapshots of activity features and the churn label as of past dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import churned_by, day, calendar_months_between
from holdfast.functions.numbers import millionths, micros_to_dollars
from holdfast.operators import activity
from holdfast.operators.activity import aggregate_by_customer
from holdfast.operators.feature_base import COUNT_COLUMNS, SIGNAL_TABLES, Tables
from holdfast.operators.joins import left_join_on_customer
from holdfast.schemas import CATEGORICAL_COLUMNS
from holdfast.session import materialize

SNAPSHOT_TABLES = (*SIGNAL_TABLES, "customer_transactions")
SNAPSHOT_FEATURES = (
    "tenure_months",
    "num_support_calls",
    "support_escalations",
    "num_logins_30d",
    "avg_session_duration_mins",
    "days_since_last_activity",
    "num_transactions_90d",
    "total_spend_90d",
    "nps_score",
)


def get_previous_month_ends(as_of: date, count: int) -> list[date]:
    """Return the last day of each of the ``count`` months before ``as_of``'s month, oldest first."""
    month_ends = []
    for _ in range(count):
        as_of = as_of.replace(day=1) - timedelta(days=1)
        month_ends.append(as_of)
    return month_ends[::-1]


def feature_snapshots(
    tables: Tables,
    dates: Sequence[date],
    extra_cols: Sequence[str] = (),
    with_undated: bool = False,
) -> DataFrame:
    """Return one row per date and customer signed up by then, ignoring records created later.

    All dates share the same scans, shuffles and joins: each customer stays a single row, with an
    array per metric, until the final explode. ``extra_cols`` adds columns from ``customers``.
    ``with_undated`` includes customers whose sign-up date is unknown, with a null tenure.
    """
    dates = sorted(set(dates))
    rollups = _build_snapshot_rollups(tables, dates)
    metric_cols = [
        name for rollup in rollups for name in rollup.columns if name != "customer_id"
    ]
    snapshot_date = F.col("snapshot_date")
    derived_cols = {
        "tenure_months": calendar_months_between("created_at", snapshot_date),
        "days_since_last_activity": activity.days_since_last_activity(snapshot_date),
        "total_spend_90d": micros_to_dollars(F.col("spend_millionths")),
        "churned": churned_by(snapshot_date),
    }
    return (
        left_join_on_customer(tables["customers"], *rollups)
        .select(
            "*", F.posexplode(F.array(*map(day, dates))).alias("nth", "snapshot_date")
        )
        .filter(
            F.coalesce(activity.created_through(snapshot_date), F.lit(with_undated))
        )
        .withColumns({name: F.expr(f"{name}[nth]") for name in metric_cols})
        .withColumns(derived_cols)
        .select(
            "snapshot_date", "customer_id", *SNAPSHOT_FEATURES, "churned", *extra_cols
        )
        .fillna(0, COUNT_COLUMNS)
    )


def build_labelled_snapshots(
    tables: Tables, dates: Sequence[date], horizon_days: int, with_undated: bool = False
) -> list[DataFrame]:
    """Return each date's active customers, labelled ``churned`` if they left within the horizon.

    All dates are computed in one pass and materialized, since training reads them repeatedly.
    """
    examples = materialize(
        feature_snapshots(
            tables, dates, [*CATEGORICAL_COLUMNS, "churned_at"], with_undated
        )
        .filter("churned = 0")
        .withColumn("churned", churned_by(F.date_add("snapshot_date", horizon_days)))
        .drop("churned_at"),
        "examples",
    )
    return [examples.filter(F.col("snapshot_date") == day(as_of)) for as_of in dates]


def _build_snapshot_rollups(tables: Tables, dates: Sequence[date]) -> list[DataFrame]:
    def build_aggs(**templates: str) -> list[Column]:
        return [
            _per_date_array(dates, template).alias(name)
            for name, template in templates.items()
        ]

    sessions = tables["login_sessions"]
    first_date = day(dates[0])
    in_any_window = " OR ".join(
        _created_filter_sql(as_of, activity.LOGIN_WINDOW_DAYS) for as_of in dates
    )
    logins = (
        activity.filter_recent(sessions, first_date, activity.LOGIN_WINDOW_DAYS)
        .filter(in_any_window)
        .groupBy("customer_id", "session_id")
        .agg(*build_aggs(in_window="bool_or({in_login_window})"))
    )
    transactions = activity.filter_recent(
        tables["customer_transactions"], first_date, activity.SPEND_WINDOW_DAYS
    )
    support_aggs = build_aggs(
        num_support_calls="count_if({known})",
        support_escalations="count_if({known} AND escalated)",
    )
    engagement_aggs = build_aggs(
        avg_session_duration_mins="avg(if({in_login_window}, session_duration_mins, NULL))",
        last_activity_at="max(if({known}, created_at, NULL))",
    )
    spend_aggs = build_aggs(
        num_transactions_90d="count_if({in_spend_window})",
        spend_millionths="sum(if({in_spend_window}, millionths, NULL))",
    )
    return [
        aggregate_by_customer(
            tables["nps_responses"],
            build_aggs(nps_score="avg(if({known}, score, NULL))"),
        ),
        aggregate_by_customer(
            logins, build_aggs(num_logins_30d="count_if(in_window[{nth}])")
        ),
        aggregate_by_customer(tables["support_tickets"], support_aggs),
        aggregate_by_customer(sessions, engagement_aggs),
        aggregate_by_customer(
            transactions.withColumn("millionths", millionths("amount")), spend_aggs
        ),
    ]


def _per_date_array(dates: Sequence[date], template: str) -> Column:
    """Build an array column by rendering the SQL ``template`` with each date's index and filters."""
    exprs = (
        template.format(
            nth=index,
            known=_created_filter_sql(as_of),
            in_login_window=_created_filter_sql(as_of, activity.LOGIN_WINDOW_DAYS),
            in_spend_window=_created_filter_sql(as_of, activity.SPEND_WINDOW_DAYS),
        )
        for index, as_of in enumerate(dates)
    )
    return F.expr(f"array({', '.join(exprs)})")


def _created_filter_sql(as_of: date, window_days: int | None = None) -> str:
    upper_bound = f"created_at < TIMESTAMP_NTZ '{as_of + timedelta(days=1)}'"
    if window_days is None:
        return upper_bound
    return f"({upper_bound} AND created_at >= TIMESTAMP_NTZ '{as_of - timedelta(days=window_days)}')"
