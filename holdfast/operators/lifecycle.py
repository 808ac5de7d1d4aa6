"""Churn over time: monthly rates, cohort retention, survival analysis and pre-churn engagement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.dates import (
    churned_by,
    day,
    start_of_day,
    calendar_months_between,
)
from holdfast.operators.activity import created_through
from holdfast.operators.feature_base import deduplicate_billing
from holdfast.operators.joins import left_join_on_customer, lookup_join, union_by_name
from holdfast.session import checkpoint

WEEKS_BEFORE_CHURN = 12
VALUE_HORIZON_MONTHS = 24

_HAS_PLAUSIBLE_DATES = (
    "created_at IS NOT NULL AND (churned_at IS NULL OR churned_at >= created_at)"
)


def compute_monthly_churn_rate(
    customers: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return opening, new, churned and closing counts and churn rate per month and contract type.

    Customers are pre-aggregated by sign-up month and churn month, so only the aggregated counts
    are exploded across ``months``.
    """
    cohorts = customers.filter(_HAS_PLAUSIBLE_DATES).groupBy(
        "contract_type",
        F.trunc("created_at", "month").alias("joined_in"),
        F.trunc("churned_at", "month").alias("left_in"),
    )
    month_starts = F.array(*(day(month.replace(day=1)) for month in months))

    def sum_if(condition: str) -> str:
        return f"sum(if({condition}, count, 0))"

    opening = sum_if(
        "joined_in < month_start AND (left_in IS NULL OR left_in >= month_start)"
    )
    new = sum_if("joined_in = month_start")
    churned = sum_if("left_in = month_start")
    churned_from_opening = sum_if("joined_in < month_start AND left_in = month_start")
    return (
        cohorts.count()
        .withColumn("month_start", F.explode(month_starts))
        .groupBy("month_start", "contract_type")
        .agg(
            F.expr(f"{opening} AS opening_customers"),
            F.expr(f"{new} AS new_customers"),
            F.expr(f"{churned} AS churned_customers"),
            F.expr(f"{opening} + {new} - {churned} AS closing_customers"),
            F.expr(f"try_divide({churned_from_opening}, {opening}) AS churn_rate"),
        )
    )


def cohort_retention(
    customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute retention per sign-up cohort, from the month of ``start_date`` through ``end_date``'s.

    A customer is retained in a month if they have not churned by its end. Comparing cohorts at the
    same ``months_since_signup`` shows whether newer cohorts retain better than older ones.
    """
    first_month = day(start_date.replace(day=1))
    last_month = day(end_date.replace(day=1))
    months_observed = F.sequence(
        F.lit(0), calendar_months_between("signup_month", last_month)
    )
    is_retained = "left_after IS NULL OR left_after > months_since_signup"
    return (
        customers.filter(_HAS_PLAUSIBLE_DATES)
        .withColumn("signup_month", F.trunc("created_at", "month"))
        .filter(F.col("signup_month").between(first_month, last_month))
        .groupBy(
            "signup_month",
            calendar_months_between("created_at", "churned_at").alias("left_after"),
        )
        .count()
        .withColumn("months_since_signup", F.explode(months_observed))
        .groupBy("signup_month", "months_since_signup")
        .agg(
            F.sum("count").alias("n_customers"),
            F.expr(f"sum(if({is_retained}, count, 0)) AS n_retained"),
        )
        .withColumn("retention_rate", F.col("n_retained") / F.col("n_customers"))
    )


def estimate_survival_curves(customers: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability by tenure for each contract type.

    Customers who have not churned are right-censored at their observed tenure. The window
    functions run on aggregated data, with one row per month of tenure.
    """
    tenure_desc_window = Window.partitionBy("contract_type").orderBy(
        F.desc("tenure_months")
    )
    return (
        _get_observed_lifetimes(customers, as_of)
        .groupBy("contract_type", "tenure_months")
        .agg(F.count("*").alias("n_ended"), F.sum("churned").alias("n_churned"))
        .withColumn("n_at_risk", F.sum("n_ended").over(tenure_desc_window))
        .withColumn(
            "survival",
            F.product(F.expr("1 - n_churned / n_at_risk")).over(_tenure_window()),
        )
        .select("contract_type", "tenure_months", "n_at_risk", "n_churned", "survival")
    )


def estimate_lifetime_value(
    customers: DataFrame,
    billing: DataFrame,
    as_of: date,
    horizon_months: int = VALUE_HORIZON_MONTHS,
) -> DataFrame:
    """Estimate each current customer's expected remaining months and revenue within the horizon.

    The probability of surviving to each future month comes from the contract type's survival
    curve, conditional on the customer's current tenure. Monthly charges are assumed constant.

    Current customers are those who have not churned, excluding sign-ups after ``as_of``. If the
    sign-up date is unknown, tenure is null and the curve is read from month 0. Where a curve has no
    data, such as beyond the longest observed tenure, zero churn is assumed.
    """
    # Null-safe join key: a null contract type has its own curve, which a plain equi-join would miss.
    curve_key = F.to_json(F.array("contract_type")).alias("curve")
    expected_months = _compute_expected_months(
        estimate_survival_curves(customers, as_of), horizon_months
    )
    as_of_col = day(as_of)
    month_key = F.zeroifnull("tenure_months").alias("month")
    is_current = (churned_by(as_of_col) == 0) & F.coalesce(
        created_through(as_of_col), F.lit(True)
    )
    tenure = calendar_months_between("created_at", as_of_col)
    current_customers = customers.filter(is_current).withColumn("tenure_months", tenure)
    joined = lookup_join(
        left_join_on_customer(current_customers, deduplicate_billing(billing)).select(
            "*", curve_key, month_key
        ),
        checkpoint(expected_months.select(curve_key, month_key, "expected_months")),
        ["curve", "month"],
        spread_by="customer_id",
        how="left",
    )
    return joined.fillna(float(horizon_months), "expected_months").selectExpr(
        "customer_id",
        "contract_type",
        "tenure_months",
        "monthly_charges",
        "expected_months",
        "monthly_charges * expected_months AS expected_revenue",
    )


def compute_engagement_before_churn(
    customers: DataFrame,
    sessions: DataFrame,
    log_start: date,
    as_of: date,
    weeks: int = WEEKS_BEFORE_CHURN,
) -> DataFrame:
    """Count logins in each of the weeks leading up to churn.

    Only includes churners whose tenure and session log coverage span the full lookback window.
    """
    start = day(log_start)
    end = start_of_day(day(as_of))
    lookback = f"INTERVAL {7 * weeks} DAYS"
    churners = (
        customers.filter(
            F.col("churned_at").between(start_of_day(start, 7 * weeks), end)
        )
        .filter(f"created_at <= churned_at - {lookback}")
        .select("customer_id", "churned_at")
    )
    logins = sessions.filter(F.col("created_at").between(start_of_day(start), end))
    weeks_before = "int((churned_at - created_at - INTERVAL 1 MICROSECOND) div INTERVAL 7 DAYS + 1)"
    weekly_logins = (
        lookup_join(
            logins, churners, ["customer_id"], spread_by="session_id, created_at"
        )
        .filter(f"created_at < churned_at AND created_at >= churned_at - {lookback}")
        .groupBy(F.expr(f"{weeks_before} AS weeks_before"), "customer_id")
        .agg(F.count_distinct("session_id").alias("n_logins"))
    )
    week_spine = churners.selectExpr(
        "count(*) AS n_customers", f"explode(sequence(1, {weeks})) AS weeks_before"
    )
    return (
        union_by_name([weekly_logins, week_spine])
        .groupBy("weeks_before")
        .agg(
            F.max("n_customers").alias("n_customers"),
            F.count("customer_id").alias("n_active"),
            F.zeroifnull(F.sum("n_logins")).alias("n_logins"),
        )
        .selectExpr("*", "try_divide(n_logins, n_customers) AS avg_logins")
        .orderBy("weeks_before")
    )


def _get_observed_lifetimes(customers: DataFrame, as_of: date) -> DataFrame:
    """Return customers signed up by ``as_of``, with ``churned`` and tenure censored at that date."""
    as_of_col = day(as_of)
    observed_until = F.least("churned_at", start_of_day(as_of_col))
    return (
        customers.filter(_HAS_PLAUSIBLE_DATES)
        .filter(F.col("created_at") <= start_of_day(as_of_col))
        .withColumn(
            "tenure_months", calendar_months_between("created_at", observed_until)
        )
        .withColumn("churned", churned_by(as_of_col))
    )


def _compute_expected_months(curves: DataFrame, horizon_months: int) -> DataFrame:
    """Forward-fill each curve from month 0 past its end; sum conditional survival over the horizon."""
    tenure = F.col("tenure_months")
    fill_until = F.coalesce(
        F.lead(tenure).over(_tenure_window()) - 1, tenure + horizon_months
    )
    future_survival_sum = F.sum("survival").over(
        _tenure_window().rowsBetween(1, horizon_months)
    )
    month_zero_rows = curves.selectExpr(
        "contract_type", "0L AS tenure_months", "1D AS survival"
    )
    return (
        union_by_name([curves, month_zero_rows])
        .groupBy("contract_type", "tenure_months")
        .agg(F.min("survival").alias("survival"))
        .withColumn("holds_until", fill_until)
        .withColumn("tenure_months", F.explode(F.sequence(tenure, "holds_until")))
        .withColumn("expected_months", F.try_divide(future_survival_sum, "survival"))
    )


def _tenure_window() -> WindowSpec:
    return Window.partitionBy("contract_type").orderBy("tenure_months")
