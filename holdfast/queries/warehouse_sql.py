"""DuckDB SQL for the warehouse queries, as of 2024-02-15."""

from holdfast.functions.risk import EARLY_WARNING_COHORTS


def nan_to_null_sql(table: str, *columns: str) -> str:
    """Return a subquery over ``table`` that replaces NaN with null in ``columns``.

    Uses ``isnan`` because DuckDB prunes a comparison with 'NaN' using Parquet min/max statistics.
    """
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


BILLING = nan_to_null_sql(
    "(SELECT DISTINCT * FROM billing)", "monthly_charges", "total_charges"
)
SESSIONS = nan_to_null_sql("login_sessions", "session_duration_mins")
TRANSACTIONS = nan_to_null_sql("customer_transactions", "amount")
RESPONSES = nan_to_null_sql("nps_responses", "score")
STORED_SCORES = nan_to_null_sql("churn_predictions", "churn_probability")
FEED = nan_to_null_sql("scoring_feed", "churn_probability")

SUPPORT_ACTIVITY = """
SELECT customer_id, count(*) AS num_support_calls,
       count(*) FILTER (escalated) AS support_escalations
FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LOGIN_ACTIVITY = f"""
SELECT customer_id,
       count(DISTINCT session_id) FILTER (created_at >= '2024-01-16') AS num_logins_30d,
       avg(session_duration_mins) FILTER (created_at >= '2024-01-16')
           AS avg_session_duration_mins,
       max(created_at) AS last_activity_at,
       DATE '2024-02-15' - max(created_at)::DATE AS days_since_last_activity
FROM {SESSIONS}
WHERE customer_id IS NOT NULL AND created_at < '2024-02-16' GROUP BY customer_id
"""

TRANSACTION_ACTIVITY = f"""
SELECT customer_id, count(*) AS num_transactions_90d,
       round(sum(amount), 2) AS total_spend_90d
FROM {TRANSACTIONS}
WHERE customer_id IS NOT NULL AND created_at >= '2023-11-17' AND created_at < '2024-02-16'
GROUP BY customer_id
"""

NPS_AVERAGE = f"""
SELECT customer_id, avg(score) AS nps_score
FROM {RESPONSES} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

BILLED_ACCOUNTS = f"""
SELECT customers.*,
       date_diff('month', date_trunc('month', created_at), DATE '2024-02-01') AS tenure_months,
       monthly_charges, total_charges, contract_months_remaining,
       CASE WHEN churned_at <= '2024-02-15' THEN 1 ELSE 0 END AS churned
FROM customers LEFT JOIN {BILLING} USING (customer_id)
"""

_ACCOUNT_COLUMNS = """customer_id, acquisition_channel, contract_type, payment_method,
    internet_service, customer_segment, region, tenure_months, monthly_charges, total_charges,
    contract_months_remaining"""

CHURN_FEATURE_BASE = f"""
SELECT {_ACCOUNT_COLUMNS},
       coalesce(num_support_calls, 0) AS num_support_calls,
       coalesce(support_escalations, 0) AS support_escalations,
       coalesce(num_logins_30d, 0) AS num_logins_30d,
       avg_session_duration_mins, last_activity_at, days_since_last_activity,
       coalesce(num_transactions_90d, 0) AS num_transactions_90d,
       total_spend_90d, nps_score, churned
FROM ({BILLED_ACCOUNTS})
LEFT JOIN ({SUPPORT_ACTIVITY}) USING (customer_id)
LEFT JOIN ({LOGIN_ACTIVITY}) USING (customer_id)
LEFT JOIN ({TRANSACTION_ACTIVITY}) USING (customer_id)
LEFT JOIN ({NPS_AVERAGE}) USING (customer_id)
"""

LEGACY_FEATURE_BASE = f"""
WITH bills AS (SELECT customer_id, count(*) AS n_bills FROM billing GROUP BY ALL),
answers AS (
    SELECT customer_id, count(*) AS n_answers, avg(score) AS nps_score
    FROM {RESPONSES} GROUP BY ALL),
visits AS (
    SELECT customer_id, count(*) AS n_visits, count(DISTINCT session_id) AS n_logins,
           avg(session_duration_mins) AS minutes, max(created_at) AS latest
    FROM {SESSIONS} WHERE created_at >= '2024-01-16' GROUP BY ALL),
payments AS (
    SELECT customer_id, count(*) AS n_payments,
           sum(amount::DECIMAL(18, 6))::DOUBLE AS spend
    FROM {TRANSACTIONS} WHERE created_at >= '2023-11-17' GROUP BY ALL),
joined AS (
    SELECT *, coalesce(n_bills, 1)::HUGEINT * coalesce(num_support_calls, 1)
              * coalesce(n_answers, 1) * coalesce(n_visits, 1) * coalesce(n_payments, 1)
              AS combinations
    FROM ({BILLED_ACCOUNTS}) LEFT JOIN ({SUPPORT_ACTIVITY}) USING (customer_id)
    LEFT JOIN bills USING (customer_id) LEFT JOIN answers USING (customer_id)
    LEFT JOIN visits USING (customer_id) LEFT JOIN payments USING (customer_id))
SELECT {_ACCOUNT_COLUMNS},
       try_cast(if(joined.num_support_calls > 0, combinations, 0) AS BIGINT) AS num_support_calls,
       try_cast(coalesce(combinations // joined.num_support_calls * joined.support_escalations, 0)
                AS BIGINT) AS support_escalations,
       coalesce(n_logins, 0) AS num_logins_30d, minutes AS avg_session_duration_mins,
       latest AS last_activity_at, DATE '2024-02-15' - latest::DATE AS days_since_last_activity,
       try_cast(if(n_payments > 0, combinations, 0) AS BIGINT) AS num_transactions_90d,
       round(spend * (combinations // n_payments), 2) AS total_spend_90d, nps_score, churned
FROM joined
"""

_AS_CELLS = """
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        tenure_months, monthly_charges, total_charges, contract_months_remaining,
        num_support_calls, support_escalations, num_logins_30d, avg_session_duration_mins,
        days_since_last_activity, num_transactions_90d, total_spend_90d, nps_score, churned))"""

FEATURE_BASE_RECONCILIATION = f"""
WITH base AS (FROM ({CHURN_FEATURE_BASE}) {_AS_CELLS}),
legacy AS (FROM ({LEGACY_FEATURE_BASE}) {_AS_CELLS}),
compared AS (
    SELECT column_name, abs(base.value - legacy.value) AS gap,
           coalesce(gap > 1e-9 * abs(base.value), base.value IS DISTINCT FROM legacy.value)
               AS differs
    FROM base JOIN legacy USING (customer_id, column_name))
SELECT column_name, count(*) AS n_customers, count(*) FILTER (differs) AS n_different,
       max(if(differs, gap, 0)) AS largest_difference
FROM compared GROUP BY column_name
"""


def _rounded_mean_sql(value: str, scale: int) -> str:
    """Return SQL for a rounded mean, summing as DECIMAL so that exact halves round correctly."""
    scaled_sum = f"sum(({value})::DECIMAL(30, 6) * {10**scale})::DOUBLE"
    return f"round({scaled_sum} / nullif(count({value}), 0)) / {10**scale}"


_CHURN_RATE = f"{_rounded_mean_sql('100 * churned', 2)} AS churn_rate_pct"
_CHARGES_AND_TENURE = f"""{_rounded_mean_sql("monthly_charges", 2)} AS avg_monthly_charges,
    {_rounded_mean_sql("tenure_months", 1)} AS avg_tenure_months"""

_SIGNS = ", ".join(
    f"if({condition}, '{name}', NULL)"
    for name, condition in EARLY_WARNING_COHORTS.items()
)
RISK_SIGNAL = f"coalesce({_SIGNS}, 'Other')"

RISK_TIER = """CASE
    WHEN churn_probability <= 0 OR churn_probability > 1 THEN NULL
    WHEN churn_probability > 0.6 THEN 'High'
    WHEN churn_probability > 0.3 THEN 'Medium'
    WHEN churn_probability > 0 THEN 'Low' END"""

CHURN_BY_SEGMENT_CONTRACT = f"""
SELECT customer_segment, contract_type, count(*) AS total_customers,
       sum(churned)::BIGINT AS churned_count, {_CHURN_RATE}, {_CHARGES_AND_TENURE}
FROM ({BILLED_ACCOUNTS}) GROUP BY ALL
"""

CHURN_BY_RISK_SIGNAL = f"""
SELECT {RISK_SIGNAL} AS risk_signal, count(*) AS n_customers, {_CHURN_RATE}
FROM ({CHURN_FEATURE_BASE}) GROUP BY ALL
"""

SEGMENT_SUMMARY = f"""
SELECT segment_label, count(*) AS n_customers, {_CHURN_RATE}, {_CHARGES_AND_TENURE},
       retention_tactic
FROM ({BILLED_ACCOUNTS}) JOIN customer_segments USING (customer_id) GROUP BY ALL
"""

DECILE_LIFT = f"""
WITH accounts AS (
    SELECT *, count(*) OVER () AS n_all, sum(churned) OVER () AS n_left FROM ({BILLED_ACCOUNTS})),
tiled AS (
    SELECT *, ntile(10) OVER (ORDER BY churn_probability DESC NULLS LAST, customer_id) AS tile
    FROM accounts JOIN {STORED_SCORES} USING (customer_id))
SELECT tile::INT AS decile, count(*) AS n_customers, sum(churned)::BIGINT AS n_churners,
       {_CHURN_RATE},
       round(100 * sum(churned) * max(n_all) / nullif(count(*) * max(n_left), 0)) / 100 AS lift
FROM tiled GROUP BY tile
"""

MONTHLY_CHURN_TREND = f"""
SELECT date_trunc('month', churned_at)::DATE AS churn_month, customer_segment, contract_type,
       count(*) AS churned_customers, round(sum(monthly_charges), 2) AS lost_mrr
FROM ({BILLED_ACCOUNTS}) WHERE churned_at IS NOT NULL GROUP BY ALL
"""

REVENUE_AT_RISK = f"""
SELECT segment_label, {RISK_TIER} AS churn_risk_tier, count(*) AS n_customers,
       round(sum(monthly_charges), 2) AS mrr,
       sum(monthly_charges * churn_probability) AS expected_lost_mrr
FROM ({BILLED_ACCOUNTS}) LEFT JOIN {STORED_SCORES} USING (customer_id)
LEFT JOIN customer_segments USING (customer_id)
WHERE churned = 0 GROUP BY ALL
"""

ACTIVE_CUSTOMER_CAMPAIGN = f"""
SELECT customer_id,
       row_number() OVER (ORDER BY churn_probability DESC NULLS LAST, customer_id) AS contact_rank,
       churn_probability, {RISK_TIER} AS churn_risk_tier, {RISK_SIGNAL} AS risk_signal,
       monthly_charges, segment_label, retention_tactic
FROM ({CHURN_FEATURE_BASE}) LEFT JOIN {STORED_SCORES} USING (customer_id)
LEFT JOIN customer_segments USING (customer_id)
WHERE churned = 0
QUALIFY contact_rank <= count(*) OVER () // 5 AND churn_probability IS NOT NULL
"""

_FIRST_COLUMNS = {
    "billing": "customer_id",
    "support_tickets": "ticket_id",
    "login_sessions": "session_id",
    "customer_transactions": "transaction_id",
    "nps_responses": None,
    "churn_predictions": "customer_id",
    "customer_segments": "customer_id",
}

WAREHOUSE_INTEGRITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) - count(customer_id) AS n_without_customer,
           (SELECT count(customer_id) FROM {table} ANTI JOIN customers USING (customer_id))
               AS n_unknown_customer,
           (SELECT count(*) FROM customers ANTI JOIN {table} USING (customer_id))
               AS n_customers_absent,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count(customer_id) AS n FROM {table} GROUP BY customer_id))
               AS max_rows_per_customer,
           {f"count(*) - count(DISTINCT {key})" if key else "NULL::BIGINT"} AS n_repeated_keys
    FROM {table}""" for table, key in _FIRST_COLUMNS.items())

WAREHOUSE_REPORTS_RUN = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) AS n_rows,
               coalesce(sum({customer_count_expr}), 0)::BIGINT AS n_customers
        FROM ({query})"""
    for report, query, customer_count_expr in [
        ("churn_feature_base", CHURN_FEATURE_BASE, "1"),
        ("churn_by_segment_contract", CHURN_BY_SEGMENT_CONTRACT, "total_customers"),
        ("churn_by_risk_signal", CHURN_BY_RISK_SIGNAL, "n_customers"),
        ("segment_summary", SEGMENT_SUMMARY, "n_customers"),
        ("decile_lift", DECILE_LIFT, "n_customers"),
        ("monthly_churn_trend", MONTHLY_CHURN_TREND, "churned_customers"),
    ]
)
