"""DuckDB SQL for the final output tables of the streaming jobs, as of 2024-02-15."""

from holdfast.queries.warehouse_sql import (
    FEED,
    LOGIN_ACTIVITY,
    MONTHLY_CHURN_TREND,
    RISK_TIER,
    TRANSACTION_ACTIVITY,
)

STREAM_ACTIVITY_FEATURES = f"""
SELECT customer_id, coalesce(num_logins_30d, 0) AS num_logins_30d, avg_session_duration_mins,
       last_activity_at, coalesce(num_transactions_90d, 0) AS num_transactions_90d, total_spend_90d
FROM ({LOGIN_ACTIVITY})
FULL JOIN (SELECT DISTINCT customer_id FROM customer_transactions
           WHERE customer_id IS NOT NULL AND created_at < '2024-02-16') USING (customer_id)
LEFT JOIN ({TRANSACTION_ACTIVITY}) USING (customer_id)
"""

STREAM_CHURN_TREND = MONTHLY_CHURN_TREND

STREAM_DAILY_ENGAGEMENT = """
WITH sessions AS (
    SELECT customer_id, session_id, created_at::DATE AS activity_date,
           loaded_at > created_at + INTERVAL 168 HOUR AS is_late
    FROM login_sessions WHERE created_at IS NOT NULL)
SELECT activity_date, customer_segment,
       count(DISTINCT (customer_id, session_id)) FILTER (NOT is_late) AS n_logins,
       count(DISTINCT customer_id) FILTER (NOT is_late) AS n_active_customers,
       count(*) FILTER (is_late) AS n_late_rows
FROM sessions JOIN customers USING (customer_id) GROUP BY activity_date, customer_segment
"""

STREAM_SUPPORT_ALERTS = """
SELECT customer_id, list(created_at ORDER BY created_at NULLS LAST)[6] AS crossed_at,
       count(*) AS num_support_calls, count(*) FILTER (escalated) AS support_escalations
FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 5
"""

STREAM_INACTIVITY_SPELLS = """
SELECT customer_id, last_active_date,
       lead(last_active_date) OVER (PARTITION BY customer_id ORDER BY last_active_date)
           AS returned_date,
       (coalesce(returned_date, DATE '2024-02-15') - last_active_date)::INT AS days_inactive
FROM (SELECT DISTINCT customer_id, created_at::DATE AS last_active_date FROM login_sessions
      WHERE customer_id IS NOT NULL AND created_at < '2024-02-16')
QUALIFY days_inactive > 30
"""

STREAM_RISK_TIER_CHANGES = f"""
WITH dated AS (
    SELECT * REPLACE (coalesce(scored_at, TIMESTAMP '2024-02-15') AS scored_at),
           {RISK_TIER} AS to_tier
    FROM {FEED}),
scores AS (
    FROM dated WHERE customer_id IS NOT NULL AND to_tier IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY customer_id, scored_at))
SELECT customer_id, scored_at,
       lag(to_tier) OVER (PARTITION BY customer_id ORDER BY scored_at) AS from_tier,
       to_tier, churn_probability
FROM scores QUALIFY from_tier <> to_tier
"""
