"""DuckDB reference SQL for the historical churn and activity queries, as of 2024-02-15."""

from holdfast.queries.warehouse_sql import BILLING, RESPONSES, SESSIONS, TRANSACTIONS

FEATURE_BACKFILL = f"""
WITH days AS (
    SELECT last_day(month) AS snapshot_date
    FROM generate_series(DATE '2023-08-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(month)),
tickets AS (
    SELECT snapshot_date, customer_id, count(*) AS calls, count(*) FILTER (escalated) AS escalations
    FROM support_tickets JOIN days ON created_at::DATE <= snapshot_date GROUP BY ALL),
visits AS (
    SELECT snapshot_date, customer_id, max(created_at)::DATE AS last_day_active,
           count(DISTINCT session_id) FILTER (created_at::DATE >= snapshot_date - 30) AS logins,
           avg(session_duration_mins) FILTER (created_at::DATE >= snapshot_date - 30)
               AS minutes
    FROM {SESSIONS} JOIN days ON created_at::DATE <= snapshot_date GROUP BY 1, 2),
payments AS (
    SELECT snapshot_date, customer_id, count(*) AS n_payments, sum(amount) AS spend
    FROM {TRANSACTIONS}
    JOIN days ON created_at::DATE BETWEEN snapshot_date - 90 AND snapshot_date GROUP BY ALL),
answers AS (
    SELECT snapshot_date, customer_id, avg(score) AS nps_score
    FROM {RESPONSES} JOIN days ON created_at::DATE <= snapshot_date GROUP BY ALL)
SELECT snapshot_date, customer_id,
       date_diff('month', date_trunc('month', created_at), snapshot_date) AS tenure_months,
       coalesce(calls, 0) AS num_support_calls, coalesce(escalations, 0) AS support_escalations,
       coalesce(logins, 0) AS num_logins_30d, minutes AS avg_session_duration_mins,
       snapshot_date - last_day_active AS days_since_last_activity,
       coalesce(n_payments, 0) AS num_transactions_90d, round(spend, 2) AS total_spend_90d,
       nps_score, CASE WHEN churned_at <= snapshot_date THEN 1 ELSE 0 END AS churned
FROM customers JOIN days ON created_at::DATE <= snapshot_date
LEFT JOIN tickets USING (snapshot_date, customer_id)
LEFT JOIN visits USING (snapshot_date, customer_id)
LEFT JOIN payments USING (snapshot_date, customer_id)
LEFT JOIN answers USING (snapshot_date, customer_id)
"""

DAILY_ACTIVITY_MERGE = f"""
SELECT customer_id, created_at::DATE AS activity_date, count(DISTINCT session_id) AS n_logins,
       sum(session_duration_mins) AS session_mins,
       count(transaction_id) AS n_transactions, round(sum(amount), 2) AS spend,
       max(loaded_at) AS last_loaded_at
FROM (FROM {SESSIONS} UNION ALL BY NAME FROM {TRANSACTIONS})
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

MONTHLY_CHURN_RATE = """
WITH customer_months AS (
    SELECT *, unnest(generate_series(DATE '2023-02-01', DATE '2024-01-01', INTERVAL 1 MONTH))
              AS start
    FROM customers WHERE created_at IS NOT NULL AND (churned_at < created_at) IS NOT TRUE),
flagged AS (
    SELECT start::DATE AS month_start, contract_type,
           created_at < start AND (churned_at < start) IS NOT TRUE AS is_opening,
           date_trunc('month', created_at) = start AS is_new,
           date_trunc('month', churned_at) = start AS is_lost
    FROM customer_months)
SELECT month_start, contract_type, count(*) FILTER (is_opening) AS opening_customers,
       count(*) FILTER (is_new) AS new_customers, count(*) FILTER (is_lost) AS churned_customers,
       opening_customers + new_customers - churned_customers AS closing_customers,
       count(*) FILTER (is_opening AND is_lost) / nullif(opening_customers, 0) AS churn_rate
FROM flagged GROUP BY month_start, contract_type
"""

COHORT_RETENTION = """
WITH customer_months AS (
    SELECT churned_at, date_trunc('month', created_at)::DATE AS signup_month,
           unnest(generate_series(date_trunc('month', created_at), TIMESTAMP '2024-01-01',
                                  INTERVAL 1 MONTH)) AS start
    FROM customers WHERE created_at >= '2022-02-01' AND (churned_at < created_at) IS NOT TRUE)
SELECT signup_month, date_diff('month', signup_month, start) AS months_since_signup,
       count(*) AS n_customers,
       count(*) FILTER ((churned_at < start + INTERVAL 1 MONTH) IS NOT TRUE) AS n_retained,
       n_retained / n_customers AS retention_rate
FROM customer_months GROUP BY signup_month, start
"""

TENURE_SURVIVAL = """
WITH lives AS (
    SELECT contract_type, (churned_at <= '2024-02-15') IS TRUE AS has_left,
           date_diff('month', date_trunc('month', created_at),
                     if(has_left, churned_at, TIMESTAMP '2024-02-15')) AS tenure_months
    FROM customers WHERE created_at <= '2024-02-15' AND (churned_at < created_at) IS NOT TRUE),
steps AS (
    SELECT contract_type, tenure_months,
           sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC)::BIGINT
               AS n_at_risk,
           count(*) FILTER (has_left) AS n_churned
    FROM lives GROUP BY contract_type, tenure_months)
SELECT *, product(1 - n_churned / n_at_risk)
              OVER (PARTITION BY contract_type ORDER BY tenure_months) AS survival
FROM steps
"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH curves AS MATERIALIZED ({TENURE_SURVIVAL}),
remaining AS (
    SELECT customer_id, contract_type,
           date_diff('month', date_trunc('month', created_at), DATE '2024-02-15') AS tenure_months
    FROM customers WHERE (created_at >= '2024-02-16' OR churned_at <= '2024-02-15') IS NOT TRUE),
chances AS (
    SELECT customer_id, coalesce(product(1 - n_churned / n_at_risk), 1) AS chance
    FROM (SELECT *, unnest(generate_series(1, 24)) AS ahead FROM remaining) own
    LEFT JOIN curves ON curves.contract_type IS NOT DISTINCT FROM own.contract_type
        AND curves.tenure_months - coalesce(own.tenure_months, 0) BETWEEN 1 AND ahead
    GROUP BY customer_id, ahead)
SELECT remaining.*, monthly_charges, expected_months,
       monthly_charges * expected_months AS expected_revenue
FROM remaining
JOIN (SELECT customer_id, sum(chance) AS expected_months FROM chances GROUP BY 1)
    USING (customer_id)
LEFT JOIN {BILLING} USING (customer_id)
"""

ENGAGEMENT_BEFORE_CHURN = """
WITH churners AS (
    SELECT customer_id, churned_at FROM customers
    WHERE churned_at BETWEEN '2023-10-24' AND '2024-02-15'
      AND created_at <= churned_at - INTERVAL 84 DAY),
logins AS (
    SELECT DISTINCT week, customer_id, session_id
    FROM (SELECT *, unnest(generate_series(1, 12)) AS week FROM churners)
    JOIN login_sessions USING (customer_id)
    WHERE created_at >= churned_at - week * INTERVAL 7 DAY
      AND created_at < churned_at - (week - 1) * INTERVAL 7 DAY),
weeks AS (
    SELECT week::INT AS weeks_before, (SELECT count(*) FROM churners) AS n_customers,
           count(DISTINCT customer_id) AS n_active, count(session_id) AS n_logins
    FROM generate_series(1, 12) every(week) LEFT JOIN logins USING (week) GROUP BY week)
SELECT *, n_logins / nullif(n_customers, 0) AS avg_logins FROM weeks
"""

# Exact counts used to validate the approximate rolling counts.
EXACT_ROLLING_ACTIVE_CUSTOMERS = """
SELECT day::DATE AS as_of_date, count(session_id) AS n_rows,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT session_id) AS n_logins
FROM generate_series(DATE '2023-08-31', DATE '2024-02-15', INTERVAL 1 DAY) days(day)
LEFT JOIN (FROM login_sessions WHERE customer_id IS NOT NULL)
    ON created_at >= day - INTERVAL 30 DAY AND created_at < day + INTERVAL 1 DAY
GROUP BY day
"""
