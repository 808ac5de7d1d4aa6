"""DuckDB SQL for the exact rankings and evaluation metrics of the stored scores."""

from holdfast.queries.features_sql import CUSTOMER_RECORDS
from holdfast.queries.warehouse_sql import RISK_TIER, STORED_SCORES

_BY_RISK = "ORDER BY churn_probability DESC NULLS LAST, customer_id"

KNOWN_OUTCOMES = f"""
SELECT * FROM ({CUSTOMER_RECORDS}) JOIN {STORED_SCORES} USING (customer_id)
WHERE churned IN (0, 1) AND churn_probability IS NOT NULL
"""

_RANKED = f"""WITH ranked AS (
    SELECT *, row_number() OVER ({_BY_RISK}) AS place, ntile(10) OVER ({_BY_RISK})::INT AS decile,
           count(*) OVER () AS n
    FROM ({KNOWN_OUTCOMES}))"""

ASSIGN_RISK_TIER = f"SELECT *, {RISK_TIER} AS churn_risk_tier FROM {STORED_SCORES}"

ASSIGN_DECILES = f"""
SELECT customer_id, row_number() OVER ({_BY_RISK}) AS risk_rank,
       ntile(10) OVER ({_BY_RISK})::INT AS decile
FROM {STORED_SCORES}
"""

AUC_ROC = f"""
SELECT count(*) FILTER (churned = 1) AS n_churners, count(*) FILTER (churned = 0) AS n_active,
       sum(churned * (not_above - tied / 2)) / nullif(n_churners * n_active, 0) AS auc
FROM (SELECT churned, sum(1 - churned) OVER (ORDER BY churn_probability) AS not_above,
             sum(1 - churned) OVER (PARTITION BY churn_probability) AS tied
      FROM ({KNOWN_OUTCOMES}))
"""

ROC_CURVE = f"""
SELECT DISTINCT churn_probability AS threshold,
       sum(churned) OVER flagged::BIGINT AS true_positives,
       sum(1 - churned) OVER flagged::BIGINT AS false_positives,
       true_positives / nullif(sum(churned) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - churned) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS flagged_precision
FROM ({KNOWN_OUTCOMES}) WINDOW flagged AS (ORDER BY churn_probability DESC)
"""

DECILE_LIFT_TABLE = f"""{_RANKED}
SELECT decile, count(*) AS n_customers, sum(churned)::BIGINT AS n_churners,
       avg(churned) AS churn_rate, max(lift) AS cumulative_lift
FROM (SELECT *, avg(churned) OVER (ORDER BY decile) / nullif(avg(churned) OVER (), 0) AS lift
      FROM ranked)
GROUP BY decile
"""

RETENTION_LIFT = f"""{_RANKED}
SELECT count(*) AS n_customers, count(*) // 5 AS n_contacted, avg(churned) AS baseline_precision,
       avg(churned) FILTER (place <= n // 5) AS model_precision,
       100 * (model_precision / nullif(baseline_precision, 0) - 1) AS lift_pct,
       count(*) FILTER (churned = 1 AND place <= n // 5)
           - round_even(n_contacted * sum(churned) / count(*), 0)::BIGINT
           AS extra_churners_identified,
       extra_churners_identified * 500::DOUBLE AS estimated_revenue_saved_usd
FROM ranked
"""

LIFT_BUDGET_CURVE = f"""{_RANKED},
budgets AS (
    SELECT unnest(generate_series(1, 100))::INT AS budget_pct, count(*) AS everyone,
           sum(churned) AS all_churners
    FROM ranked)
SELECT budget_pct, everyone * budget_pct // 100 AS n_contacted, count(place) AS n_churners,
       coalesce(round(sum(monthly_charges), 2), 0) AS churner_mrr,
       n_churners / nullif(n_contacted, 0) AS model_precision,
       n_churners / nullif(all_churners, 0) AS capture_rate,
       model_precision * everyone / nullif(all_churners, 0) AS lift
FROM budgets LEFT JOIN (FROM ranked WHERE churned = 1) ON place <= everyone * budget_pct // 100
GROUP BY budget_pct, everyone, all_churners
"""

SCORE_CALIBRATION = f"""
SELECT if(churn_probability = 0, 1, ceil(10 * churn_probability))::INT AS score_band,
       count(*) AS n_customers, sum(churned)::BIGINT AS n_churners,
       avg(churn_probability) AS avg_probability, avg(churned) AS churn_rate,
       avg((churn_probability - churned) ** 2) AS brier_score
FROM ({KNOWN_OUTCOMES}) WHERE churn_probability BETWEEN 0 AND 1 GROUP BY ALL
"""

MODEL_QUALITY_BY_SEGMENT = f"""
WITH placed AS (
    SELECT customer_segment, churned,
           sum(1 - churned) OVER (segment ORDER BY churn_probability) AS not_above,
           sum(1 - churned) OVER (PARTITION BY customer_segment, churn_probability) AS tied,
           row_number() OVER (segment {_BY_RISK}) <= count(*) OVER segment // 5 AS contacted
    FROM ({KNOWN_OUTCOMES}) WINDOW segment AS (PARTITION BY customer_segment))
SELECT customer_segment, count(*) AS n_customers, sum(churned)::BIGINT AS n_churners,
       sum(churned * (not_above - tied / 2)) / nullif(sum(churned) * sum(1 - churned), 0) AS auc,
       avg(churned) FILTER (contacted) AS model_precision,
       model_precision / nullif(avg(churned), 0) AS lift
FROM placed GROUP BY customer_segment
"""
