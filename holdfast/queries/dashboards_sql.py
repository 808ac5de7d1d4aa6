"""DuckDB reference SQL for the dashboard queries."""

from holdfast.functions.risk import DASHBOARD_COHORTS, RETENTION_TACTICS
from holdfast.operators.dashboards import DASHBOARD_FILTERS
from holdfast.queries.features_sql import CUSTOMER_RECORDS
from holdfast.queries.warehouse_sql import RISK_TIER, STORED_SCORES

_SCORED_CTE = f"""WITH scored AS MATERIALIZED (
    SELECT * REPLACE (if(tenure_months < 1, 1, tenure_months) AS tenure_months),
           {RISK_TIER} AS churn_risk_tier
    FROM ({CUSTOMER_RECORDS}) LEFT JOIN {STORED_SCORES} USING (customer_id)
    LEFT JOIN (SELECT customer_id, segment_label FROM customer_segments) USING (customer_id)
    LEFT JOIN (VALUES {", ".join(map(str, RETENTION_TACTICS.items()))})
        tactics(segment_label, retention_tactic) USING (segment_label))
"""


def _rounded_mean_sql(expr: str, scale: int = 4) -> str:
    """Build SQL for a mean rounded half to even, summing as DECIMAL so exact ties are preserved."""
    scaled_sum = f"sum(({expr})::DECIMAL(30, 9) * {10**scale})::DOUBLE"
    return f"round_even({scaled_sum} / nullif(count({expr}), 0), 0) / {10**scale}"


EXECUTIVE_OVERVIEW = f"""{_SCORED_CTE}
SELECT unnest(['Total Customers', 'Overall Churn Rate', 'High Risk Customers',
               'Avg Monthly Charges', 'Avg Tenure (months)']) AS metric,
       unnest([printf('%,d', count(*)),
               printf('%.2f%%', {_rounded_mean_sql("100 * churned", 2)}),
               printf('%,d', count(*) FILTER (churn_risk_tier = 'High')),
               printf('$%.2f', {_rounded_mean_sql("monthly_charges", 2)}),
               printf('%.1f', {_rounded_mean_sql("tenure_months", 1)})]) AS value
FROM scored
"""

SEGMENT_CHURN_ANALYSIS = f"""{_SCORED_CTE}
SELECT customer_segment, contract_type, count(churned) AS n_customers,
       {_rounded_mean_sql("churned")} AS churn_rate,
       {_rounded_mean_sql("monthly_charges")} AS avg_monthly_charges,
       {_rounded_mean_sql("churn_probability")} AS avg_churn_probability,
       {_rounded_mean_sql("tenure_months")} AS avg_tenure
FROM scored WHERE customer_segment IS NOT NULL AND contract_type IS NOT NULL GROUP BY ALL
"""

KMEANS_SEGMENT_REPORT = f"""{_SCORED_CTE}
SELECT segment_label, count(churned) AS n_customers, {_rounded_mean_sql("churned")} AS churn_rate,
       {_rounded_mean_sql("monthly_charges")} AS avg_monthly_charges,
       {_rounded_mean_sql("tenure_months")} AS avg_tenure,
       {_rounded_mean_sql("churn_probability")} AS avg_churn_probability, retention_tactic
FROM scored WHERE segment_label IS NOT NULL GROUP BY ALL
"""

RETENTION_CAMPAIGN_LIST = f"""{_SCORED_CTE}
SELECT customer_id, customer_segment, contract_type,
       round_even(monthly_charges, 4) AS monthly_charges, tenure_months,
       round_even(churn_probability, 4) AS churn_probability,
       churn_risk_tier, segment_label, retention_tactic
FROM scored WHERE scored.churn_probability IS NOT NULL
ORDER BY scored.churn_probability DESC, customer_id
LIMIT (SELECT count(*) // 5 FROM customer_records)
"""

CHURN_DRIVERS = _SCORED_CTE + " UNION ALL ".join(f"""SELECT '{name}' AS risk_signal,
               {_rounded_mean_sql(f"if({predicate}, churned, NULL)")} AS churn_rate,
               round_even(churn_rate / nullif(avg(churned), 0), 2) AS vs_average
        FROM scored""" for name, predicate in DASHBOARD_COHORTS.items())

_FILTER_COLUMNS_SQL = ", ".join(DASHBOARD_FILTERS)
_ACTIVE_FILTERS_SQL = ", ".join(
    f"if(grouping({c}) = 1, NULL, '{c}')" for c in DASHBOARD_FILTERS
)

CHURN_DASHBOARD_TOTALS = f"""{_SCORED_CTE}
SELECT concat_ws(',', {_ACTIVE_FILTERS_SQL}) AS grouped_by, {_FILTER_COLUMNS_SQL}, count(*) AS n_customers,
       count(*) FILTER (churn_risk_tier = 'High') AS n_high_risk, avg(churned) AS churn_rate,
       avg(monthly_charges) AS avg_monthly_charges, avg(churn_probability) AS avg_churn_probability
FROM scored GROUP BY CUBE ({_FILTER_COLUMNS_SQL}) HAVING count(*) > 0
"""
