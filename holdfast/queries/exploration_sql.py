"""DuckDB reference SQL for the exploratory data analysis queries."""

from holdfast.functions.risk import EXPLORATION_COHORTS
from holdfast.operators.profiling import CORRELATED_FEATURES, HISTOGRAM_FEATURES
from holdfast.queries.features_sql import CUSTOMER_RECORDS
from holdfast.queries.warehouse_sql import RISK_SIGNAL
from holdfast.schemas import MEASURE_SCHEMA

_RECORDS = f"WITH records AS MATERIALIZED ({CUSTOMER_RECORDS}) "

DATASET_OVERVIEW = """
WITH declared AS (SELECT column_type FROM (DESCRIBE customer_records))
SELECT count(*) AS n_rows, coalesce(sum(churned), 0)::BIGINT AS n_churned,
       avg(churned) AS churn_rate, count(*) FILTER (churned = 0) AS n_active,
       (SELECT count(*)::INT FROM declared) AS n_columns,
       (SELECT count(*)::INT FROM declared WHERE column_type LIKE '%INT%') AS n_integer_columns,
       (SELECT count(*)::INT FROM declared WHERE column_type = 'DOUBLE') AS n_float_columns,
       (SELECT count(*)::INT FROM declared WHERE column_type = 'VARCHAR') AS n_text_columns
FROM customer_records
"""

MISSING_VALUES = f"""{_RECORDS}
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM records)
      ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
WHERE n_missing > 0
"""

CHURN_RATE_BY_CATEGORY = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name} AS category, avg(churned) AS churn_rate
        FROM customer_records WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("contract_type", "customer_segment")
)

CLASS_HISTOGRAMS = f"""{_RECORDS},
cells AS (
    SELECT feature, churned, x, min(x) OVER class AS smallest, max(x) OVER class AS largest,
           smallest - if(smallest = largest, 0.5, 0) AS a,
           largest + if(smallest = largest, 0.5, 0) AS b
    FROM records UNPIVOT (x FOR feature IN ({", ".join(HISTOGRAM_FEATURES)}))
    WHERE churned IN (0, 1) WINDOW class AS (PARTITION BY feature, churned)),
counts AS (
    SELECT feature, churned, least(floor(40 * (x - a) / (b - a)), 39) AS bin, count(*) AS found
    FROM cells GROUP BY ALL),
bins AS (
    SELECT feature, churned, a, b, count(*) AS total, unnest(range(40)) AS bin
    FROM cells GROUP BY feature, churned, a, b)
SELECT feature, churned, bin::INT AS bin, a + bin * (b - a) / 40 AS lo,
       a + (bin + 1) * (b - a) / 40 AS hi, coalesce(found, 0) AS n,
       n / total / ((b - a) / 40) AS density
FROM bins LEFT JOIN counts USING (feature, churned, bin)
"""

_CORRELATED = (*CORRELATED_FEATURES, "churned")

CORRELATION_MATRIX = _RECORDS + " UNION ALL ".join(
    f"""SELECT '{col_a}' AS col_a, '{col_b}' AS col_b, nullif(corr({col_a}, {col_b}), 'NaN') AS correlation
        FROM records"""
    for i, col_a in enumerate(_CORRELATED)
    for col_b in _CORRELATED[:i]
)

LABEL_CORRELATIONS = f"""
SELECT col_b AS feature, correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, col_b)::INT AS strength_rank
FROM ({CORRELATION_MATRIX}) WHERE col_a = 'churned'
"""

SIGNAL_ANALYSIS = _RECORDS + " UNION ALL ".join(
    f"""SELECT '{name}' AS signal, avg(churned) FILTER ({predicate}) AS churn_rate,
               churn_rate / nullif(avg(churned), 0) AS vs_average,
               count(*) FILTER ({predicate}) AS n_customers
        FROM records""" for name, predicate in EXPLORATION_COHORTS.items()
)

RISK_RATIOS = _RECORDS + " UNION ALL ".join(
    f"""SELECT '{name}' AS driver, count(*) FILTER ({name} {exposed_filter}) AS n_exposed,
               count(*) FILTER ({name} {comparison_filter}) AS n_comparison,
               avg(churned) FILTER ({name} {exposed_filter}) AS exposed_rate,
               avg(churned) FILTER ({name} {comparison_filter}) AS comparison_rate,
               exposed_rate / nullif(comparison_rate, 0) AS risk_ratio
        FROM records WHERE churned IN (0, 1)"""
    for name, exposed_filter, comparison_filter in [
        ("contract_type", "= 'monthly'", "= 'annual'"),
        ("days_since_last_activity", "> 30", "<= 30"),
        ("num_support_calls", "> 5", "<= 5"),
        ("nps_score", "< 5", ">= 5"),
        ("tenure_months", "> 24", "<= 24"),
    ]
)

ASSIGN_RISK_SIGNAL = (
    f"{_RECORDS} SELECT customer_id, {RISK_SIGNAL} AS risk_signal FROM records"
)

SEGMENT_PROFILES = _RECORDS + " UNION ALL ".join(
    f"""SELECT segment_label, '{name}' AS feature, count({name}) AS n_values,
               avg({name}) AS mean_value, median({name}::DOUBLE) AS median_value,
               avg({name}) / (SELECT nullif(avg({name}), 0) FROM records) AS vs_average
        FROM records JOIN customer_segments USING (customer_id)
        WHERE segment_label IS NOT NULL GROUP BY segment_label"""
    for name in MEASURE_SCHEMA
)

EXPLORATION_RUN = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS n_rows, {n_columns} AS n_columns FROM ({query})"
    for report, query, n_columns in [
        ("dataset_overview", DATASET_OVERVIEW, 8),
        ("missing_values", MISSING_VALUES, 2),
        ("churn_rate_by_category", CHURN_RATE_BY_CATEGORY, 3),
        ("class_histograms", CLASS_HISTOGRAMS, 7),
        ("correlation_matrix", CORRELATION_MATRIX, 3),
        ("label_correlations", LABEL_CORRELATIONS, 3),
        ("signal_analysis", SIGNAL_ANALYSIS, 4),
    ]
)
