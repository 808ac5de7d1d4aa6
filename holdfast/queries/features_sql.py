"""DuckDB reference SQL for the feature engineering and preprocessing queries."""

from holdfast.queries.loading_sql import LOAD_AND_PREPARE, with_derived_features
from holdfast.queries.warehouse_sql import nan_to_null_sql
from holdfast.schemas import CATEGORICAL_COLUMNS, MEASURE_SCHEMA, NUMERIC_FEATURES

_DOUBLES = [name for name, dtype in MEASURE_SCHEMA.items() if dtype == "double"]
CUSTOMER_RECORDS = f"FROM {nan_to_null_sql('customer_records', *_DOUBLES)}"

ENGINEER_FEATURES = with_derived_features(CUSTOMER_RECORDS)


def _mode_sql(name: str) -> str:
    return f"""(SELECT {name} FROM customer_records WHERE {name} IS NOT NULL
                GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"""


def _sorted_distinct_sql(name: str) -> str:
    return f"""(SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) FROM customer_records
                WHERE {name} IS NOT NULL)"""


def _feature_stats_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, coalesce(any_value(fill), 0) AS fill_number,
           coalesce(avg(filled), 0) AS center,
           if(min(filled) < max(filled), stddev_pop(filled), 1) AS spread,
           NULL::VARCHAR AS fill_text, NULL::VARCHAR[] AS categories
    FROM (SELECT coalesce(median({name}::DOUBLE) OVER (), 0) AS fill,
                 coalesce({name}, fill) AS filled
          FROM engineered)"""


def _standardize_sql(name: str) -> str:
    def fitted_stat_sql(statistic: str) -> str:
        return f"(SELECT {statistic} FROM fitted WHERE feature = '{name}')"

    imputed_expr = f"coalesce({name}, {fitted_stat_sql('fill_number')})"
    return f"({imputed_expr} - {fitted_stat_sql('center')}) / {fitted_stat_sql('spread')} AS {name}"


_MEDIAN_FILLED = ", ".join(
    f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}"
    for name in NUMERIC_FEATURES
    if name in MEASURE_SCHEMA
)
_MODE_FILLED = ", ".join(
    f"coalesce({name}, {_mode_sql(name)}) AS {name}" for name in CATEGORICAL_COLUMNS
)
_STANDARDIZED = ", ".join(map(_standardize_sql, NUMERIC_FEATURES))
_CODES = ", ".join(
    f"""coalesce(list_position({_sorted_distinct_sql(name)}, coalesce({name}, {_mode_sql(name)})) - 1, -1)
        AS {name}"""
    for name in CATEGORICAL_COLUMNS
)
_FITTED_ROWS = [
    *map(_feature_stats_sql, NUMERIC_FEATURES),
    *(
        f"SELECT '{c}', NULL, NULL, NULL, {_mode_sql(c)}, {_sorted_distinct_sql(c)}"
        for c in CATEGORICAL_COLUMNS
    ),
]

IMPUTE_MISSING = (
    f"SELECT customer_id, {_MEDIAN_FILLED}, {_MODE_FILLED} FROM ({CUSTOMER_RECORDS})"
)

ORDINAL_ENCODE = f"SELECT customer_id, {_CODES} FROM customers"

PREPROCESSOR_FIT = f"""
WITH engineered AS MATERIALIZED ({ENGINEER_FEATURES}) {" UNION ALL ".join(_FITTED_ROWS)}
"""

FEATURE_MATRIX = f"""
WITH fitted AS MATERIALIZED ({PREPROCESSOR_FIT})
SELECT customer_id, {_STANDARDIZED}, {_CODES} FROM ({ENGINEER_FEATURES})
"""

APPLY_PREPROCESSOR = f"""
WITH fitted AS MATERIALIZED ({PREPROCESSOR_FIT})
SELECT file_name, line_no, customer_id, {_STANDARDIZED}, {_CODES} FROM ({LOAD_AND_PREPARE})
"""

_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)

FEATURE_DRIFT = f"""
WITH baseline AS MATERIALIZED ({ENGINEER_FEATURES}),
arrivals AS MATERIALIZED (
    SELECT * REPLACE (
        ((monthly_charges > (SELECT quantile_cont(monthly_charges, 0.75) FROM baseline)) IS TRUE)
        ::INT AS is_high_spender)
    FROM ({LOAD_AND_PREPARE})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1),
everyone AS (
    SELECT *, 1 AS is_old FROM baseline UNION ALL BY NAME SELECT *, 0 AS is_old FROM arrivals),
steps AS (
    SELECT feature, floor(asinh(value) * 200) AS step, sum(is_old) AS n_old,
           sum(1 - is_old) AS n_new, if(step IS NULL, NULL, n_old) AS n_filled
    FROM (SELECT is_old, {_AS_DOUBLES} FROM everyone)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
    GROUP BY feature, step),
tenths AS (
    SELECT *, floor(10 * (sum(n_filled) OVER (PARTITION BY feature ORDER BY step) - n_filled / 2)
                    / greatest(sum(n_filled) OVER (PARTITION BY feature), 1)) AS tenth
    FROM steps),
bins AS (
    SELECT feature, n_old, n_new, if(step IS NULL, NULL, least(tenth, 9)::VARCHAR) AS bin
    FROM tenths
    UNION ALL
    SELECT feature, sum(is_old) AS n_old, sum(1 - is_old),
           CASE WHEN n_old >= greatest(0.01::DOUBLE * (SELECT count(*) FROM baseline), 1)
                THEN '=' || value WHEN value IS NOT NULL THEN 'other' END
    FROM (SELECT is_old, {", ".join(CATEGORICAL_COLUMNS)} FROM everyone)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(CATEGORICAL_COLUMNS)}))
    GROUP BY feature, value),
shares AS (
    SELECT feature, bin, sum(n_old) / (SELECT nullif(count(*), 0) FROM baseline) AS old_share,
           sum(n_new) / (SELECT nullif(count(*), 0) FROM arrivals) AS new_share
    FROM bins GROUP BY feature, bin),
floored AS (
    SELECT *, if(old_share < 1e-4, 1e-4, old_share) AS p, if(new_share < 1e-4, 1e-4, new_share) AS q
    FROM shares)
SELECT feature, sum(old_share * (bin IS NULL)::INT) AS baseline_missing_rate,
       sum(new_share * (bin IS NULL)::INT) AS current_missing_rate,
       sum((q - p) * ln(q / p)) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate'
            WHEN psi IS NOT NULL THEN 'major' END AS drift
FROM floored GROUP BY feature
"""
