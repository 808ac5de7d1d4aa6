"""DuckDB SQL for loading customer files and the scoring feed, as of 2024-02-15 00:00."""

from holdfast.queries.warehouse_sql import BILLING, FEED, STORED_SCORES
from holdfast.schemas import CUSTOMER_RECORD_SCHEMA

_DECLARED = ", ".join(
    f"('{name}', '{dtype}')" for name, dtype in CUSTOMER_RECORD_SCHEMA.items()
)

# Explode each line into one row per field. Quoting is valid if the rejoined fields equal the line.
_CHECKED_LINES = rf"""
WITH pieces AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM customer_file_lines WHERE line_text <> ''),
lines AS (SELECT *, if(array_to_string(raw, ',') = line_text, len(raw), NULL) AS width FROM pieces),
fields AS (
    SELECT file_name, line_no, place,
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS content
    FROM (SELECT file_name, line_no, unnest(raw) AS field, generate_subscripts(raw, 1) AS place
          FROM lines)),
places AS (
    SELECT file_name, name, kind, min(place) AS place
    FROM fields JOIN (VALUES {_DECLARED}) declared(name, kind) ON content = name
    WHERE line_no = 1 GROUP BY ALL),
cells AS (
    SELECT *, split_part(content, '.', 1) AS whole,
           regexp_full_match(content, '-?[0-9]+(\.0+)?') AS is_whole,
           CASE kind
               WHEN 'string' THEN true
               WHEN 'double' THEN regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
                                  AND isfinite(try_cast(content AS DOUBLE)) IS TRUE
               WHEN 'bigint' THEN is_whole AND try_cast(whole AS BIGINT) IS NOT NULL
               ELSE is_whole AND try_cast(whole AS INT) IS NOT NULL END AS fits
    FROM fields JOIN places USING (file_name, place)
    WHERE line_no <> 1 AND content NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')),
findings AS (
    SELECT file_name, line_no, bool_or(name = 'customer_id') AS has_id,
           arg_min(name, place) FILTER (NOT fits) AS misfit
    FROM cells GROUP BY ALL),
checked AS (
    SELECT file_name, line_no, line_text, misfit,
           CASE WHEN (width = header_width) IS NOT TRUE THEN 'shape'
                WHEN has_id IS NOT TRUE THEN 'no_id'
                WHEN misfit IS NOT NULL THEN 'number' END AS reason
    FROM lines LEFT JOIN findings USING (file_name, line_no)
    LEFT JOIN (SELECT file_name, width AS header_width FROM lines WHERE line_no = 1)
        USING (file_name)
    WHERE line_no <> 1)
"""

_TYPED_COLUMNS = ", ".join(
    f"(max({'whole' if 'int' in dtype else 'content'}) FILTER (name = '{name}'))::{dtype} AS {name}"
    for name, dtype in CUSTOMER_RECORD_SCHEMA.items()
)
_ACCEPTED = f"""
SELECT file_name, line_no, {_TYPED_COLUMNS}
FROM cells JOIN checked USING (file_name, line_no) WHERE reason IS NULL GROUP BY file_name, line_no
"""

CUSTOMER_CSV_INGEST = _CHECKED_LINES + _ACCEPTED

CUSTOMER_CSV_REJECTS = f"""{_CHECKED_LINES}
SELECT file_name, line_no, reason, if(reason = 'number', misfit, NULL) AS bad_column, line_text
FROM checked WHERE reason IS NOT NULL
"""


def with_derived_features(
    records_sql: str,
    duration: str = "avg_session_duration_mins",
    escalations: str = "support_escalations",
) -> str:
    """Return SQL that adds the eight derived feature columns to the ``records_sql`` query."""
    return f"""
    SELECT *,
           num_support_calls / tenure_months AS support_rate,
           total_charges / tenure_months AS spend_per_month,
           num_logins_30d * {duration} / 30 AS engagement_score,
           ((days_since_last_activity > 30) IS TRUE)::INT AS is_recently_inactive,
           ((tenure_months > 24) IS TRUE)::INT AS is_long_tenure,
           ((monthly_charges > quantile_cont(monthly_charges, 0.75) OVER ()) IS TRUE)::INT
               AS is_high_spender,
           {escalations} / if(num_support_calls < 1, 1, num_support_calls) AS escalation_rate,
           ((monthly_charges > spend_per_month) IS TRUE)::INT AS charge_increase_flag
    FROM (SELECT * REPLACE (if(tenure_months < 1, 1, tenure_months) AS tenure_months)
          FROM ({records_sql}))"""


def _column_or_default_sql(name: str, default: int) -> str:
    files_with_column = f"SELECT file_name FROM places WHERE name = '{name}'"
    return f"if(file_name IN ({files_with_column}), {name}, {default})"


LOAD_AND_PREPARE = _CHECKED_LINES + with_derived_features(
    _ACCEPTED,
    duration=_column_or_default_sql("avg_session_duration_mins", 1),
    escalations=_column_or_default_sql("support_escalations", 0),
)

CUSTOMER_SEGMENTS_UPSERT = """
SELECT customer_id, segment_id, segment_label, retention_tactic, scored_at
FROM (FROM customer_segments
      UNION ALL BY NAME
      SELECT * REPLACE (coalesce(scored_at, TIMESTAMP '2024-02-15') AS scored_at) FROM scoring_feed
      WHERE length(customer_id) <= 50 AND coalesce(length(segment_label), 0) <= 50)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY scored_at DESC NULLS LAST, feed_id DESC NULLS LAST) = 1
"""

CHURN_PREDICTIONS_UPSERT = f"""
WITH fresh AS (
    FROM {FEED} WHERE customer_id IS NOT NULL AND churn_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY coalesce(scored_at, TIMESTAMP '2024-02-15') DESC, feed_id DESC) = 1)
SELECT coalesce(fresh.customer_id, kept.customer_id) AS customer_id,
       coalesce(fresh.churn_probability, kept.churn_probability) AS churn_probability,
       CASE WHEN kept.customer_id IS NULL THEN 'inserted'
            WHEN feed_id IS NULL OR fresh.churn_probability = kept.churn_probability THEN 'kept'
            ELSE 'updated' END AS outcome
FROM {STORED_SCORES} kept FULL JOIN fresh ON fresh.customer_id = kept.customer_id
"""

SCORING_FEED_REJECTS = f"""
SELECT feed_id, target_table, reason, customer_id
FROM (SELECT feed_id, customer_id,
             coalesce(if(customer_id IS NULL, 'no_id', NULL),
                      if(churn_probability IS NULL, 'no_score', NULL),
                      if(abs(churn_probability - 0.5) > 0.5, 'score_out_of_range', NULL))
                 AS churn_predictions,
             coalesce(if(customer_id IS NULL, 'no_id', NULL),
                      if(length(customer_id) > 50, 'id_too_long', NULL),
                      if(length(segment_label) > 50, 'label_too_long', NULL)) AS customer_segments
      FROM {FEED})
UNPIVOT (reason FOR target_table IN (churn_predictions, customer_segments))
"""

SEGMENT_MIGRATION = f"""
SELECT earlier.customer_id IS NULL AS is_new, earlier.segment_label AS from_label,
       loaded.segment_label AS to_label, count(*) AS n_customers,
       round(sum(monthly_charges), 2) AS mrr
FROM ({CUSTOMER_SEGMENTS_UPSERT}) loaded
LEFT JOIN customer_segments earlier ON earlier.customer_id = loaded.customer_id
LEFT JOIN {BILLING} bills ON bills.customer_id = loaded.customer_id
GROUP BY ALL
"""
