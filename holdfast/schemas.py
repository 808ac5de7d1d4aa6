"""Declared input schemas and the feature columns used by the models."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# The categorical and numeric columns of a customer record, in extract column order.
CATEGORICAL_COLUMNS = (
    "contract_type",
    "payment_method",
    "internet_service",
    "customer_segment",
    "region",
    "acquisition_channel",
)

MEASURE_SCHEMA: Schema = {
    "tenure_months": "bigint",
    "monthly_charges": "double",
    "total_charges": "double",
    "num_products": "bigint",
    "num_support_calls": "bigint",
    "support_escalations": "bigint",
    "days_since_last_activity": "bigint",
    "avg_session_duration_mins": "double",
    "num_logins_30d": "bigint",
    "num_transactions_90d": "bigint",
    "total_spend_90d": "double",
    "nps_score": "double",
    "contract_months_remaining": "bigint",
}

CUSTOMER_RECORD_SCHEMA: Schema = {
    "customer_id": "string",
    **MEASURE_SCHEMA,
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
    "churned": "int",
}

# Optional extract columns, with the neutral default that formulas use when they are absent.
OPTIONAL_MEASURE_DEFAULTS = {"avg_session_duration_mins": 1, "support_escalations": 0}

# Numeric model inputs in feature vector order; the categorical features come after them.
NUMERIC_FEATURES = (
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_products",
    "num_support_calls",
    "days_since_last_activity",
    "avg_session_duration_mins",
    "num_logins_30d",
    "num_transactions_90d",
    "total_spend_90d",
    "support_escalations",
    "nps_score",
    "contract_months_remaining",
    "support_rate",
    "spend_per_month",
    "engagement_score",
    "is_recently_inactive",
    "is_long_tenure",
    "is_high_spender",
    "escalation_rate",
    "charge_increase_flag",
)

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "customers": {
        "customer_id": "string",
        **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
        "created_at": "timestamp_ntz",
        "churned_at": "timestamp_ntz",
    },
    "billing": {
        "customer_id": "string",
        "monthly_charges": "double",
        "total_charges": "double",
        "contract_months_remaining": "bigint",
    },
    "support_tickets": {
        "ticket_id": "bigint",
        "customer_id": "string",
        "escalated": "boolean",
        "created_at": "timestamp_ntz",
    },
    "login_sessions": {
        "session_id": "bigint",
        "customer_id": "string",
        "session_duration_mins": "double",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "customer_transactions": {
        "transaction_id": "bigint",
        "customer_id": "string",
        "amount": "double",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "nps_responses": {
        "customer_id": "string",
        "score": "double",
        "created_at": "timestamp_ntz",
    },
    "churn_predictions": {"customer_id": "string", "churn_probability": "double"},
    "customer_segments": {
        "customer_id": "string",
        "segment_id": "bigint",
        "segment_label": "string",
        "retention_tactic": "string",
        "scored_at": "timestamp_ntz",
    },
    "scoring_feed": {
        "feed_id": "bigint",
        "customer_id": "string",
        "churn_probability": "double",
        "segment_id": "bigint",
        "segment_label": "string",
        "retention_tactic": "string",
        "scored_at": "timestamp_ntz",
    },
    "customer_records": CUSTOMER_RECORD_SCHEMA,
    "customer_file_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# The two large event tables may be partitioned by the date of ``created_at``, ``loaded_at`` or
# both. Spark cannot push ``timestamp_ntz`` filters down to Parquet, so partition pruning on these
# columns is the only way to avoid a full scan.
DATE_PARTITION_SCHEMAS: Mapping[str, Schema] = dict.fromkeys(
    ["login_sessions", "customer_transactions"],
    {"created_date": "date", "loaded_date": "date"},
)


class MissingInputError(ValueError):
    """Raised when a required table, column or saved model is missing."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, names: Collection[str], input_name: str) -> None:
    """Raise ``MissingInputError`` listing any required columns that ``df`` lacks."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingInputError(
            f"{input_name} lacks the column(s) {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    input_name: str = "The input",
    optional: Collection[str] = (),
) -> DataFrame:
    """Select and cast the declared columns in schema order, replacing NaN with null."""
    require_columns(df, [name for name in schema if name not in optional], input_name)
    present = set(df.columns)
    return df.selectExpr(
        *(
            f"{_cast_sql(name, data_type)} AS `{name}`"
            for name, data_type in schema.items()
            if name in present
        )
    )


def _cast_sql(name: str, data_type: str) -> str:
    cast_expr = f"CAST(`{name}` AS {data_type})"
    return f"nanvl({cast_expr}, NULL)" if data_type == "double" else cast_expr
