"""Primary key and referential integrity checks for the tables used in the feature joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.feature_base import Tables
from holdfast.operators.joins import full_join_rollups, union_by_name

# The expected primary key of each audited table, or None if it has none.
TABLE_KEYS = {
    "billing": "customer_id",
    "support_tickets": "ticket_id",
    "login_sessions": "session_id",
    "customer_transactions": "transaction_id",
    "nps_responses": None,
    "churn_predictions": "customer_id",
    "customer_segments": "customer_id",
}


def validate_primary_key(df: DataFrame, key: str = "customer_id") -> None:
    """Fail, with a few examples, unless ``key`` is filled and unique."""
    violations = df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL").take(5)
    if violations:
        examples = ", ".join(
            f"{value!r} in {count} row(s)" for value, count in violations
        )
        raise ValueError(f"{key} must be filled and unique, but found {examples}")


def count_distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the exact distinct count of an integer column as a single row with ``n_keys``.

    Each id sets one bit in a 64-bit bitmap. Sequential ids share bitmaps, which makes the shuffle
    up to 64 times smaller than that of ``count(DISTINCT ...)``.
    """
    bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmaps = df.groupBy(F.shiftright(key, 6)).agg(F.bit_or(bit_mask).alias("word"))
    return bitmaps.agg(F.zeroifnull(F.sum(F.bit_count("word"))).alias("n_keys"))


def audit_integrity(
    tables: Tables, table_names: Sequence[str] = tuple(TABLE_KEYS)
) -> DataFrame:
    """Report orphaned rows, missing customers, max rows per customer and duplicate keys per table.

    Every table, including ``customers``, is first aggregated to one row count per customer id.
    Combining these counts avoids a separate join per table and is not affected by skew.
    """
    counts_by_customer = full_join_rollups(
        tables[name].groupBy("customer_id").agg(F.count("*").alias(name))
        for name in ["customers", *table_names]
    ).fillna(0)
    coverage = counts_by_customer.selectExpr(
        f"inline(array({', '.join(map(_coverage_sql, table_names))}))"
    )
    distinct_key_counts = [
        count_distinct_ids(tables[name], key).withColumn("table_name", F.lit(name))
        for name in table_names
        if (key := TABLE_KEYS[name]) not in (None, "customer_id")
    ]
    return (
        union_by_name([coverage, *distinct_key_counts])
        .groupBy("table_name")
        .agg(*(F.max(metric).alias(metric) for metric in coverage.columns[1:]))
        .selectExpr("* EXCEPT (n_keys)", "n_rows - n_keys AS n_repeated_keys")
    )


def _coverage_sql(table: str) -> str:
    """Build SQL for a struct of coverage metrics from the per-customer row counts of ``table``."""

    def aggregate_where(condition: str, aggregate: str = "sum") -> str:
        return f"ifnull({aggregate}({table}) FILTER (WHERE {condition}), 0)"

    n_keys = (
        f"count_if({table} > 0)"
        if TABLE_KEYS[table] == "customer_id"
        else "bigint(NULL)"
    )
    return f"""struct(
        '{table}' AS table_name,
        ifnull(sum({table}), 0) AS n_rows,
        {aggregate_where("customer_id IS NULL")} AS n_without_customer,
        {aggregate_where("customer_id IS NOT NULL AND customers = 0")} AS n_unknown_customer,
        count_if(customers > 0 AND {table} = 0) AS n_customers_absent,
        {aggregate_where("customer_id IS NOT NULL", "max")} AS max_rows_per_customer,
        {n_keys} AS n_keys)"""
