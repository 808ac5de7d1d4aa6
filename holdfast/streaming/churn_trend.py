"""Incrementally maintain monthly cancellations and lost revenue from the customer stream."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.feature_base import deduplicate_billing
from holdfast.operators.warehouse_reports import TREND_KEY, count_monthly_cancellations
from holdfast.session import cached
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import Store
from holdfast.sources.tables import read_table
from holdfast.streaming.runner import Pace, read_stream, run_stream

TREND_TABLE = KeyedTable("churn_trend", TREND_KEY)


def keep_churn_trend(
    spark: SparkSession,
    customers_path: str,
    warehouse: str,
    target: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the customer stream to the warehouse billing table and upsert the changed months.

    Reuses the batch report's aggregation, so the streaming state holds one row per report row.
    Billing is deduplicated, partitioned and sorted once, so a batch shuffles only its own rows.
    """
    customers = read_stream(spark, customers_path, "customers", pace)
    billing = deduplicate_billing(read_table(spark, warehouse, "billing"))
    charges = billing.select("customer_id", "monthly_charges").sortWithinPartitions(
        "customer_id"
    )
    store = Store(spark, target)
    with cached(charges):
        trend = count_monthly_cancellations(customers, charges)
        run_stream(TREND_TABLE.name, trend, store, TREND_TABLE.upsert, pace)
    return TREND_TABLE.read(store)
