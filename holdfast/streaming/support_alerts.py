"""Emit one alert per customer with more than five support calls.

A streaming aggregation counts each customer's calls. The alert also needs the timestamp of the
sixth call, and no built-in aggregate retains only the earliest six, so each batch appends its
earliest calls to a log. The log is read only for customers in the batch who exceed the threshold.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.risk import HIGH_SUPPORT, MAX_USUAL_SUPPORT_CALLS
from holdfast.operators.activity import support_activity
from holdfast.operators.joins import (
    left_join_on_customer,
    filter_to_batch_customers,
    union_by_name,
)
from holdfast.session import checkpoint
from holdfast.sources.keyed_table import KeyedTable, append_with_compaction
from holdfast.sources.store import Draft, Store
from holdfast.streaming.runner import Pace, read_stream, run_stream

CALL_TIMES = "support_call_times"
ALERTS_TABLE = KeyedTable("support_alerts", ("customer_id",))

_ALERT_CALL_NUMBER = MAX_USUAL_SUPPORT_CALLS + 1


def get_earliest_calls(tickets: DataFrame) -> DataFrame:
    """Return each customer's timestamped tickets up to the alerting one, numbered by ``call``.

    Spark applies the row number limit within each task before the shuffle.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("created_at")
    return (
        tickets.filter("customer_id IS NOT NULL AND created_at IS NOT NULL")
        .select(
            "customer_id",
            "created_at",
            F.row_number().over(customer_window).alias("call"),
        )
        .filter(f"call <= {_ALERT_CALL_NUMBER}")
    )


def build_alerts(call_counts: DataFrame, call_times: DataFrame) -> DataFrame:
    """Return customers above the threshold, with the timestamp of the call that exceeded it."""
    above_threshold = call_counts.filter(HIGH_SUPPORT)
    earliest_calls = get_earliest_calls(
        filter_to_batch_customers(call_times, above_threshold, "created_at")
    )
    alert_calls = earliest_calls.filter(f"call = {_ALERT_CALL_NUMBER}")
    return left_join_on_customer(
        above_threshold, alert_calls.withColumnRenamed("created_at", "crossed_at")
    ).select("customer_id", "crossed_at", "num_support_calls", "support_escalations")


def keep_support_alerts(
    spark: SparkSession, tickets_path: str, target: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert alerts as customers exceed the threshold. A late ticket may move an alert earlier."""

    def process_batch(draft: Draft, counts_and_times: DataFrame) -> None:
        batch = checkpoint(counts_and_times)
        append_with_compaction(
            draft, CALL_TIMES, get_earliest_calls(batch).drop("call"), ["customer_id"]
        )
        ALERTS_TABLE.upsert(draft, build_alerts(batch, draft.read(CALL_TIMES)))

    store = Store(spark, target)
    tickets = read_stream(spark, tickets_path, "support_tickets", pace)
    combined_stream = union_by_name(
        [support_activity(tickets), tickets.select("customer_id", "created_at")]
    )
    run_stream(ALERTS_TABLE.name, combined_stream, store, process_batch, pace)
    return ALERTS_TABLE.read(store)
