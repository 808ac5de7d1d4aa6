"""Detect inactivity spells longer than 30 days, and retract those invalidated by new sessions.

A spell is caused by the absence of activity, so no incoming row signals its start. The stream
therefore stores activity gaps, which are independent of the as-of date, and recomputes all their
durations when that date changes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import day, utc_now
from holdfast.functions.risk import INACTIVE_AFTER_DAYS
from holdfast.operators.daily_activity import dated
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import Draft, Store
from holdfast.streaming.runner import Pace, read_stream, run_stream

GAPS_TABLE = KeyedTable("silences", ("customer_id",))
SPELLS_TABLE = KeyedTable("inactivity_spells", ("customer_id",))

_AS_OF_KEY = "inactivity_spells_measured_on"


def collect_active_days(sessions: DataFrame) -> DataFrame:
    """Collect each customer's sorted active ``days``, bounded by date range, not session volume."""
    active_days = F.sort_array(F.collect_set("activity_date")).alias("days")
    return dated(sessions).groupBy("customer_id").agg(active_days)


def find_inactivity_gaps(customer_days: DataFrame) -> DataFrame:
    """Return each customer's long gaps between active days, plus the open-ended gap after the last."""
    gaps_expr = """transform(days, (active, i) ->
        struct(active AS last_active_date, get(days, i + 1) AS returned_date))"""
    is_short = (
        f"datediff(gap.returned_date, gap.last_active_date) <= {INACTIVE_AFTER_DAYS}"
    )
    long_gaps_expr = f"filter({gaps_expr}, gap -> ({is_short}) IS NOT TRUE)"
    return customer_days.selectExpr("customer_id", f"inline_outer({long_gaps_expr})")


def with_days_inactive(gaps: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_inactive`` as of the given date, setting any later ``returned_date`` to null."""
    as_of_col = day(as_of)
    returned_date = F.when(F.col("returned_date") <= as_of_col, F.col("returned_date"))
    days_inactive = F.datediff(F.coalesce(returned_date, as_of_col), "last_active_date")
    return gaps.withColumns(
        {"returned_date": returned_date, "days_inactive": days_inactive}
    )


def keep_inactivity_spells(
    spark: SparkSession,
    sessions_path: str,
    target: str,
    as_of: date | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replace all inactivity spells of each customer with a session in the batch.

    ``as_of`` defaults to the current UTC date. Changing the date never rereads sessions.
    """

    def get_report_date() -> date:
        return as_of or utc_now().date()

    def process_batch(draft: Draft, customer_days: DataFrame) -> None:
        updated_gaps = GAPS_TABLE.upsert(draft, find_inactivity_gaps(customer_days))
        report_date = get_report_date()
        is_same_date = draft.notes.get(_AS_OF_KEY) == str(report_date)
        _replace_spells(
            draft, updated_gaps if is_same_date else GAPS_TABLE.read(draft), report_date
        )

    sessions = read_stream(spark, sessions_path, "login_sessions", pace)
    store = Store(spark, target)
    run_stream(
        SPELLS_TABLE.name, collect_active_days(sessions), store, process_batch, pace
    )
    if store.notes[_AS_OF_KEY] != str(get_report_date()):
        with store.update() as draft:
            _replace_spells(draft, GAPS_TABLE.read(draft), get_report_date())
    return SPELLS_TABLE.read(store)


def _replace_spells(draft: Draft, gaps: DataFrame, as_of: date) -> None:
    is_too_short = f"days_inactive <= {INACTIVE_AFTER_DAYS}"
    SPELLS_TABLE.upsert(
        draft, with_days_inactive(gaps, as_of), withdraw_where=is_too_short
    )
    draft.notes[_AS_OF_KEY] = str(as_of)
