"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def day(value: date) -> Column:
    """Return a ``DATE`` literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def timestamp_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def start_of_day(date_col: Column, offset_days: int = 0) -> Column:
    """Return midnight at the start of the day ``offset_days`` days after ``date_col``."""
    return F.date_add(date_col, offset_days).cast("timestamp_ntz")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries crossed; for example, 31 January to 1 February is one."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months.cast("bigint")


def churned_by(as_of: Column) -> Column:
    """Return the churn label: 1 if ``churned_at`` is at or before the start of the day, else 0."""
    return F.when(F.col("churned_at") <= start_of_day(as_of), 1).otherwise(0)
