"""Sums and rounded means that are deterministic regardless of partitioning.

Amounts are summed as integer micros (millionths) stored in doubles. This is exact up to nine
billion, is no less accurate than a plain sum above that, never overflows and, unlike a
high-precision decimal, stays on Spark's fast path. Rounding then needs only one division of
integer values, so exact ties are detected correctly.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rounding = Callable[[Column], Column]

MILLION = 1e6


def half_away(value: Column) -> Column:
    """Round half away from zero, matching the warehouse reports."""
    return F.round(value)


def half_even(value: Column) -> Column:
    """Round half to even, matching the dashboards. Adding 0 normalizes negative zero."""
    return F.rint(value) + 0.0


def millionths(amount_col: str) -> Column:
    """Scale ``amount_col`` to micros, which are integral unless it has over six decimal places."""
    scaled = f"`{amount_col}` * {MILLION}D"
    return F.expr(
        f"if(rint({scaled}) / {MILLION}D = `{amount_col}`, rint({scaled}), {scaled})"
    )


def micros_to_dollars(total_micros: Column) -> Column:
    """Convert a total in micros to dollars, rounded to the nearest cent."""
    return half_away(total_micros / (MILLION / 100)) / 100


def money_sum(amount_col: str) -> Column:
    """Sum a dollar column and round to the nearest cent; null if there are no non-null values."""
    return micros_to_dollars(F.sum(millionths(amount_col)))


def rounded_mean(
    value: str, digits: int, rounding: Rounding, percent: bool = False
) -> Column:
    """Return a column's mean, optionally as a percentage, rounded to ``digits`` decimal places.

    The result is null if there are no non-null values.
    """
    micros_per_unit = MILLION / 10 ** (digits + 2 if percent else digits)
    scaled_mean = F.try_divide(
        F.sum(millionths(value)), F.count(value) * micros_per_unit
    )
    return rounding(scaled_mean) / 10**digits
