"""An append-only, date-partitioned dataset in a store, designed for reading a few days at once."""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.store import Draft, Store

MAX_PARTS_PER_PERIOD = 8

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DatePartitionedLog:
    """Rows partitioned by ``activity_date`` into sorted parts that each span ``period_days`` days.

    Reading or appending to a period opens only that period's files, regardless of history size.

    If ``gather`` is true, new rows are rebalanced into a few files per period. Otherwise each task
    writes one file for each of its periods, and rows are shuffled only during compaction.
    """

    name: str
    period_days: int = 1
    gather: bool = True

    def days(self, store: Store | Draft) -> set[date]:
        """Return every date in the periods that have data."""
        period_starts = map(_parse_period_start, store.parts(self.name))
        return {
            start + timedelta(days=n)
            for start in period_starts
            for n in range(self.period_days)
        }

    def append(self, draft: Draft, df: DataFrame, days: Collection[date]) -> None:
        """Append rows, which must all fall on ``days``, and compact periods with too many parts."""
        periods = self._periods(days)
        part_counts = Counter(map(_parse_period_start, draft.parts(self.name)))
        if periods_to_compact := {
            period for period in periods if part_counts[period] >= MAX_PARTS_PER_PERIOD
        }:
            df = df.unionByName(
                draft.take_out(self.name, self._parts(draft, periods_to_compact))
            )
        period_start_sql = f"date_sub(activity_date, pmod(unix_date(activity_date), {self.period_days}))"
        labelled_df = df.withColumn("part", F.expr(period_start_sql))
        if self.gather or periods_to_compact:
            labelled_df = labelled_df.hint("rebalance", "part")
        sorted_df = labelled_df.sortWithinPartitions("part", df.columns[0])
        draft.append_parts(self.name, sorted_df, [*map(str, sorted(periods))])

    def replace_days(self, draft: Draft, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the rows for ``days`` with ``df``, leaving other dates unchanged."""
        if self.name in draft:
            existing_df = draft.take_out(
                self.name, self._parts(draft, self._periods(days))
            )
            df = df.unionByName(existing_df.filter(~activity_date_in(days)))
        self.append(draft, df, days)

    def read_days(
        self, store: Store | Draft, days: Collection[date]
    ) -> DataFrame | None:
        """Return the rows for ``days``, or None if nothing has been appended yet."""
        df = store.read_if_present(self.name, self._parts(store, self._periods(days)))
        return None if df is None else df.filter(activity_date_in(days))

    def _periods(self, days: Collection[date]) -> set[date]:
        return {
            day - timedelta(days=(day - _EPOCH).days % self.period_days) for day in days
        }

    def _parts(self, store: Store | Draft, periods: set[date]) -> list[str]:
        return [
            part
            for part in store.parts(self.name)
            if _parse_period_start(part) in periods
        ]


def activity_date_in(days: Collection[date]) -> Column:
    """Return a predicate matching rows whose ``activity_date`` is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
    return F.expr(f"activity_date IN ({date_literals})")


def _parse_period_start(part: str) -> date:
    return date.fromisoformat(part.partition("@")[0])
