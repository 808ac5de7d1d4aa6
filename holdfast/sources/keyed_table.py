"""Store tables for frequent appends or upserts, with write cost proportional to the changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import filter_to_batch_customers
from holdfast.sources.store import Draft, Store

MAX_PARTS = 16


def append_with_compaction(
    draft: Draft, name: str, df: DataFrame, sort_by: Sequence[str]
) -> None:
    """Append rows to a dataset, compacting as needed to stay within ``MAX_PARTS`` parts."""
    if parts_to_compact := _select_parts_to_compact(draft, name):
        df = df.unionByName(draft.take_out(name, parts_to_compact))
    draft.append(name, df.sortWithinPartitions(*sort_by))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: writes append versioned rows, and reads keep the latest per key.

    At ``MAX_PARTS`` parts, the small recent parts are compacted into one to keep reads cheap. Files
    are sorted by key to enable Parquet data skipping on key lookups. A key may have multiple rows,
    which are replaced together.
    """

    name: str
    key: tuple[str, ...]

    @classmethod
    def named(cls, store: Store, name: str) -> "KeyedTable | None":
        """Look up a keyed table by name, or return None if it has never received an upsert."""
        key = store.notes.get(f"{name}_key")
        return cls(name, tuple(key)) if key else None

    def read(self, store: Store | Draft) -> DataFrame:
        return self._current(store, store.read(self.name))

    def rows_for(self, store: Store | Draft, batch_df: DataFrame) -> DataFrame | None:
        """Return current rows for customers in ``batch_df``, or None before the first upsert."""
        if self.name not in store:
            return None
        matched_df = filter_to_batch_customers(
            store.read(self.name), batch_df, ", ".join(self.key)
        )
        return self._current(store, matched_df)

    def upsert(
        self, draft: Draft, changes_df: DataFrame, withdraw_where: str = "false"
    ) -> DataFrame:
        """Replace the rows of every key in ``changes_df`` and return the new rows as written.

        Rows matching the SQL predicate ``withdraw_where`` are tombstones that delete their key.
        """
        version = draft.current().number
        draft.notes[f"{self.name}_key"] = self.key
        df = changes_df.selectExpr(
            "*", f"{version}L AS _version", f"{withdraw_where} AS _withdrawn"
        )
        if parts_to_compact := _select_parts_to_compact(draft, self.name):
            df = self._newest(
                df.unionByName(draft.take_out(self.name, parts_to_compact))
            )
        if not draft.parts(self.name):
            df = df.filter("NOT _withdrawn")
        written_df = draft.append(self.name, df.sortWithinPartitions(*self.key))
        return written_df.filter(f"_version = {version} AND NOT _withdrawn").select(
            *changes_df.columns
        )

    def _current(self, store: Store | Draft, df: DataFrame) -> DataFrame:
        if len(store.parts(self.name)) > 1:
            df = self._newest(df).filter("NOT _withdrawn")
        return df.drop("_version", "_withdrawn")

    def _newest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        return (
            df.withColumn("_age", F.rank().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )


def _select_parts_to_compact(draft: Draft, name: str) -> list[str]:
    """Select the most recent parts for compaction once a dataset has ``MAX_PARTS`` parts.

    Scan from newest to oldest, stopping before a part more than twice the total size selected so
    far. A large, old part is therefore rewritten only once newer data reaches half its size.
    """
    parts = draft.parts(name)
    if len(parts) < MAX_PARTS:
        return []
    sizes = draft.sizes(name)
    start_index = len(parts) - 1
    while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
        start_index -= 1
    return parts[start_index:]
