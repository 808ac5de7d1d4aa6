"""Incrementally loaded, date-partitioned tables: feature snapshots and daily activity."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_literal
from holdfast.operators import daily_activity
from holdfast.operators.activity import prune_partitions_before
from holdfast.operators.feature_base import Tables
from holdfast.operators.snapshots import SNAPSHOT_TABLES, feature_snapshots
from holdfast.schemas import TABLE_SCHEMAS
from holdfast.session import (
    checkpoint,
    materialize,
    map_concurrently,
    run_concurrently,
    unsorted_writes,
)
from holdfast.sources.dated_log import DatePartitionedLog, activity_date_in
from holdfast.sources.store import Draft, Store
from holdfast.sources.tables import read_tables

SNAPSHOTS = "feature_snapshots"
DATES_PER_PASS = 6

DAILY_ACTIVITY = "daily_activity"
LOADED_THROUGH = "activity_loaded_through"
MERGED_ROWS = "activity_rows_by_day"
COUNTED_LOGINS = DatePartitionedLog("daily_activity_logins")

_LOGS = ("login_sessions", "customer_transactions")


def backfill_features(
    spark: SparkSession,
    source: str,
    target: str,
    dates: Sequence[date],
    rebuild: bool = False,
) -> DataFrame:
    """Publish a feature snapshot for each missing date, or for all ``dates`` with ``rebuild``.

    Each date is a separate partition, and other partitions are left untouched. Dates are computed
    and published in small batches, so an interrupted backfill loses little work.
    """
    store = Store(spark, target)
    existing_partitions = [] if rebuild else store.parts(SNAPSHOTS)
    missing_dates = [day for day in dates if str(day) not in existing_partitions]
    for start in range(0, len(missing_dates), DATES_PER_PASS):
        batch_dates = missing_dates[start : start + DATES_PER_PASS]
        snapshots = feature_snapshots(
            read_tables(spark, source, *SNAPSHOT_TABLES), batch_dates
        )
        with store.update() as draft:
            draft.replace_parts(
                SNAPSHOTS, snapshots, "snapshot_date", [*map(str, batch_dates)]
            )
    return store.read(SNAPSHOTS, [*map(str, dates)])


def merge_daily_activity(
    spark: SparkSession,
    source: str,
    target: str,
    loads: Sequence[datetime | None] = (None,),
) -> DataFrame:
    """Incrementally update the daily activity table, running one load per cutoff in ``loads``.

    A load takes the rows with a ``loaded_at`` before its cutoff, or all rows if the cutoff is None.
    Each source table resumes from its own watermark (its latest merged ``loaded_at``), so one may
    lag behind the other. Rows exactly at the watermark may still have been arriving, so they are
    read again and those already merged are subtracted. Late rows that arrive behind their table's
    watermark are only picked up by ``repair_daily_activity``.

    This state is committed together with the data, so no load is ever applied twice. All loads
    share one scan of the input, and each rewrites only the date partitions that it has rows for.
    """
    store = Store(spark, target)
    logs = read_tables(spark, source, *_LOGS)
    with unsorted_writes(spark):
        unmerged = map_concurrently(
            spark, partial(_stage_unmerged_rows, store, logs, loads), _LOGS
        )
    for load_no in range(len(loads)):
        _merge_load(
            store,
            {
                name: _get_rows_for_load(store, unmerged, load_no, name)
                for name in _LOGS
            },
        )
    return store.read(DAILY_ACTIVITY).drop("spend_millionths")


def repair_daily_activity(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge new rows, then rebuild the days whose row counts have changed behind the watermark.

    Counts change when data arrives out of order or rows are deleted. Affected days are found by
    reconciling source row counts with merged row counts, so in-place updates are not detected.
    This scans three columns of the full logs: run it nightly rather than hourly.
    """
    merge_daily_activity(spark, source, target)
    store = Store(spark, target)
    logs = read_tables(spark, source, *_LOGS)
    source_dfs = {
        name: _get_rows_through_watermark(store, log_df, name)
        for name, log_df in logs.items()
    }

    def count_rows_by_day(name: str) -> dict[str, int]:
        return {
            str(day): n
            for day, n in source_dfs[name].groupBy("activity_date").count().collect()
        }

    source_counts = map_concurrently(spark, count_rows_by_day, source_dfs)
    merged_counts = store.notes.get(MERGED_ROWS, {})
    stale_partitions = {
        day
        for name in source_dfs
        for day, _ in source_counts[name].items() ^ merged_counts.get(name, {}).items()
    }
    if days := sorted(map(date.fromisoformat, stale_partitions)):
        sessions, transactions = map_concurrently(
            spark,
            lambda name: materialize(
                source_dfs[name].filter(activity_date_in(days)), "repair"
            ),
            source_dfs,
        ).values()
        logins = checkpoint(daily_activity.find_new_logins(sessions, None))
        rebuilt = daily_activity.add_load(None, logins, sessions, transactions)
        rebalanced = rebuilt.hint("rebalance", "activity_date")
        with store.update(**{MERGED_ROWS: source_counts}) as draft:
            COUNTED_LOGINS.replace_days(draft, logins, days)
            draft.replace_parts(
                DAILY_ACTIVITY, rebalanced, "activity_date", sorted(stale_partitions)
            )
    return store.read(DAILY_ACTIVITY).drop("spend_millionths")


def _get_rows_through_watermark(
    store: Store, log_df: DataFrame, name: str
) -> DataFrame:
    """Return a log's rows up to its watermark, which no later incremental load will pick up."""
    df = daily_activity.dated(log_df.select(*TABLE_SCHEMAS[name]))
    watermark = store.notes.get(LOADED_THROUGH, {}).get(name)
    if watermark is None:
        return df.limit(0)
    watermark = timestamp_literal(datetime.fromisoformat(watermark))
    merged_at_watermark = df.filter(F.col("loaded_at") == watermark).intersectAll(
        store.read(_at_mark(name))
    )
    return df.filter(F.col("loaded_at") < watermark).unionByName(merged_at_watermark)


def _stage_unmerged_rows(
    store: Store, logs: Tables, loads: Sequence[datetime | None], name: str
) -> DataFrame:
    """Stage a log's unmerged rows, each tagged with the ``load_no`` of the first load to cover it.

    All loads see the same snapshot of the log, so only an earlier run can have merged a row.
    """
    conditions = [
        F.col("loaded_at") < timestamp_literal(cutoff) if cutoff else F.lit(True)
        for cutoff in loads
    ]
    load_no_cases = [
        F.when(condition, index) for index, condition in enumerate(conditions)
    ]
    load_no = F.coalesce(*load_no_cases, F.lit(len(loads))).alias("load_no")
    log_df = logs[name]
    watermark = store.notes.get(LOADED_THROUGH, {}).get(name)
    if None not in loads:
        log_df = log_df.filter(
            F.col("loaded_at") < timestamp_literal(max(loads, default=datetime.min))
        )
    if watermark:
        watermark = timestamp_literal(datetime.fromisoformat(watermark))
        log_df = prune_partitions_before(
            log_df, "loaded_date", F.to_date(watermark)
        ).filter(log_df["loaded_at"] >= watermark)
    pending = daily_activity.dated(log_df.select(*TABLE_SCHEMAS[name]))
    staged = materialize(pending.select("*", load_no), "load", partition_by="load_no")
    if watermark is None:
        return staged
    merged_at_watermark = store.read(_at_mark(name)).select("*", load_no)
    new_at_watermark = checkpoint(
        staged.filter(F.col("loaded_at") == watermark).exceptAll(merged_at_watermark)
    )
    return staged.filter(F.col("loaded_at") > watermark).unionByName(new_at_watermark)


def _get_rows_for_load(
    store: Store, unmerged: Tables, number: int, name: str
) -> DataFrame:
    """Return a log's rows for one load. Only a table's initial load keeps null ``loaded_at``."""
    df = unmerged[name].filter(F.col("load_no") == number).drop("load_no")
    is_initial_load = name not in store.notes.get(LOADED_THROUGH, {})
    return df if is_initial_load else df.filter("loaded_at IS NOT NULL")


def _merge_load(store: Store, load: Tables) -> None:
    def collect_daily_stats(name: str) -> list[Row]:
        return (
            load[name]
            .groupBy("activity_date")
            .agg(F.max("loaded_at"), F.count("*"))
            .collect()
        )

    daily_stats = map_concurrently(store.spark, collect_daily_stats, load)
    last_loaded = {
        name: {day: loaded_at for day, loaded_at, _ in rows}
        for name, rows in daily_stats.items()
    }
    days = sorted(set().union(*last_loaded.values()))
    if not days and DAILY_ACTIVITY in store:
        return
    sessions, transactions = load.values()
    partitions = [*map(str, days)]
    with store.update() as draft:
        for name, rows in daily_stats.items():
            counts = draft.notes.setdefault(MERGED_ROWS, {}).setdefault(name, {})
            counts |= {
                str(day): counts.get(str(day), 0) + n_rows for day, _, n_rows in rows
            }
        counted_logins = COUNTED_LOGINS.read_days(draft, last_loaded["login_sessions"])
        new_logins = checkpoint(
            daily_activity.find_new_logins(sessions, counted_logins)
        )
        existing = draft.read_if_present(DAILY_ACTIVITY, partitions)
        merged = daily_activity.add_load(existing, new_logins, sessions, transactions)
        rebalanced = merged.hint("rebalance", "activity_date")
        updated_tables = [name for name in load if last_loaded[name]]
        run_concurrently(
            store.spark,
            lambda: COUNTED_LOGINS.append(
                draft, new_logins, last_loaded["login_sessions"]
            ),
            lambda: draft.replace_parts(
                DAILY_ACTIVITY, rebalanced, "activity_date", partitions
            ),
            *(
                partial(_advance_watermark, draft, name, load[name], last_loaded[name])
                for name in updated_tables
            ),
        )


def _advance_watermark(
    draft: Draft, name: str, merged: DataFrame, last_loaded: dict[date, datetime]
) -> None:
    """Set a table's watermark to its latest ``loaded_at``, and save all merged rows at that time.

    The filter also includes the activity dates, because Spark pushes date predicates down to
    Parquet but not TIMESTAMP_NTZ predicates.
    """
    watermarks = draft.notes.setdefault(LOADED_THROUGH, {})
    watermark = max(last_loaded.values())
    days = [day for day, loaded_at in last_loaded.items() if loaded_at == watermark]
    merged_at_watermark = merged.filter(
        activity_date_in(days) & (F.col("loaded_at") == timestamp_literal(watermark))
    )
    if watermarks.get(name) == watermark.isoformat():
        merged_at_watermark = merged_at_watermark.unionByName(
            draft.read(_at_mark(name))
        )
    draft.replace(_at_mark(name), merged_at_watermark)
    watermarks[name] = watermark.isoformat()


def _at_mark(name: str) -> str:
    return f"{name}_at_mark"
