"""Tests that streams match batch results despite out-of-order data, restarts and replays."""

import os
import random
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from holdfast.operators import activity
from holdfast.operators.joins import full_join_rollups, union_by_name
from holdfast.queries import LOAD_TIME, REPORT_DATE, loading_sql, streams_sql
from holdfast.queries.features import engineer_features
from holdfast.schemas import TABLE_SCHEMAS, MissingInputError
from holdfast.sources import dated_log
from holdfast.sources.store import Draft, Store
from holdfast.sources.tables import read_tables, table_path
from holdfast.streaming import daily_engagement, file_scoring
from holdfast.streaming.activity_features import (
    PARTIALS_LOG,
    compute_daily_partials,
    keep_activity_features,
)
from holdfast.streaming.churn_trend import keep_churn_trend
from holdfast.streaming.inactivity_spells import keep_inactivity_spells
from holdfast.streaming.support_alerts import keep_support_alerts
from holdfast.streaming.tier_changes import keep_tier_changes
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    parse_timestamp,
    column,
    create_dataframe,
    get_written_row_counts,
    connect_duckdb,
    stopping_at_publication,
)

# Maps each streaming job to (input tables, SQL for the expected output, extra kwargs factory).
STREAM_CASES = {
    keep_activity_features: (
        ["login_sessions", "customer_transactions"],
        streams_sql.STREAM_ACTIVITY_FEATURES,
        lambda source: {"as_of": REPORT_DATE},
    ),
    daily_engagement.keep_daily_engagement: (
        ["login_sessions"],
        streams_sql.STREAM_DAILY_ENGAGEMENT,
        lambda source: {"warehouse": source},
    ),
    keep_support_alerts: (
        ["support_tickets"],
        streams_sql.STREAM_SUPPORT_ALERTS,
        lambda source: {},
    ),
    keep_inactivity_spells: (
        ["login_sessions"],
        streams_sql.STREAM_INACTIVITY_SPELLS,
        lambda source: {"as_of": REPORT_DATE},
    ),
    keep_churn_trend: (
        ["customers"],
        streams_sql.STREAM_CHURN_TREND,
        lambda source: {"warehouse": source},
    ),
    keep_tier_changes: (
        ["scoring_feed"],
        streams_sql.STREAM_RISK_TIER_CHANGES,
        lambda source: {"load_time": LOAD_TIME},
    ),
}


def write_landing_batch(
    source: str, table: str, landing_dir: Path, batch_index: int, of: int
) -> None:
    """Shuffle a table, split it into ``of`` batches and write one to the landing directory."""
    arrow_table = pq.read_table(table_path(source, table))
    shuffled_indices = random.Random(0).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(shuffled_indices[batch_index::of]),
        landing_dir / f"{batch_index}.parquet",
    )


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward_source, tmp_path, job
):
    tables, expected_sql, make_kwargs = STREAM_CASES[job]
    for table in tables:
        (tmp_path / table).mkdir()

    def run_with_batch(batch_index: int | None):
        for table in tables if batch_index is not None else ():
            write_landing_batch(
                awkward_source, table, tmp_path / table, batch_index, of=3
            )
        paths = [str(tmp_path / table) for table in tables]
        return job(
            spark, *paths, target=f"{tmp_path}/target", **make_kwargs(awkward_source)
        )

    assert run_with_batch(None).count() == 0
    with stopping_at_publication():
        run_with_batch(0)
    with stopping_at_publication(just_after=True):
        run_with_batch(1)
    run_with_batch(None)
    assert_same_rows(
        run_with_batch(2), connect_duckdb(awkward_source).sql(expected_sql)
    )


def test_late_sessions_split_and_retract_inactivity_spells(spark, tmp_path):
    def run_with_sessions(*days: str, as_of=REPORT_DATE):
        sessions_df = create_dataframe(
            spark,
            [(1, "a", 1.0, parse_timestamp(day), parse_timestamp(day)) for day in days],
            "login_sessions",
        )
        sessions_df.write.mode("append").parquet(f"{tmp_path}/landing")
        spells_df = keep_inactivity_spells(
            spark, f"{tmp_path}/landing", f"{tmp_path}/target", as_of
        )
        return sorted(column(spells_df, "days_inactive"))

    assert run_with_sessions("2023-12-01", "2024-02-10") == [71]
    assert run_with_sessions("2024-01-05") == [35, 36]
    assert run_with_sessions("2023-12-31", "2024-01-11") == []
    assert run_with_sessions("2023-11-30", as_of=date(2024, 3, 12)) == [31]


def test_spells_update_for_as_of_date_without_new_sessions(
    spark, awkward_source, tmp_path
):
    sessions_path = table_path(awkward_source, "login_sessions")
    current_spells = keep_inactivity_spells(
        spark, sessions_path, str(tmp_path)
    ).collect()
    inactive_customer_ids = [
        row.customer_id for row in current_spells if row.returned_date is None
    ]
    assert sorted(inactive_customer_ids) == sorted(
        {row.customer_id for row in current_spells}
    )
    assert_same_rows(
        keep_inactivity_spells(spark, sessions_path, str(tmp_path), REPORT_DATE),
        connect_duckdb(awkward_source).sql(streams_sql.STREAM_INACTIVITY_SPELLS),
    )


def test_activity_log_shuffles_only_when_compacting_a_week(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [(row_id, "a", 1.0, LOAD_TIME, LOAD_TIME) for row_id in range(5)]
    sessions_df = create_dataframe(spark, rows, "login_sessions").selectExpr(
        "*", "true AS is_session"
    )
    partials_df = compute_daily_partials(
        union_by_name(
            [sessions_df, create_dataframe(spark, rows, "customer_transactions")]
        )
    )
    store = Store(spark, str(tmp_path))
    original_append_parts = Draft.append_parts
    shuffle_flags = []

    def explain_and_append(draft, name, df, labels):
        df.explain()
        shuffle_flags.append("Exchange" in capsys.readouterr().out)
        original_append_parts(draft, name, df, labels)

    monkeypatch.setattr(Draft, "append_parts", explain_and_append)
    monkeypatch.setattr(dated_log, "MAX_PARTS_PER_PERIOD", 2)
    for _ in range(3):
        with store.update() as draft:
            PARTIALS_LOG.append(draft, partials_df, [REPORT_DATE])
    assert shuffle_flags == [False, False, True]
    assert (
        len(store.parts(PARTIALS_LOG.name)) == 1
        and store.read(PARTIALS_LOG.name).count() == 30
    )


def test_features_count_duplicate_and_incomplete_rows_across_batches(spark, tmp_path):
    tables = STREAM_CASES[keep_activity_features][0]
    paths = [*(str(tmp_path / table) for table in tables), f"{tmp_path}/target"]
    early_ts = parse_timestamp("2024-02-01")
    late_ts = parse_timestamp("2024-02-14")

    def run_with_rows(*rows):
        for table, path in zip(tables, paths):
            pq.write_to_dataset(create_arrow_table(rows, TABLE_SCHEMAS[table]), path)
        return sorted(keep_activity_features(spark, *paths, REPORT_DATE).collect())

    duplicate_rows = [(1, "a", 2.0, early_ts)] * 3
    incomplete_rows = [
        (None, "a", 6.0, early_ts),
        (2, "b", float("nan"), early_ts),
        (3, "b", None, early_ts),
    ]
    null_key_rows = [(4, None, 9.0, early_ts), (5, "c", 9.0, None)]
    assert run_with_rows(*duplicate_rows, *incomplete_rows, *null_key_rows) == [
        ("a", 1, 3.0, early_ts, 4, 12.0),
        ("b", 2, None, early_ts, 2, None),
    ]
    assert run_with_rows((1, "a", 8.0, late_ts), *[(1, "b", 1.0, late_ts)] * 2) == [
        ("a", 1, 4.0, late_ts, 5, 20.0),
        ("b", 3, 1.0, late_ts, 4, 2.0),
    ]


def test_features_update_for_as_of_date_without_rereading_input(
    spark, awkward_source, tmp_path
):
    tables = STREAM_CASES[keep_activity_features][0]
    sessions_df, transactions_df = read_tables(spark, awkward_source, *tables).values()
    paths = [*(str(tmp_path / table) for table in tables), f"{tmp_path}/target"]
    for table in tables:
        write_landing_batch(awkward_source, table, tmp_path / table, 0, of=2)
    keep_activity_features(spark, *paths, date(2023, 9, 1))
    for table in tables:
        # Empty the first batch on purpose, so that a replay would miss its rows.
        pq.write_table(
            create_arrow_table([], TABLE_SCHEMAS[table]), tmp_path / table / "0.parquet"
        )
        write_landing_batch(awkward_source, table, tmp_path / table, 1, of=2)

    for as_of in (REPORT_DATE, date(2024, 3, 9), date(2024, 1, 20)):
        features_df = keep_activity_features(spark, *paths, as_of)
        ever_paid_df = activity.transaction_activity(
            transactions_df, as_of, 36_500
        ).select("customer_id")
        logins_df = activity.login_activity(sessions_df, as_of)
        spend_df = activity.transaction_activity(transactions_df, as_of)
        expected_df = full_join_rollups([logins_df, spend_df, ever_paid_df]).select(
            features_df.columns
        )
        assert_same_rows(
            features_df,
            expected_df.fillna(0, ["num_logins_30d", "num_transactions_90d"]),
        )


@pytest.mark.parametrize(
    "job, row",
    [
        (keep_activity_features, (-1, "CUST_00000007", 1.0, LOAD_TIME, LOAD_TIME)),
        (
            daily_engagement.keep_daily_engagement,
            (-1, "CUST_00000007", 1.0, LOAD_TIME, LOAD_TIME),
        ),
        (keep_support_alerts, (-1, "CUST_00000007", True, LOAD_TIME)),
        (keep_churn_trend, {"customer_id": "new", "churned_at": LOAD_TIME}),
        (keep_tier_changes, (10**9, "CUST_00000007", 0.99)),
    ],
)
def test_single_row_batch_writes_only_changed_rows(spark, source, tmp_path, job, row):
    tables, _, make_kwargs = STREAM_CASES[job]
    paths = [str(tmp_path / table) for table in tables]
    store = Store(spark, f"{tmp_path}/target")
    for table in tables:
        write_landing_batch(source, table, tmp_path / table, 0, of=1)
    job(spark, *paths, target=store.path, **make_kwargs(source))
    assert max(get_written_row_counts(store).values()) > 100
    pq.write_table(
        create_arrow_table([row], TABLE_SCHEMAS[tables[0]]), f"{paths[0]}/one.parquet"
    )
    job(spark, *paths, target=store.path, **make_kwargs(source))
    row_counts = get_written_row_counts(store)
    # Engagement is overwritten a full day at a time, which writes one row per customer segment.
    assert row_counts.pop(daily_engagement.ENGAGEMENT_TABLE.name, 0) < 12 and set(
        row_counts.values()
    ) == {1}


def test_file_with_old_modification_time_is_not_skipped(
    spark, awkward_source, tmp_path
):
    landing_dir = tmp_path / "landing"
    for batch_index in range(2):
        write_landing_batch(
            awkward_source, "support_tickets", landing_dir, batch_index, of=2
        )
        if batch_index:
            os.utime(landing_dir / "1.parquet", (1e9, 1e9))
        alerts_df = keep_support_alerts(spark, str(landing_dir), f"{tmp_path}/target")
    assert_same_rows(
        alerts_df, connect_duckdb(awkward_source).sql(streams_sql.STREAM_SUPPORT_ALERTS)
    )


def test_stream_raises_on_missing_columns_and_lost_offsets(
    spark, awkward_source, tmp_path
):
    billing_path, tickets_path = (
        table_path(awkward_source, t) for t in ("billing", "support_tickets")
    )
    with pytest.raises(MissingInputError, match="ticket_id, escalated, created_at"):
        keep_support_alerts(spark, billing_path, str(tmp_path))
    Store(spark, str(tmp_path)).note(support_alerts_batch=3)
    with pytest.raises(MissingInputError, match="has lost"):
        keep_support_alerts(spark, tickets_path, str(tmp_path))


def test_late_sessions_are_quarantined(spark, awkward_source, tmp_path):
    sessions_path = table_path(awkward_source, "login_sessions")
    engagement_df = daily_engagement.keep_daily_engagement(
        spark, sessions_path, awkward_source, str(tmp_path)
    )
    late_sessions_df = Store(spark, str(tmp_path)).read(daily_engagement.LATE_SESSIONS)
    assert 0 < late_sessions_df.count() == sum(column(engagement_df, "n_late_rows"))


def test_file_scoring_reads_parquet_after_starting_on_empty_directory(
    spark, awkward_source, model_path, tmp_path
):
    landing_dir = tmp_path / "landing"
    paths = (model_path, f"{tmp_path}/target")
    landing_dir.mkdir()
    file_scoring.score_arriving_files(
        spark, str(landing_dir), *paths, input_format="parquet"
    )
    write_landing_batch(awkward_source, "customer_file_lines", landing_dir, 0, of=1)
    scores_df = file_scoring.score_arriving_files(
        spark, str(landing_dir), *paths, input_format="parquet"
    )
    assert scores_df.count() == len(
        connect_duckdb(awkward_source).sql(loading_sql.CUSTOMER_CSV_INGEST)
    )
