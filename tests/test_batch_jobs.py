"""Tests for the batch jobs, covering reruns, failure recovery and missing inputs."""

import csv
import json
import logging
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.models import saved
from holdfast.plans import (
    dashboard,
    exploration,
    feed_loads,
    full_run,
    history,
    modelling,
    warehouse,
)
from holdfast.queries import LOAD_TIME, dashboards_sql, history_sql, loading_sql
from holdfast.schemas import TABLE_SCHEMAS
from holdfast.sources.store import Store
from holdfast.sources.tables import read_table
from tests.planted_tables import generate_customer_records, write_csv_extract
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    parse_timestamp,
    collect_by_key,
    column,
    read_csv_records,
    create_dataframe,
    get_written_row_counts,
    connect_duckdb,
    stopping_at_publication,
    write_tables,
)


def copy_tables(source: str, folder: Path, without: str) -> str:
    return str(
        shutil.copytree(source, folder, ignore=shutil.ignore_patterns(f"{without}.*"))
    )


@pytest.fixture(scope="module")
def measured_models(spark, extract, model_path, tmp_path_factory):
    model_path_copy = shutil.copytree(
        model_path, tmp_path_factory.mktemp("lift") / "models"
    )
    return modelling.measure_lift(spark, extract, str(model_path_copy))


def test_lift_is_measured_on_holdout_set_only(measured_models, training_run):
    holdout_rows = [row for row in training_run[1] if row.split == "test"]
    holdout_rows.sort(key=lambda row: (-row.boosted_probability, row.customer_id))
    labels = [row.churned for row in holdout_rows]
    contacted_labels = labels[: len(labels) // 5]

    summary = json.loads(Path(measured_models.path, "retention_lift.json").read_text())
    assert summary["baseline_precision"] == sum(labels) / len(labels)
    assert summary["model_precision"] == sum(contacted_labels) / len(contacted_labels)
    assert summary["lift_pct"] >= 30
    deciles = read_csv_records(f"{measured_models.path}/decile_lift_table.csv")
    assert sum(int(row["n_customers"]) for row in deciles) == len(labels)
    assert float(deciles[-1]["cumulative_lift"]) == 1


def test_exports_are_consistent_and_overwritten_on_rerun(
    spark, extract, sql, measured_models, model_path, tmp_path
):
    exports = dashboard.export_dashboards(
        spark, extract, measured_models.path, f"{tmp_path}/new"
    )
    reports = {
        name: read_csv_records(f"{tmp_path}/new/{name}.csv")
        for name in dashboard.REPORTS
    }
    scores = collect_by_key(
        modelling.score_customers(spark, extract, model_path, f"{tmp_path}/scores")
    )
    segment_rows = sorted(sql.sql(dashboards_sql.SEGMENT_CHURN_ANALYSIS).fetchall())
    campaign_size = len(scores) // 5
    assert [len(rows) for rows in reports.values()] == [
        5,
        len(segment_rows),
        5,
        15,
        10,
        campaign_size,
        6,
    ]
    assert [row["customer_segment"] for row in reports[dashboard.SEGMENT_CHURN]] == [
        segment_row[0] for segment_row in segment_rows
    ]
    ids_by_risk = sorted(
        scores,
        key=lambda customer_id: (-scores[customer_id].churn_probability, customer_id),
    )
    assert [row["customer_id"] for row in reports[dashboard.CAMPAIGN]] == ids_by_risk[
        :campaign_size
    ]
    n_high_risk = sum(row.churn_risk_tier == "High" for row in scores.values())
    assert reports[dashboard.OVERVIEW][2]["value"] == f"{n_high_risk:,}"

    lines = dashboard.read_exported_lines(exports).orderBy("report", "row_no").collect()
    assert [
        (line.report, line.row_no, next(csv.reader([line.csv_line]))) for line in lines
    ] == [
        (name, row_no, list(row.values()))
        for name, rows in reports.items()
        for row_no, row in enumerate(rows, start=1)
    ]

    dashboard.export_dashboards(spark, extract, model_path, exports.path, budget=0.1)
    assert dashboard.DECILES not in exports
    assert read_csv_records(f"{tmp_path}/new/05_decile_lift.csv") == []
    campaign_rows = read_csv_records(f"{tmp_path}/new/06_retention_campaign_list.csv")
    assert [row["customer_id"] for row in campaign_rows] == ids_by_risk[
        : len(scores) // 10
    ]

    model_store = Store(spark, model_path)
    customers_df = modelling.read_scoring_data(extract, model_store)
    assigned = collect_by_key(
        saved.load_segment_model(model_store).assign(customers_df)
    )
    stored = collect_by_key(model_store.read(modelling.SEGMENTS))
    for row in campaign_rows:
        customer_id = row["customer_id"]
        assert (
            row["segment_label"]
            == assigned[customer_id].segment_label
            == stored[customer_id].segment_label
        )


def test_exploration_includes_lift_results_only_if_saved(
    spark, extract, measured_models, tmp_path, caplog
):
    with_lift_df = exploration.explore(
        spark, extract, measured_models.path, str(tmp_path)
    )
    assert (
        collect_by_key(with_lift_df, "report")["model_decile_lift_table"].n_rows == 10
    )
    with caplog.at_level(logging.WARNING):
        without_lift_df = exploration.explore(
            spark, extract, f"{tmp_path}/no models", str(tmp_path)
        )
    assert "holds no retention_lift" in caplog.text
    assert_same_rows(without_lift_df, with_lift_df.filter("report NOT LIKE 'model%'"))


def test_full_run_resumes_after_failure(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    work_dir = f"{tmp_path}/work"
    write_csv_extract(input_dir, generate_customer_records(400))
    # Synthetic input file with one duplicate customer and one malformed line.
    Path(input_dir, "z.csv").write_text(
        "customer_id,churned\nCUST_00000001,1\nbroken\n"
    )
    store = Store(spark, work_dir)

    with pytest.raises(ValueError, match="stages before lift"):
        full_run.run_everything(spark, input_dir, work_dir, stages=["lift"])
    full_run.run_everything(spark, input_dir, work_dir, stages=["prepare", "train"])
    completed_paths = store.folders("prepared"), store.folders("boosted")
    with stopping_at_publication():
        full_run.run_everything(spark, input_dir, work_dir)
    assert saved.DECILE_TABLE not in store

    counts = dict(full_run.run_everything(spark, input_dir, work_dir).collect())
    assert [counts[name] for name in full_run.OUTPUTS] == [
        401,
        1,
        5,
        9,
        5,
        15,
        10,
        80,
        6,
    ]
    assert (store.folders("prepared"), store.folders("boosted")) == completed_paths
    version = store.current().number
    assert dict(full_run.run_everything(spark, input_dir, work_dir).collect()) == counts
    assert store.current().number == version

    Path(input_dir, "zz.csv").write_text("customer_id\nnewcomer\n")
    counts = dict(
        full_run.run_everything(
            spark, input_dir, work_dir, stages=["prepare"]
        ).collect()
    )
    assert counts["prepared"] == 402
    with pytest.raises(ValueError, match="stages before export"):
        full_run.run_everything(spark, input_dir, work_dir, stages=["export"])


def test_segment_table_is_created_but_never_truncated(spark, awkward_source, tmp_path):
    source = copy_tables(
        awkward_source, tmp_path / "source", without="customer_segments"
    )
    target = f"{tmp_path}/target"
    as_of = date(2024, 2, 15)
    first_run = collect_by_key(
        warehouse.run_reports(spark, source, target, as_of), "report"
    )
    assert first_run["segment_summary"][1:] == (0, 0)
    assert read_table(spark, target, "customer_segments").count() == 0

    n_loaded = feed_loads.load_segments(spark, source, target, LOAD_TIME).count()
    second_run = collect_by_key(
        warehouse.run_reports(spark, source, target, as_of), "report"
    )
    assert read_table(spark, target, "customer_segments").count() == n_loaded
    assert second_run.pop("segment_summary").n_customers > 0
    assert second_run.items() <= first_run.items()
    assert (
        spark.table("churn_feature_base").count()
        == first_run["churn_feature_base"].n_rows
    )


def test_reports_pick_up_late_arriving_segment_table_and_later_upserts(
    spark, awkward_source, tmp_path
):
    folder = copy_tables(
        awkward_source, tmp_path / "warehouse", without="customer_segments"
    )

    def count_summarized_customers(target: str) -> int:
        outputs_df = warehouse.run_reports(spark, folder, target, date(2024, 2, 15))
        return collect_by_key(outputs_df, "report")["segment_summary"].n_customers

    assert count_summarized_customers(folder) == 0
    customer_id = read_table(spark, folder, "customers").first().customer_id
    late_segments_df = create_dataframe(spark, [(customer_id, 0)], "customer_segments")
    late_segments_df.write.parquet(f"{folder}/customer_segments.parquet")
    assert count_summarized_customers(folder) == 1
    feed_loads.load_segments(spark, folder, f"{tmp_path}/target", LOAD_TIME)
    assert count_summarized_customers(f"{tmp_path}/target") > 1


def test_rejected_rows_stay_quarantined_until_redelivered(spark, tmp_path):
    target = Store(spark, f"{tmp_path}/target")
    batches = [(1, "a", 7.0), (2, "b", 8.0)], [(2, "b", 0.8), (3, None, 0.1)]
    for batch_id, batch in enumerate(batches):
        source = write_tables(tmp_path / str(batch_id), scoring_feed=batch)
        feed_loads.load_predictions(spark, source, target.path, LOAD_TIME)
    assert sorted(column(target.read("churn_predictions_rejected"), "feed_id")) == [
        1,
        3,
    ]


def test_legacy_view_reports_count_overflow(spark, tmp_path, caplog):
    row = {"customer_id": "busy", "created_at": parse_timestamp("2024-02-01")}
    tables = dict.fromkeys(warehouse.FEATURE_TABLES, [row] * 7000) | {
        "customers": [row, ("calm",)]
    }
    source = write_tables(tmp_path, **tables)
    warehouse.rebuild_legacy_view(spark, source, source, date(2024, 2, 15))
    assert column(
        Store(spark, source).read(warehouse.OVERFLOWING_COUNTS), "customer_id"
    ) == ["busy"]
    assert "Counts of 1 customers overflow" in caplog.text


@pytest.mark.parametrize(
    "load, table, statement, reasons",
    [
        (
            feed_loads.load_segments,
            "customer_segments",
            loading_sql.CUSTOMER_SEGMENTS_UPSERT,
            {"no_id", "id_too_long", "label_too_long"},
        ),
        (
            feed_loads.load_predictions,
            "churn_predictions",
            f"SELECT * EXCLUDE (outcome) FROM ({loading_sql.CHURN_PREDICTIONS_UPSERT})",
            {"no_id", "no_score", "score_out_of_range"},
        ),
    ],
    ids=["segments", "predictions"],
)
def test_in_place_feed_load_is_atomic_and_idempotent(
    spark, awkward_source, tmp_path, load, table, statement, reasons
):
    folder = copy_tables(awkward_source, tmp_path / "warehouse", without="customers")
    with stopping_at_publication():
        load(spark, folder, folder, LOAD_TIME)
    assert_same_rows(
        read_table(spark, folder, table), read_table(spark, awkward_source, table)
    )
    expected = connect_duckdb(awkward_source).sql(statement)
    for _ in range(2):
        load(spark, folder, folder, LOAD_TIME)
        assert_same_rows(read_table(spark, folder, table), expected)
    assert (
        set(column(Store(spark, folder).read(f"{table}_rejected"), "reason")) == reasons
    )


def test_backfill_writes_only_missing_or_rebuilt_partitions(
    spark, awkward_source, tmp_path
):
    dates = [date(2023, 9, 30), date(2024, 1, 31)]
    store = Store(spark, str(tmp_path))
    history.backfill_features(spark, awkward_source, store.path, dates[:1])
    (september_partition,) = store.folders(history.SNAPSHOTS)
    history.backfill_features(spark, awkward_source, store.path, dates)
    _, january_partition = store.folders(history.SNAPSHOTS)
    history.backfill_features(
        spark, awkward_source, store.path, dates[1:], rebuild=True
    )

    assert store.folders(history.SNAPSHOTS)[0] == september_partition
    assert january_partition not in store.folders(history.SNAPSHOTS)
    all_snapshots = connect_duckdb(awkward_source).sql(history_sql.FEATURE_BACKFILL)
    expected = all_snapshots.filter("month(snapshot_date) IN (1, 9)")
    assert_same_rows(store.read(history.SNAPSHOTS), expected)


def test_daily_loads_are_resumable_and_idempotent(spark, awkward_source, tmp_path):
    store = Store(spark, str(tmp_path))
    end_times = [parse_timestamp("2023-12-01"), parse_timestamp("2024-02-01")]
    history.merge_daily_activity(spark, awkward_source, store.path, end_times[:1])
    july_partition = store.folders(history.DAILY_ACTIVITY)[0]
    with stopping_at_publication():
        history.merge_daily_activity(spark, awkward_source, store.path, end_times)
    merged_df = history.merge_daily_activity(
        spark, awkward_source, store.path, [*end_times, None] * 2
    )

    assert_same_rows(
        merged_df, connect_duckdb(awkward_source).sql(history_sql.DAILY_ACTIVITY_MERGE)
    )
    assert store.current().number == 3
    assert store.folders(history.DAILY_ACTIVITY)[0] == july_partition


def test_daily_loads_share_single_source_scan(
    spark, awkward_source, tmp_path, monkeypatch
):
    source = shutil.copytree(awkward_source, tmp_path / "source")
    store = Store(spark, f"{tmp_path}/target")
    merge_load = history._merge_load

    def truncate_source_and_merge(*args):
        # Truncate the source tables so that a second scan would miss their rows.
        write_tables(source)
        merge_load(*args)

    monkeypatch.setattr(history, "_merge_load", truncate_source_and_merge)
    end_times = [
        parse_timestamp("2023-12-01"),
        parse_timestamp("2024-02-01"),
        parse_timestamp("2024-01-01"),
        None,
    ]
    merged_df = history.merge_daily_activity(spark, str(source), store.path, end_times)
    assert_same_rows(
        merged_df, connect_duckdb(awkward_source).sql(history_sql.DAILY_ACTIVITY_MERGE)
    )
    assert store.current().number == 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "ends, logins_and_minutes",
    [([None], (3, 11.0)), ([parse_timestamp("2024-02-02"), None], (2, 7.0))],
)
def test_only_initial_load_includes_rows_with_null_load_time(
    spark, tmp_path, ends, logins_and_minutes
):
    first_ts = parse_timestamp("2024-02-01")
    later_ts = parse_timestamp("2024-02-03")
    sessions = [
        (1, "a", 1.0, first_ts, load_time)
        for load_time in (first_ts, first_ts, later_ts)
    ]
    sessions += [(2, "a", 4.0, first_ts, None), (3, "a", 4.0, first_ts, later_ts)]
    sessions += [(4, None, 8.0, first_ts, later_ts), (5, "a", 8.0, None, later_ts)]
    source = write_tables(tmp_path, login_sessions=sessions)
    merged_df = history.merge_daily_activity(spark, source, f"{tmp_path}/target", ends)
    assert merged_df.collect() == [
        ("a", first_ts.date(), *logins_and_minutes, 0, None, later_ts)
    ]


def test_lagging_table_and_partial_load_cause_no_data_loss(spark, tmp_path):
    source = str(tmp_path)
    store = Store(spark, f"{tmp_path}/target")

    def append_merge_and_verify(sessions, transactions):
        for table, rows in (
            ("login_sessions", sessions),
            ("customer_transactions", transactions),
        ):
            rows = [
                (
                    row_id,
                    "a",
                    value,
                    parse_timestamp(day),
                    parse_timestamp(f"2024-02-10 {hour}"),
                )
                for row_id, value, day, hour in rows
            ]
            pq.write_to_dataset(
                create_arrow_table(rows, TABLE_SCHEMAS[table]),
                f"{source}/{table}.parquet",
            )
        merged_df = history.merge_daily_activity(spark, source, store.path)
        assert_same_rows(
            merged_df, connect_duckdb(source).sql(history_sql.DAILY_ACTIVITY_MERGE)
        )

    login = (1, 5.0, "2024-02-10", "10:00")
    append_merge_and_verify(
        [login, (2, 1.0, "2024-02-03", "07:00")], [(1, 10.0, "2024-02-10", "08:00")]
    )
    append_merge_and_verify(
        [login, (3, None, "2024-02-10", "10:00")], [(2, 90.0, "2024-02-10", "09:00")]
    )
    partitions_before = set(store.folders(history.DAILY_ACTIVITY))
    append_merge_and_verify([(4, 2.0, "2024-02-03", "10:00")], [])
    (rewritten,) = partitions_before - set(store.folders(history.DAILY_ACTIVITY))
    assert (
        rewritten.endswith("2024-02-03")
        and get_written_row_counts(store)[history.DAILY_ACTIVITY] == 1
    )


def test_repair_rebuilds_only_partitions_changed_behind_watermark(spark, tmp_path):
    source = str(tmp_path)
    store = Store(spark, f"{tmp_path}/target")

    def run_and_verify(job, sessions, transactions):
        for table, rows in (
            ("login_sessions", sessions),
            ("customer_transactions", transactions),
        ):
            rows = [
                (
                    row_id,
                    "a",
                    2.0,
                    parse_timestamp(day),
                    parse_timestamp(f"2024-02-10 {hour}"),
                )
                for row_id, day, hour in rows
            ]
            pq.write_table(
                create_arrow_table(rows, TABLE_SCHEMAS[table]),
                f"{source}/{table}.parquet",
            )
        table = job(spark, source, store.path)
        assert_same_rows(
            table, connect_duckdb(source).sql(history_sql.DAILY_ACTIVITY_MERGE)
        )

    retained = [
        (1, "2024-02-01", "05:00"),
        (2, "2024-02-02", "10:00"),
        (2, "2024-02-02", "10:00"),
    ]
    deleted = [(3, "2024-02-03", "06:00"), (4, "2024-02-04", "10:00")]
    late_session = (5, "2024-02-01", "07:00")
    payments = [(1, "2024-02-05", "09:00")]
    run_and_verify(history.repair_daily_activity, retained + deleted, [])
    partitions_before = set(store.folders(history.DAILY_ACTIVITY))
    run_and_verify(history.repair_daily_activity, [*retained, late_session], payments)
    (unchanged,) = partitions_before & set(store.folders(history.DAILY_ACTIVITY))
    assert unchanged.endswith("2024-02-02") and store.current().number == 3

    # Of the two redelivered sessions, only the previously deleted one counts as a new login.
    redelivered = [(5, "2024-02-01", "11:00"), (3, "2024-02-03", "11:00")]
    run_and_verify(
        history.repair_daily_activity, [*retained, late_session, *redelivered], payments
    )
    assert store.current().number == 4


def test_campaign_export_is_sorted_by_contact_rank(spark, awkward_source, tmp_path):
    target = str(tmp_path)
    campaign_df = warehouse.export_active_campaign(
        spark, awkward_source, target, date(2024, 2, 15), 0.7
    )
    exported_rows = read_csv_records(
        *Store(spark, target).folders("active_customer_campaign")
    )
    assert [int(row["contact_rank"]) for row in exported_rows] == list(
        range(1, campaign_df.count() + 1)
    )
