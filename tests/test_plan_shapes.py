"""Tests that physical plans keep the properties needed to scale to large inputs."""

import re
import shutil

import pytest

from holdfast.queries import (
    dashboards,
    features,
    history,
    history_sql,
    loading,
    scores,
    warehouse,
)
from holdfast.schemas import DATE_PARTITION_SCHEMAS
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    create_dataframe,
    spark_settings,
    connect_duckdb,
)


@pytest.fixture
def plan_of(spark, source, capsys):
    def explain(query) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with spark_settings(spark, settings):
            query(spark, source).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        warehouse.churn_feature_base,
        warehouse.legacy_feature_base,
        loading.customer_csv_rejects,
        loading.segment_migration,
        features.feature_matrix,
        scores.assign_deciles,
        scores.model_quality_by_segment,
        history.tenure_survival,
        dashboards.churn_dashboard_totals,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan_of(query)
    )


def test_feature_base_scans_and_shuffles_each_table_once(plan_of):
    plan = plan_of(warehouse.churn_feature_base)
    assert plan.count("FileScan") == 6
    assert (
        len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+, \d+\)", plan)) == 6
    )
    assert "feedback" not in plan and "loaded_at" not in plan


def test_view_query_eliminates_unused_joins(plan_of):
    def query_avg_charges(spark, source):
        warehouse.churn_feature_base(spark, source)
        return spark.sql(
            "SELECT region, avg(monthly_charges) FROM churn_feature_base GROUP BY 1"
        )

    assert plan_of(query_avg_charges).count("FileScan") == 2


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(scores.score_calibration)
    assert "ReadSchema: struct<customer_id:string,churned:int>" in plan
    assert "In(churned, [0,1])" in plan


def test_old_date_partitions_are_pruned(spark, tmp_path):
    table_path = tmp_path / "customer_transactions.parquet"
    rows = [
        (1, "a", 5.0, parse_timestamp(time), parse_timestamp(time))
        for time in ("2023-11-17", "2024-02-15 23:59")
    ]
    transactions_df = create_dataframe(spark, rows, "customer_transactions").selectExpr(
        "*", "date(created_at) AS created_date"
    )
    transactions_df.union(
        transactions_df.selectExpr(*transactions_df.columns[:-1], "DATE '2023-01-01'")
    ).write.parquet(str(table_path), partitionBy="created_date")
    activity_df = warehouse.transaction_activity(spark, str(tmp_path))
    # Corrupt the old partition so that the query fails unless it is pruned.
    for file in table_path.glob("created_date=2023-01-01/*.parquet"):
        file.write_bytes(b"x" * file.stat().st_size)
    assert activity_df.collect() == [("a", 2, 10.0)]


@pytest.mark.parametrize("name", ["feature_backfill", "daily_activity_merge"])
def test_date_partitioning_does_not_change_results(
    spark, awkward_source, tmp_path, name
):
    event_files = [f"{table}.parquet" for table in DATE_PARTITION_SCHEMAS]
    source = shutil.copytree(
        awkward_source, tmp_path / "in", ignore=shutil.ignore_patterns(*event_files)
    )
    conn = connect_duckdb(awkward_source)
    for table, prefix in zip(DATE_PARTITION_SCHEMAS, ["created", "loaded"]):
        conn.execute(
            f"""COPY (SELECT *, {prefix}_at::DATE AS {prefix}_date FROM {table})
                TO '{source}/{table}.parquet' (PARTITION_BY {prefix}_date)"""
        )
    expected = conn.sql(getattr(history_sql, name.upper()))
    assert_same_rows(getattr(history, name)(spark, str(source)), expected)
