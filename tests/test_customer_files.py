"""Tests for ingesting directories of CSV files. The malformed lines are synthetic test data."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.functions.csv_fields import split_fields_sql
from holdfast.operators import customer_files, joins
from holdfast.plans import ingestion
from holdfast.queries import loading, loading_sql
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    create_dataframe,
    connect_duckdb,
)

HEADER = "nps_score,customer_id,tenure_months,churned,region"
EXPECTED_VALIDATION_RESULTS = {
    "7.5,a,3.0,1,none": (None, None),
    '"NA",a,-0,,"x ""y"", z"': (None, None),
    "1,a,9223372036854775807,2147483647,": (None, None),
    "1,a,1,1": ("shape", None),
    "1,a,1,1,west,": ("shape", None),
    '1,a,1,1,"west': ("shape", None),
    '1,a,1,1,"we"st': ("shape", None),
    '1,a,1,1,we"st': ("shape", None),
    "x,NULL,x,1,west": ("no_id", None),
    "x,a,x,1,west": ("number", "nps_score"),
    "1e3,a,1,1,west": ("number", "nps_score"),
    "9" * 400 + ",a,1,1,west": ("number", "nps_score"),
    "1,a,2.5,1,west": ("number", "tenure_months"),
    "1,a, 2,1,west": ("number", "tenure_months"),
    "1,a,9223372036854775808,1,west": ("number", "tenure_months"),
    "1,a,1,2147483648,west": ("number", "churned"),
}


def test_validation_reports_first_matching_reject_reason(spark):
    lines = [
        ("f.csv", *line)
        for line in enumerate([HEADER, *EXPECTED_VALIDATION_RESULTS, ""], start=1)
    ]
    validated_df = customer_files.validate_lines(
        create_dataframe(spark, lines, "customer_file_lines")
    )
    rows = validated_df.orderBy("line_no").collect()
    assert [(row.reason, row.bad_column) for row in rows] == list(
        EXPECTED_VALIDATION_RESULTS.values()
    )
    assert (rows[0].nps_score, rows[0].tenure_months, rows[0].region) == (
        7.5,
        3,
        "none",
    )
    assert (rows[1].nps_score, rows[1].region) == (None, 'x "y", z')
    assert rows[2].tenure_months == 2**63 - 1


def split_fields_with_spark(spark, records):
    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return (buffer.getvalue(),)

    lines_df = create_dataframe(
        spark, map(serialize_record, records), {"line": "string"}
    )
    return column(
        lines_df.selectExpr(f"{split_fields_sql('line')} AS fields"), "fields"
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a ,"\\é😀'), min_size=1), min_size=20))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    assert split_fields_with_spark(spark, records) == records


def test_long_fields_are_not_truncated(spark):
    record = ["a", 'say "hi", ' * 50_000, "b"]
    assert split_fields_with_spark(spark, [record]) == [record]


def test_salted_header_join_matches_reference_sql(spark, awkward_source, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    expected = connect_duckdb(awkward_source).sql(loading_sql.CUSTOMER_CSV_REJECTS)
    assert_same_rows(loading.customer_csv_rejects(spark, awkward_source), expected)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "customer_id,num_logins_30d,num_support_calls,monthly_charges\n"
        "x,15,2,1\n\ny,15,0,2\nbroken\n"
    )
    (folder / "b.csv").write_text(
        "monthly_charges,avg_session_duration_mins,num_logins_30d,customer_id\n3,,15,z\n4,4,15,x\n"
    )
    return str(folder)


def test_ingestion_is_idempotent(spark, inbox, tmp_path):
    for _ in range(2):
        store = ingestion.ingest_customer_files(spark, inbox, f"{tmp_path}/out")
        assert store.read(ingestion.ACCEPTED).count() == 4
        assert store.read(ingestion.REJECTED).collect() == [
            ("a.csv", 5, "shape", None, "broken")
        ]


def test_missing_columns_use_neutral_defaults_but_nulls_propagate(
    spark, inbox, tmp_path
):
    store = ingestion.prepare_customer_files(spark, inbox, f"{tmp_path}/out")
    prepared_df = store.read(ingestion.PREPARED).orderBy("file_name", "line_no")
    assert column(prepared_df, "engagement_score") == [0.5, 0.5, None, 2.0]
    assert column(prepared_df, "escalation_rate") == [0.0, 0.0, None, None]
    assert column(prepared_df, "is_high_spender") == [0, 0, 0, 1]
    assert (
        collect_by_key(store.read(ingestion.CURRENT_CUSTOMERS))["x"].monthly_charges
        == 4
    )
