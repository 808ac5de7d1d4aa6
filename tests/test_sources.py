"""Tests for reading tables, text files and customer extracts, including the synthetic sample."""

import gzip
import math
from types import SimpleNamespace

import pytest

from holdfast.schemas import CUSTOMER_RECORD_SCHEMA, MissingInputError
from holdfast.session import get_scratch_root
from holdfast.sources.tables import read_customers, read_table
from holdfast.sources.text_lines import read_lines
from tests.planted_tables import generate_customer_records, write_csv_extract
from tests.support import (
    assert_same_rows,
    create_dataframe,
    spark_settings,
    write_tables,
)


def test_read_table_raises_on_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table billing"):
        read_table(spark, str(tmp_path), "billing")
    create_dataframe(spark, [], "billing").drop("total_charges").write.parquet(
        f"{tmp_path}/billing.parquet"
    )
    with pytest.raises(MissingInputError, match="billing.*total_charges"):
        read_table(spark, str(tmp_path), "billing")


def test_nan_is_read_as_null(spark, tmp_path):
    source = write_tables(tmp_path, churn_predictions=[("a", math.nan)])
    assert read_table(spark, source, "churn_predictions").collect() == [("a", None)]


def test_catalog_tables_are_cast_to_declared_schema(spark):
    scores_df = spark.sql(
        "SELECT 7 AS customer_id, 0.25BD AS churn_probability, 'x' AS extra"
    )
    scores_df.createOrReplaceGlobalTempView("churn_predictions")
    assert read_table(spark, "catalog:global_temp", "churn_predictions").collect() == [
        ("7", 0.25)
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "sub").mkdir(parents=True)
    large_file_lines = [
        f"line {number}" if number % 9 else "" for number in range(1, 900)
    ]
    (input_dir / "a+b 100%.csv").write_text("\n".join(large_file_lines) + "\n")
    (input_dir / "sub" / "a.csv").write_bytes(b"one\r\ntwo")
    (input_dir / "a.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    lines_by_file = {
        "a+b 100%.csv": large_file_lines,
        "sub/a.csv": ["one", "two"],
        "a.csv.gz": ["packed"],
    }
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(input_dir))
    assert_same_rows(lines_df, create_dataframe(spark, expected, "customer_file_lines"))
    single_file_df = read_lines(spark, f"file://{input_dir}/sub/a.csv")
    assert sorted(single_file_df.collect()) == [
        ("a.csv", 1, "one"),
        ("a.csv", 2, "two"),
    ]


def test_csv_extract_round_trip(spark, tmp_path):
    records = generate_customer_records(300)
    extract_dir = f"{tmp_path}/extract"
    write_csv_extract(extract_dir, records)
    assert_same_rows(
        read_customers(spark, extract_dir),
        create_dataframe(spark, records, CUSTOMER_RECORD_SCHEMA),
    )


def test_csv_extract_maps_columns_by_header_and_raises_on_invalid_number(
    spark, tmp_path
):
    header = sorted(set(CUSTOMER_RECORD_SCHEMA) - {"support_escalations"})

    def write_single_row_csv(**values: str) -> str:
        line = ",".join(values.get(name, "") for name in header)
        path = tmp_path / f"{len(values)}.csv"
        path.write_text(f"{','.join(header)}\n{line}\n")
        return str(path)

    valid_path = write_single_row_csv(
        customer_id="a", tenure_months="3.0", nps_score="NA", internet_service="none"
    )
    row = read_customers(spark, valid_path).first()
    assert (row.tenure_months, row.nps_score, row.internet_service) == (3, None, "none")
    assert "support_escalations" not in row
    with pytest.raises(Exception, match="tenure_months cannot hold the value 2.5"):
        read_customers(spark, write_single_row_csv(tenure_months="2.5")).collect()
