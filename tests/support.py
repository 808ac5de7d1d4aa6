"""Test helpers for building small input datasets and comparing results."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdfast.schemas import TABLE_SCHEMAS, Schema
from holdfast.sources.files import Files
from holdfast.sources.store import Store

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_timestamp = datetime.fromisoformat


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: Schema) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts (missing columns become null)."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[k] for n, k in schema.items()})
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: Schema | str
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a schema or a table name in ``TABLE_SCHEMAS``."""
    return spark.createDataFrame(
        create_arrow_table(rows, TABLE_SCHEMAS.get(str(schema), schema))
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every warehouse table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.read_parquet(str(files)).create_view(name)
    return connection


def read_csv_records(path: Path | str) -> list[dict]:
    """Read a CSV file, or a directory of them in name order, into dicts without using Spark."""
    files = sorted(Path(path).glob("*.csv")) if Path(path).is_dir() else [Path(path)]
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def get_written_row_counts(store: Store) -> dict[str, int]:
    """Return per-dataset counts of rows written by the latest store version, omitting zeros."""
    (folder,) = Path(store.path).glob(f"v{store.current().number:06d}-*")
    counts = Counter()
    for file in folder.rglob("*.parquet"):
        counts[file.relative_to(folder).parts[0]] += pq.read_metadata(file).num_rows
    return dict(+counts)


def collect_by_key(df: DataFrame, key: str = "customer_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that column names and rows match, ignoring row order, with a 1e-9 float tolerance."""
    assert actual.columns == expected.columns
    expected_rows = (
        expected.collect() if isinstance(expected, DataFrame) else expected.fetchall()
    )
    actual_rows = sorted(actual.collect(), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at_publication(just_after: bool = False) -> Iterator[None]:
    """Fail the enclosed job once its files are written, just before or just after it commits."""
    create_text = Files.create_text

    def fail_on_commit(files: Files, name: str, text: str) -> None:
        is_commit = name.startswith("_versions")
        if just_after or not is_commit:
            create_text(files, name, text)
        if is_commit:
            raise InterruptedError("stopped by the test")

    with patch.object(Files, "create_text", fail_on_commit), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is type(other) and value == other
