"""Read warehouse tables and customer extracts against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.csv_fields import has_value_sql, cast_field_sql
from holdfast.functions.literals import create_small_dataframe
from holdfast.schemas import (
    CUSTOMER_RECORD_SCHEMA,
    DATE_PARTITION_SCHEMAS,
    OPTIONAL_MEASURE_DEFAULTS,
    TABLE_SCHEMAS,
    MissingInputError,
    conform_to_schema,
)
from holdfast.session import materialize, map_concurrently
from holdfast.sources.files import Files
from holdfast.sources.store import CSV_DIALECT, Draft, Store

CATALOG_PREFIX = "catalog:"

_PLACEHOLDER = "placeholder"


def table_path(directory: str, name: str) -> str:
    """Return the path of the Parquet table ``name``, which may be a file or a directory."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def find_table(
    spark: SparkSession, source: str, name: str, or_placeholder: bool = True
) -> DataFrame | None:
    """Read a declared table, or return None if it does not exist in ``source``.

    ``source`` is ``catalog:<database>`` or a directory. In a directory, the order of precedence is
    a table published by a job, then the plain ``<name>.parquet`` it was derived from, then a
    placeholder.
    """
    if source.startswith(CATALOG_PREFIX):
        qualified_name = f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
        df = (
            spark.table(qualified_name)
            if spark.catalog.tableExists(qualified_name)
            else None
        )
    else:
        store = Store(spark, source)
        is_placeholder = any(
            part.startswith(_PLACEHOLDER) for part in store.parts(name)
        )
        df = (
            store.read_if_present(name)
            if or_placeholder or not is_placeholder
            else None
        )
        if (df is None or is_placeholder) and store.files.exists(f"{name}.parquet"):
            df = spark.read.parquet(table_path(source, name))
    if df is None:
        return None
    partition_schema = DATE_PARTITION_SCHEMAS.get(name, {})
    schema = {**TABLE_SCHEMAS[name], **partition_schema}
    return conform_to_schema(
        df, schema, f"The table {name} in {source}", optional=partition_schema
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a declared table, raising ``MissingInputError`` for a missing table or columns."""
    df = find_table(spark, source, name)
    if df is None:
        raise MissingInputError(f"{source} has no table {name}")
    return df


def read_tables(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Read several declared tables and return them keyed by name, in the requested order."""
    return map_concurrently(spark, lambda name: read_table(spark, source, name), names)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_small_dataframe(spark, [], TABLE_SCHEMAS[name])


def create_placeholder(draft: Draft, name: str) -> None:
    """Create an empty placeholder table. Any real table of the same name takes precedence."""
    draft.append(name, empty_table(draft.spark, name), _PLACEHOLDER)


def find_source_with_table(spark: SparkSession, name: str, *sources: str) -> str | None:
    """Return the first of ``sources`` that contains the table, ignoring placeholders."""
    matching_sources = (
        s
        for s in sources
        if find_table(spark, s, name, or_placeholder=False) is not None
    )
    return next(matching_sources, None)


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or, failing that, its first data file has a Parquet extension."""
    files = Files(spark, path)
    if not files.exists():
        raise MissingInputError(f"{path} does not exist")
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (files.first_data_file() or "").endswith(".parquet")


def read_customers(
    spark: SparkSession, path: str, need_label: bool = True
) -> DataFrame:
    """Read a flat customer extract from Parquet, or from CSV files with identical headers.

    A malformed CSV line fails the job. For files that may be dirty or have different headers, use
    ``holdfast.plans.ingestion`` instead, which quarantines invalid lines.
    """
    df = (
        spark.read.parquet(path)
        if is_parquet_path(spark, path)
        else _read_csv(spark, path)
    )
    if not need_label and "churned" not in df.columns:
        df = df.selectExpr("*", "NULL AS churned")
    return conform_to_schema(
        df, CUSTOMER_RECORD_SCHEMA, f"The extract {path}", OPTIONAL_MEASURE_DEFAULTS
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse the CSV once and materialize it as Parquet, since every job scans it several times."""
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", **CSV_DIALECT
    )
    known_columns = [name for name in raw_df.columns if name in CUSTOMER_RECORD_SCHEMA]
    typed_df = raw_df.selectExpr(
        *(f"{_strict_parse_sql(name)} AS {name}" for name in known_columns)
    )
    return materialize(typed_df, "extract") if known_columns else typed_df


def _strict_parse_sql(name: str) -> str:
    error_expr = f"raise_error(concat('{name} cannot hold the value ', {name}))"
    cast_expr = cast_field_sql(name, CUSTOMER_RECORD_SCHEMA[name])
    return f"coalesce({cast_expr}, if({has_value_sql(name)}, {error_expr}, NULL))"
