"""Lossless literals for fitted values, so wide expressions can be sent to Spark in one call."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schemas import Schema, to_ddl


def double_literal_sql(value: float | None) -> str:
    """Format a double as a SQL literal without loss of precision."""
    if value is None:
        return "CAST(NULL AS double)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS double)"
    )


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dictionary to a literal column of type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as one per model feature."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_col = typed_literal(records, f"array<struct<{to_ddl(schema)}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(records_col))
