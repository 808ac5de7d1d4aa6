"""Parsing and validation of raw customer CSV lines, using each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.csv_fields import (
    split_fields_sql,
    has_value_sql,
    cast_field_sql,
)
from holdfast.operators.features import absence_flag
from holdfast.operators.joins import lookup_join
from holdfast.schemas import CUSTOMER_RECORD_SCHEMA, OPTIONAL_MEASURE_DEFAULTS
from holdfast.session import checkpoint

LINE_KEY = ("file_name", "line_no")
RECORD_COLUMNS = (*LINE_KEY, *CUSTOMER_RECORD_SCHEMA)
ACCEPTED_COLUMNS = (*RECORD_COLUMNS, *map(absence_flag, OPTIONAL_MEASURE_DEFAULTS))
REJECTED_COLUMNS = (*LINE_KEY, "reason", "bad_column", "line_text")

_NUMERIC_COLUMNS = [
    name for name, dtype in CUSTOMER_RECORD_SCHEMA.items() if dtype != "string"
]
_COLUMN_NAMES_SQL = f"array({', '.join(map(repr, CUSTOMER_RECORD_SCHEMA))})"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line and set ``reason`` to the first check it fails, if any.

    ``shape``: malformed quoting, a field count that differs from the header, or no valid header.
    ``no_id``: missing customer id. ``number``: the value in ``bad_column`` is invalid for its type.

    Only the headers are gathered; data lines stay distributed across the tasks that read them.
    """
    data_lines = lines.filter("line_no <> 1 AND line_text <> ''").selectExpr(
        *LINE_KEY, "line_text", f"{split_fields_sql('line_text')} AS fields"
    )
    # Checkpoint because finding the headers takes a full scan and the join reads them repeatedly.
    layouts = checkpoint(_parse_file_layouts(lines))
    lines_with_layout = lookup_join(
        data_lines, layouts, ["file_name"], spread_by="line_no", how="left"
    )
    invalid_positions = ", ".join(
        f"if({n} IS NULL, {_column_element_sql('filled_places', n)}, NULL)"
        for n in _NUMERIC_COLUMNS
    )
    reason = """CASE
        WHEN has_shape IS NOT TRUE THEN 'shape'
        WHEN customer_id IS NULL THEN 'no_id'
        WHEN first_unread IS NOT NULL THEN 'number'
    END"""
    invalid_column = f"get({_COLUMN_NAMES_SQL}, int(array_position(filled_places, first_unread)) - 1)"
    return (
        _cast_columns(lines_with_layout)
        .selectExpr("*", f"least({invalid_positions}) AS first_unread")
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            *ACCEPTED_COLUMNS,
            "reason",
            f"if(reason = 'number', {invalid_column}, NULL) AS bad_column",
            "nvl2(reason, line_text, NULL) AS line_text",
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid records, with flags for optional columns missing from their source file."""
    return validated_df.filter("reason IS NULL").select(*ACCEPTED_COLUMNS)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(*REJECTED_COLUMNS)


def deduplicate_customers(records: DataFrame) -> DataFrame:
    """Keep the last record for each customer id, ordered by file name and line number."""
    value_columns = [
        name for name in records.columns if name not in (*LINE_KEY, "customer_id")
    ]
    last_record = F.max_by(F.struct(*value_columns), F.struct(*LINE_KEY)).alias("last")
    return (
        records.groupBy("customer_id").agg(last_record).select("customer_id", "last.*")
    )


def _parse_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the 0-based positions (``places``) of schema columns."""
    positions = f"transform({_COLUMN_NAMES_SQL}, name -> int(nullif(array_position(header, name), 0) - 1))"
    return (
        lines.filter("line_no = 1 AND line_text <> ''")
        .selectExpr("file_name", f"{split_fields_sql('line_text')} AS header")
        .selectExpr(
            "file_name", "array_size(header) AS n_fields", f"{positions} AS places"
        )
    )


def _cast_columns(lines_with_layout: DataFrame) -> DataFrame:
    """Extract and cast each column by position; missing and unparseable values become null.

    ``filled_places`` distinguishes the two cases. Its lambda also stops whole-stage codegen from
    fusing this projection with adjacent ones into a method too large for the JVM to compile.
    """
    fields = {
        name: f"get(fields, {_column_element_sql('places', name)})"
        for name in CUSTOMER_RECORD_SCHEMA
    }
    position_if_present = (
        f"place -> if({has_value_sql('get(fields, place)')}, place, NULL)"
    )
    return lines_with_layout.selectExpr(
        *LINE_KEY,
        "line_text",
        "array_size(fields) = n_fields AS has_shape",
        f"transform(places, {position_if_present}) AS filled_places",
        *(
            f"{cast_field_sql(fields[name], dtype)} AS {name}"
            for name, dtype in CUSTOMER_RECORD_SCHEMA.items()
        ),
        *(
            f"{_column_element_sql('places', n)} IS NULL AS {absence_flag(n)}"
            for n in OPTIONAL_MEASURE_DEFAULTS
        ),
    )


def _column_element_sql(array: str, column: str) -> str:
    """Build SQL to get a column's element from an array with one element per schema column."""
    return f"get({array}, {list(CUSTOMER_RECORD_SCHEMA).index(column)})"
