"""SQL expressions for strict CSV line splitting and numeric field parsing.

Spark's CSV reader silently repairs malformed quoting and accepts formats such as ``1e3`` or ``+4``.
These must be reported to the data provider, so lines are validated with regular expressions
instead. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
"""

# Strings treated as null. "none" is a valid category value and is not included.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted fields; null if the quoting is malformed."""
    unquote_sql = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quoted_fields = (
        f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1)"
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN transform({quoted_fields}, f -> {unquote_sql})
    END"""


def has_value_sql(field: str) -> str:
    """Return a SQL predicate that is true if the field is not a null marker."""
    return f"{field} NOT IN {NULL_MARKERS!r}"


def cast_field_sql(field: str, data_type: str) -> str:
    """Return SQL that casts a field to ``data_type``.

    Null markers become null, as do numbers that are out of range or not in plain decimal notation.
    """
    if data_type == "string":
        return f"if({has_value_sql(field)}, {field}, NULL)"
    if data_type == "double":
        cast_sql = f"try_cast({field} AS double)"
        in_range = f"(octet_length({field}) < 300 OR abs({cast_sql}) < double('inf'))"
        return (
            f"if({field} RLIKE r'{_DECIMAL_PATTERN}' AND {in_range}, {cast_sql}, NULL)"
        )
    cast_sql = f"try_cast(substring_index({field}, '.', 1) AS {data_type})"
    return f"if({field} RLIKE r'{_INTEGER_PATTERN}', {cast_sql}, NULL)"
