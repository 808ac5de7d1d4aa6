"""The document schema shared by all operators, and helpers for joining results back to documents.

A document is a row with an integer ``doc_id`` and a ``text``; either may be null or non-unique.
Operators that compare documents treat rows with the same id and text as a single document.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.sparse_joins import sparse_join
from holdfast.operators.joins import salted_join

DOC_KEY = ("id_key", "text_key")

_NULL_ID_SENTINEL = 2**63 - 1


def text_column() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def key_columns() -> list[Column]:
    """Return the two non-null numeric columns of the document key. Sorts by id, nulls last."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "id_key"
        ),
        F.xxhash64("text").alias("text_key"),
    ]


def join_results(
    docs: DataFrame, results: DataFrame, is_sparse: bool = True
) -> DataFrame:
    """Left-join the documents to materialized results that have at most one row per ``DOC_KEY``.

    The input columns are packed into a ``document`` struct to avoid name collisions. With
    ``is_sparse``, the join expects few documents to have results and avoids shuffling the rest.
    """
    packed = docs.select(F.struct("*").alias("document"), *key_columns())
    join = sparse_join if is_sparse else salted_join
    return join(packed, results, list(DOC_KEY), "text_key", "left")


def unpack_document(packed: DataFrame, **new_cols: Column) -> DataFrame:
    """Unpack the ``document`` struct and append ``new_cols``, replacing same-named columns."""
    names = packed.schema["document"].dataType.names
    doc_cols = [
        F.col("document")[name].alias(name)
        for name in names
        if name.lower() not in new_cols
    ]
    return packed.select(
        *doc_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Collection[str]
) -> DataFrame:
    """Append the fields of ``struct_col``, replacing any existing columns listed in ``names``."""
    temp_name = unique_column_name([*df.columns, *names])
    return (
        df.withColumn(temp_name, struct_col)
        .drop(*names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def unique_column_name(names: Collection[str]) -> str:
    """Return a column name that does not collide with any of ``names``."""
    existing = {name.lower() for name in names}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_spare{n}") not in existing
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it repeatedly inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
