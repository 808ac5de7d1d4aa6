"""Helpers for applying vectorized functions to a DataFrame in size-bounded blocks of text.

A block holds about ``BLOCK_SIZE`` bytes plus at most one more text, so task memory scales with the
longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.documents import text_column, with_struct_fields
from holdfast.llm.text_blocks import lengths_to_offsets
from holdfast.schemas import Schema, to_ddl

Columns = Mapping[str, Any]

BLOCK_SIZE = 128 * 1024
MAX_BLOCK_ROWS = 2048

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def iter_blocks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split aligned columns into blocks, sized by the first column (strings or lists)."""
    first_column = columns[0]
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(first_column.type)
        else pc.binary_length
    )
    sizes = (
        length_fn(first_column).fill_null(0).to_numpy() + BLOCK_SIZE // MAX_BLOCK_ROWS
    )
    block_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // BLOCK_SIZE, prepend=-1)
    )
    for start, end in pairwise([*block_starts.tolist(), len(first_column)]):
        yield [column[start:end] for column in columns]


def with_computed_columns(
    df: DataFrame, compute_fn: Callable[..., Columns], schema: Schema, *inputs: Column
) -> DataFrame:
    """Append the columns that ``compute_fn`` derives from ``inputs`` (default: the text column).

    No shuffle is required. Computed columns replace columns of ``df`` with the same name.
    """
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute_fn(*block), arrow_schema)
            for block in iter_blocks(*columns)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # The UDF is deterministic; the flag stops Spark from re-evaluating it for downstream filters.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    return with_struct_fields(
        limit_arrow_batch_size(df), compute_udf(*inputs or [text_column()]), schema
    )


def flat_map_texts(
    df: DataFrame,
    extract_fn: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    schema: Schema,
    *passthrough_cols: Column,
) -> DataFrame:
    """Emit one row per match in a text, along with the source row's ``passthrough_cols``.

    ``extract_fn`` returns each match's row index within the block, and the match columns.
    """
    input_df = limit_arrow_batch_size(df).select(text_column(), *passthrough_cols)
    passthrough_names = input_df.columns[1:]
    spark_schema = StructType(
        [*input_df.schema.fields[1:], *StructType.fromDDL(to_ddl(schema))]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, *arrays in iter_blocks(*batch.columns):
                row_indices, matches = extract_fn(texts)
                passthrough = {
                    name: column.take(row_indices)
                    for name, column in zip(passthrough_names, arrays)
                }
                yield _to_record_batch({**passthrough, **matches}, arrow_schema)

    return input_df.mapInArrow(map_partition, spark_schema)


def count_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count the occurrences of each bucket across all texts."""
    return sum_buckets(df, lambda texts: (bucket_fn(texts), 1), n_buckets)


def sum_buckets(
    df: DataFrame,
    bucket_values_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray | int]],
    n_buckets: int,
) -> np.ndarray:
    """Sum integer values per bucket across all texts; ``bucket_values_fn`` gives (buckets, values).

    Each task emits its partial sums once and Spark merges them, so the result has ``n_buckets``
    entries regardless of corpus size or bucket skew.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for (texts,) in iter_blocks(*batch.columns):
                np.add.at(partial_sums, *bucket_values_fn(texts))
        nonzero_buckets = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "n": partial_sums[nonzero_buckets]}
        )

    partial_df = (
        limit_arrow_batch_size(df)
        .select(text_column())
        .mapInArrow(sum_partition, "bucket long, n long")
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit in bytes, unless it is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return pa.record_batch(arrays, schema=arrow_schema)
