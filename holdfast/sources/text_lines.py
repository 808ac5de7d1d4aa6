"""Read text files as a table of numbered lines, without forcing each file into a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.schemas import TABLE_SCHEMAS, conform_to_schema
from holdfast.session import checkpoint, materialize
from holdfast.sources.files import Files
from holdfast.sources.tables import is_parquet_path

LINE_SCHEMA = TABLE_SCHEMAS["customer_file_lines"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, line_no, line_text`` from text files, or from a Parquet table of lines."""
    if is_parquet_path(spark, path):
        return conform_to_schema(
            spark.read.parquet(path), LINE_SCHEMA, f"The line table {path}"
        )
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return with_line_numbers(with_file_and_split(text_df, path), in_bulk=True)


def with_file_and_split(text_df: DataFrame, path: str) -> DataFrame:
    """Add the source file name and input split offset to each line of a text scan.

    File names are relative to ``path`` to avoid collisions across subdirectories.
    """
    root = Files(text_df.sparkSession, path).root_uri()
    relative_path = F.nullif(
        F.substr("_metadata.file_path", F.lit(len(root) + 2)), F.lit("")
    )
    encoded_name = F.coalesce(relative_path, "_metadata.file_name")
    return text_df.select(
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def with_line_numbers(lines_df: DataFrame, in_bulk: bool = False) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_and_split``.

    A task reads its split in order, so a line's number is its position in the split plus the line
    count of the preceding splits. Positions are materialized first so that task retries cannot
    change them. By default this uses a checkpoint, which Spark can clean up; with ``in_bulk`` it
    uses Parquet, which is cheaper to count.
    """
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    indexed_df = materialize(indexed_df, "lines") if in_bulk else checkpoint(indexed_df)
    split_keys = ["file_name", "split_start"]
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        indexed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .withColumn("last_line_no", F.sum("n_lines").over(cumulative_window))
        .selectExpr(*split_keys, "last_line_no - last_place AS shift")
    )
    return lookup_join(
        indexed_df, offsets_df, split_keys, spread_by="place"
    ).selectExpr("file_name", "place + shift AS line_no", "line_text")
