"""Schemas and readers for the text corpus tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.sparse_joins import sparse_join
from holdfast.schemas import Schema, conform_to_schema
from holdfast.session import materialize
from holdfast.sources.tables import CATALOG_PREFIX, table_path

CORPUS_TABLES: Mapping[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from a directory of Parquet tables, or from ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    else:
        df = spark.read.parquet(table_path(source, name))
    return conform_to_schema(df, CORPUS_TABLES[name], f"The table {name} in {source}")


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the id and text of documents labelled high quality and never low quality or toxic."""
    is_trusted = F.expr("min(quality) = 1 AND ifnull(max(toxic), 0) = 0 AS is_trusted")
    trusted_ids = (
        labels.groupBy("doc_id").agg(is_trusted).filter("is_trusted").select("doc_id")
    )
    texts = docs.select("doc_id", "text")
    return sparse_join(texts, materialize(trusted_ids, "trusted"), ["doc_id"], "doc_id")
