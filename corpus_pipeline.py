"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the full output of the previous stage and ``sf_dir``, the directory containing the
other corpus tables. Stage output is materialized as Parquet in the cluster's shared directory and
read back, so losing an executor only requires rerunning that executor's tasks.

All stages except the last return the ``documents`` schema and ignore extra columns. Empty input
produces empty output. ``lang``, ``source`` and ``n_chars`` do not affect processing and may be
null. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import merge_dropout
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.pii import fit_pii_model, redact
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.quality import MAX_COPY_SHARE, drop_low_quality, fit_log_ratios
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tables import CORPUS_TABLES, read_corpus_table, get_trusted_documents
from holdfast.schemas import conform_to_schema
from holdfast.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike those marked good in ``labels``.

    Null and empty texts are dropped, thresholds are inclusive, and duplicate rows are kept or
    dropped together. A clean text is kept regardless of its copy count; the next stage
    deduplicates it.
    """
    docs = _conform_documents(docs)
    trusted_docs = get_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(
        docs, fit_log_ratios(docs, trusted_docs, max_copy_share=MAX_COPY_SHARE)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates count as a cluster, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(_conform_documents(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text overlaps a ``benchmark`` item, regardless of its id.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        _conform_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``.

    All rows are kept, including duplicates; null and empty texts are unchanged.
    """
    docs = _conform_documents(docs)
    redacted_docs = redact(docs, fit_pii_model(generate_synthetic_examples(docs)))
    return redacted_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, which decode losslessly to the text, and ``n_tokens``.

    All rows are kept. Null text gets null ids, empty text gets an empty array, and duplicate rows
    get identical ids.
    """
    return merge_dropout.encode(_conform_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the remaining documents with their tokens."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _conform_documents(docs: DataFrame) -> DataFrame:
    return conform_to_schema(docs, CORPUS_TABLES["documents"], "The documents")
