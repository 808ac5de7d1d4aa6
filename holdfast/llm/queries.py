"""Queries that run each corpus operator with default settings, given ``(spark, source)``.

Every query processes its full table and returns one row per document or conversation. Nested
operator output is flattened into counts and digests that are easy to compare
between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import chat, merge_dropout
from holdfast.llm.decontamination import with_contamination
from holdfast.llm.language_id import fit_language_model, with_language
from holdfast.llm.licenses import build_license_index, with_licenses
from holdfast.llm.pii import fit_pii_model, with_pii_spans
from holdfast.llm.pii_candidates import CERTAIN_KINDS
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.quality import MAX_COPY_SHARE, fit_log_ratios, with_quality
from holdfast.llm.simhash import find_near_duplicate_components
from holdfast.llm.tables import read_corpus_table, get_trusted_documents
from holdfast.llm.token_counts import with_token_counts
from holdfast.llm.unit_dedup import remove_repeats
from holdfast.llm.vocabularies import read_word_pieces

N_LANGUAGE_FOLDS = 5


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and longest overlap."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return with_contamination(_read_texts(spark, source), benchmark).drop("text")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    components = find_near_duplicate_components(_read_texts(spark, source))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def sentencepiece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize each document with merge-dropout and check that decoding is lossless."""
    docs = _read_texts(spark, source).withColumn("digest", F.sha2("text", 256))
    decoded = merge_dropout.decode(merge_dropout.encode(docs))
    is_lossless = F.sha2("text", 256).eqNullSafe(F.col("digest"))
    return decoded.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("round_trip")
    )


def repeated_text_removal(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's remaining text and removed spans."""
    return remove_repeats(_read_texts(spark, source))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return quality metrics and the ``kept`` flag; documents labeled good are the trusted set."""
    docs = _read_texts(spark, source)
    trusted = get_trusted_documents(docs, read_corpus_table(spark, source, "labels"))
    log_ratios = fit_log_ratios(docs, trusted, max_copy_share=MAX_COPY_SHARE)
    return with_quality(docs, log_ratios).drop("text")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and a digest of each document's certain PII spans, plus all spans to redact."""
    docs = _read_texts(spark, source)
    scanned = with_pii_spans(docs, fit_pii_model(generate_synthetic_examples(docs)))

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return scanned.withColumn(
        "base", F.expr("filter(pii_spans, s -> s.certain)")
    ).selectExpr(
        "doc_id",
        *map(build_count_expr, CERTAIN_KINDS),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('pii_spans')} AS spans",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license name positions, license labels and best match score."""
    docs = _read_texts(spark, source)
    scanned = with_licenses(docs, build_license_index(docs))
    return scanned.withColumn(
        "names", F.expr("filter(licenses, m -> m.is_name)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.word) AS first_word",
        "array_max(names.word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "ifnull(array_max(licenses.score), 0D) AS score",
    )


def word_piece_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    return with_token_counts(_read_texts(spark, source), read_word_pieces()).drop(
        "text"
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % N_LANGUAGE_FOLDS == 0
    docs = read_corpus_table(spark, source, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Single-segment conversations are hashed before the aggregation. SHA-256 cannot be combined from
    partial hashes, so the segments of longer conversations are concatenated into one row here. The
    formatting step itself never does this.
    """
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    segments = parsed.withColumns(
        {
            "listing": F.array_join(lines, ""),
            "learned": chat.extract_loss_text(formatted, spans),
        }
    )

    def digest(col_name: str) -> Column:
        is_single_segment = F.expr(
            f"segment = 0 AND n_turns < {chat.TURNS_PER_SEGMENT}"
        )
        piece = (
            F.when(is_single_segment, F.sha2(col_name, 256))
            .otherwise(F.col(col_name))
            .alias("piece")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", piece)))["piece"], ""
        )
        return F.when(F.bool_and(is_single_segment), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return segments.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest("listing").alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        digest("learned").alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")
