"""Score document quality by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. One multinomial over the
buckets is estimated from trusted documents and one from the whole corpus (Xie et al., "Data
selection for language models via importance resampling", 2023). A document's score is its
log-likelihood ratio per n-gram, which normalizes for length. Two heuristic filters first reject
texts that are too short or too repetitive to score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import Columns, with_computed_columns
from holdfast.llm.damped_counts import compute_damped_counts
from holdfast.llm.documents import unique_column_name
from holdfast.llm.text_blocks import GOLDEN_GAMMA, TextBlock, Words
from holdfast.session import run_concurrently

# With many more buckets or less smoothing, the model would overfit a small trusted set.
N_BUCKETS = 2**14
PSEUDO_COUNT = 10

# For corpora not yet deduplicated. At this cap, a text's duplicates barely affect its log ratio.
MAX_COPY_SHARE = 0.001

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

QUALITY_SCHEMA = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "log_ratio": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Text similar to the trusted set has a log ratio near zero. At -0.25, its typical n-gram is 22%
    less frequent in trusted documents than in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


DEFAULT_RULES = QualityRules()


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    n_buckets: int = N_BUCKETS,
    max_copy_share: float = 1.0,
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``trusted`` to ``corpus``.

    All n-grams in both tables are counted, without sampling. Both multinomials assign the same
    fraction of their mass to smoothing, so a bucket too rare to be expected in the trusted set has
    a negligible effect. If either table has no words, all ratios are zero and the score rejects
    nothing.

    In each table, the combined weight of a text's duplicates and near duplicates is capped at about
    ``max_copy_share`` of the rows. At 1 there is no cap, so a clean text that dominates the corpus
    scores as low quality, and one that dominates the trusted table makes all other texts score low.
    """
    hash_ngrams = partial(_hash_ngrams, n_buckets=n_buckets)

    def count_ngrams(docs: DataFrame) -> np.ndarray:
        return compute_damped_counts(docs, hash_ngrams, n_buckets, max_copy_share)

    corpus_counts, trusted_counts = run_concurrently(
        corpus.sparkSession,
        partial(count_ngrams, corpus),
        partial(count_ngrams, trusted),
    )
    if not corpus_counts.any():
        return np.zeros(n_buckets)
    expected_counts = corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def with_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add quality metrics for each full text, its ``log_ratio`` score and the ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by trigrams that occur more than once in the text.
    ``base_failed`` is true if there are too few words or too many repeated words.

    A null or empty text has zero for every metric and fails. Thresholds are inclusive. Rows are
    scored independently, including duplicates. Existing columns with the same names are replaced.
    """
    return with_computed_columns(
        docs,
        partial(_evaluate_quality, log_ratios=log_ratios, rules=rules),
        QUALITY_SCHEMA,
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to the rows that ``with_quality`` marks as kept, leaving the columns unchanged."""
    keep_col = unique_column_name(docs.columns)

    def compute_keep_flags(texts: pa.Array) -> Columns:
        return {keep_col: _evaluate_quality(texts, log_ratios, rules)["kept"]}

    return (
        with_computed_columns(docs, compute_keep_flags, {keep_col: "boolean"})
        .filter(keep_col)
        .drop(keep_col)
    )


def _evaluate_quality(
    texts: pa.Array, log_ratios: np.ndarray, rules: QualityRules
) -> Columns:
    block = TextBlock(texts)
    words = block.plain_words()
    n_words = block.totals(words.owners)
    n_repeats = block.totals(words.owners[_in_repeated_window(words)])
    failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    text_indices, buckets = _hash_ngrams(block.words_and_marks(), len(log_ratios))
    log_ratio = block.totals(text_indices, log_ratios[buckets]) / np.maximum(
        block.totals(text_indices), 1
    )
    return {
        "n_words": n_words,
        "word_chars": block.totals(words.owners, words.ends - words.starts).astype(
            np.int64
        ),
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in block.texts],
        "n_dup_lines": [_count_repeated_lines(text) for text in block.texts],
        "n_repeat_words": n_repeats,
        "base_failed": failed,
        "kept": ~failed & (log_ratio >= rules.min_log_ratio),
        "log_ratio": log_ratio,
    }


def _hash_ngrams(tokens: Words, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    bigram_starts, bigram_hashes = tokens.grams([0, 1])
    buckets = (np.concatenate([tokens.hashes, bigram_hashes]) >> 32) * n_buckets >> 32
    return np.concatenate([tokens.owners, tokens.owners[bigram_starts]]), buckets.view(
        np.int64
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    offsets = [0, 1, 2]
    trigram_starts, hashes = words.grams(offsets)
    per_text_hashes = (
        hashes + words.owners[trigram_starts].view(np.uint64) * GOLDEN_GAMMA
    )
    _, inverse, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[trigram_starts[counts[inverse] > 1, None] + offsets] = True
    return is_repeated


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
