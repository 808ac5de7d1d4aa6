"""Language identification with sparse multinomial logistic regression.

The features are the TF-IDF weights of hashed character n-grams. Training runs FTRL-Proximal
(McMahan et al., 2013) with L1 and L2 regularization on each shard, and Spark averages the shard
states after every epoch. Temperature scaling on a held-out set converts the logits into calibrated
probabilities (Guo et al., 2017).
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import typed_literal
from holdfast.llm.batches import (
    Columns,
    iter_blocks,
    count_buckets,
    with_computed_columns,
)
from holdfast.llm.documents import text_column
from holdfast.llm.text_blocks import TextBlock, lengths_to_offsets
from holdfast.session import materialize, run_concurrently

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
MAX_LANGUAGES = 256
TEMPERATURES = np.geomspace(0.05, 20, 61)

_N_BUCKETS = 2**BUCKET_BITS
_SPACE = ord(" ")
# The 32-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and training hyperparameters.

    Training uses at most ``max_texts_per_language`` distinct full texts per language, sampled by
    hash, of which one in ``calibrate_every`` is held out for calibration. Each training text is
    augmented with excerpts of ``excerpt_words`` words so the model learns to classify short texts.
    """

    max_texts_per_language: int = 2000
    calibrate_every: int = 5
    excerpt_words: tuple[int, ...] = (1, 3, 9)
    n_shards: int = 8
    n_epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    seed: int = 42


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class _SparseVectors(NamedTuple):
    """A block of sparse vectors in COO format: each entry's row index, hash bucket and value."""

    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier: labels, IDF per bucket, and weights per bucket and language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language logits, and a mask of the texts that contain a letter."""
        block = TextBlock(texts)
        row_idx, buckets, values = _tf_idf(block, self.idf)
        logits = [
            block.totals(row_idx, values * weights[buckets])
            for weights in self.weights.T
        ]
        return np.column_stack(logits), block.totals(row_idx) > 0


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel | None:
    """Fit a classifier on the rows with a non-null ``lang`` and a ``text`` containing a letter.

    Return None if there are no such rows. Document frequencies are computed over all of them, while
    the weights are fitted on the bounded sample defined by ``config``. The model does not depend on
    the input's partitioning or row order.
    """
    df = labelled.select(text_column(), F.col("lang").cast("string"))
    df = df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("key", F.xxhash64(F.lit(config.seed), "text"))
    by_language = df.groupBy("lang").agg(F.count("*"), F.approx_count_distinct("key"))
    language_counts, doc_freqs = run_concurrently(
        labelled.sparkSession,
        by_language.orderBy("lang").limit(MAX_LANGUAGES + 1).collect,
        lambda: count_buckets(
            df, lambda texts: _count_char_ngrams(TextBlock(texts)).buckets, _N_BUCKETS
        ),
    )
    if not language_counts:
        return None
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages, n_rows, n_texts = zip(*language_counts)
    idf = np.log((1 + sum(n_rows)) / (1 + doc_freqs)) + 1
    sample = _sample_per_language(df, languages, n_texts, config)
    is_holdout = F.col("place") % config.calibrate_every == 0
    weights = _fit_weights(sample.filter(~is_holdout), idf, len(languages), config)
    model = LanguageModel(languages, idf, np.asfortranarray(weights, np.float32))
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Append ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

    The result is ``und`` with a score of zero if the text is null or has no letters, or if
    ``model`` is None. Ties are broken alphabetically. Duplicate rows get the same prediction, and
    existing columns with the same names are overwritten.
    """

    def predict(texts: pa.Array) -> Columns:
        if model is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        logits, has_letter = model.logits(texts)
        preds = np.array(model.languages, object)[logits.argmax(axis=1)]
        score = np.exp(_log_softmax(logits / model.temperature).max(axis=1))
        return {
            "lang_pred": np.where(has_letter, preds, UNDETERMINED),
            "score": score * has_letter,
        }

    return with_computed_columns(
        docs, predict, {"lang_pred": "string", "score": "double"}
    )


def _sample_per_language(
    df: DataFrame,
    languages: tuple[str, ...],
    n_texts: tuple[int, ...],
    config: TrainingConfig,
) -> DataFrame:
    """Sample each language's texts with the smallest hashes, pre-filtering before the shuffle."""
    limit = config.max_texts_per_language
    fractions = typed_literal(
        [1.25 * limit / max(n, 1) for n in n_texts], "array<double>"
    )
    label = (
        F.array_position(typed_literal(list(languages), "array<string>"), F.col("lang"))
        - 1
    )
    sample = (
        df.select("text", "key", label.cast("int").alias("label"))
        .filter(F.col("key") / 2.0**64 + 0.5 <= F.get(fractions, F.col("label")))
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("key"))
        )
        .filter(F.col("place") <= limit)
    )
    return materialize(sample, "language-sample")


def _fit_weights(
    sample: DataFrame, idf: np.ndarray, n_languages: int, config: TrainingConfig
) -> np.ndarray:
    """Fit the weights: each epoch, train all shards from one state and average their updates."""
    sample = sample.withColumn("shard", F.col("place") % config.n_shards)
    state = np.zeros((2, _N_BUCKETS, n_languages))

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, state, idf, config)

    for epoch in range(config.n_epochs):
        shards = sample.withColumn("epoch", F.lit(epoch)).groupBy("shard")
        deltas = shards.applyInArrow(train, "cell long, z double, n double")
        # Decimal sums are order-independent, which keeps training deterministic.
        sums = [
            F.expr(f"double(sum(CAST({name} AS decimal(18, 10)))) AS {name}")
            for name in "zn"
        ]
        total = deltas.groupBy("cell").agg(*sums).toArrow()
        for values, name in zip(state.reshape(2, -1), "zn"):
            values[total["cell"].to_numpy()] += total[name].to_numpy() / config.n_shards
    return _compute_ftrl_weights(*state, config)


def _train_shard(
    shard: pa.Table, state: np.ndarray, idf: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run one FTRL-Proximal pass over a shard and return the non-zero state deltas.

    ``z`` accumulates the adjusted gradients and ``n`` the squared gradients.
    """
    z, n = local_state = state.copy()
    for texts, labels in iter_blocks(*_build_training_examples(shard, config)):
        block = TextBlock(texts)
        row_idx, buckets, values = _tf_idf(block, idf)
        for label, (start, end) in zip(
            labels.to_pylist(), pairwise(lengths_to_offsets(block.totals(row_idx)))
        ):
            active = buckets[start:end]
            x = values[start:end, None]
            sum_sq = n[active]
            weights = _compute_ftrl_weights(z[active], sum_sq, config)
            errors = np.exp(_log_softmax((x * weights).sum(axis=0)))
            errors[label] -= 1
            gradient = x * errors
            n[active] = new_sum_sq = sum_sq + gradient**2
            sigma = (np.sqrt(new_sum_sq) - np.sqrt(sum_sq)) / config.alpha
            z[active] += gradient - sigma * weights
    delta = (local_state - state).reshape(2, -1)
    updated_idx = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {"cell": updated_idx, "z": delta[0, updated_idx], "n": delta[1, updated_idx]}
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights. L1 regularization makes most of them exactly zero."""
    thresholded = z - np.clip(z, -config.l1, config.l1)
    return -thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _build_training_examples(
    shard: pa.Table, config: TrainingConfig
) -> tuple[pa.Array, pa.Array]:
    """Return a shard's full texts and random excerpts with labels, shuffled deterministically."""
    rng = Random(config.seed + shard["epoch"][0].as_py())
    examples = []
    for row in shard.sort_by(
        [("place", "ascending"), ("label", "ascending")]
    ).to_pylist():
        words = row["text"].split()
        examples.append((row["text"], row["label"]))
        for length in config.excerpt_words:
            start = rng.randint(0, max(len(words) - length, 0))
            examples.append((" ".join(words[start : start + length]), row["label"]))
    rng.shuffle(examples)
    texts, labels = zip(*examples)
    return pa.array(texts, pa.large_string()), pa.array(labels)


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss, or 1 for an empty holdout or one language.

    Label smoothing acts as one extra misclassified text. Without it, a perfectly classified holdout
    set would push the predicted probabilities towards 1.
    """
    n_texts = holdout.count()
    if not n_texts or len(model.languages) < 2:
        return 1.0
    smoothing = 1 / (n_texts + 1)

    def compute_losses(texts: pa.Array, labels: pa.Array) -> Columns:
        log_probs = _log_softmax(
            model.logits(texts)[0][:, None, :] / TEMPERATURES[:, None]
        )
        target_log_probs = log_probs[np.arange(len(texts)), :, labels.to_numpy()]
        return {
            "losses": list(
                -(1 - smoothing) * target_log_probs - smoothing * log_probs.mean(axis=2)
            )
        }

    inputs = text_column(), F.col("label")
    scored = with_computed_columns(
        holdout, compute_losses, {"losses": "array<double>"}, *inputs
    )
    totals = (
        scored.select(F.posexplode("losses")).groupBy("pos").agg(F.sum("col")).collect()
    )
    return float(TEMPERATURES[min((loss, pos) for pos, loss in totals)[1]])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _tf_idf(block: TextBlock, idf: np.ndarray) -> _SparseVectors:
    """Compute L2-normalized TF-IDF vectors of character n-grams."""
    row_idx, buckets, counts = _count_char_ngrams(block)
    values = counts * idf[buckets]
    return _SparseVectors(
        row_idx, buckets, values / np.sqrt(block.totals(row_idx, values**2))[row_idx]
    )


def _count_char_ngrams(block: TextBlock) -> _SparseVectors:
    """Count each text's hashed lowercase character n-grams, collapsing non-letters to one space.

    The trailing space of one text is also the leading space of the next. The row index and bucket
    can be packed into 32 bits because a block has at most ``MAX_BLOCK_ROWS`` texts.
    """
    codes = block.translate(
        lambda char: ord(char.lower()[0]) if char.isalpha() else _SPACE
    )
    is_letter = codes != _SPACE
    keep_idx = np.flatnonzero(is_letter | np.append(False, is_letter[:-1]))
    codes = np.append(np.uint32(_SPACE), codes[keep_idx])
    row_bits = block.owners(keep_idx).astype(np.uint32) << BUCKET_BITS
    hashes = codes * _HASH_MULTIPLIER
    keys = [row_bits | hashes[1:] >> 32 - BUCKET_BITS]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[offset:]) * _HASH_MULTIPLIER
        end_row_bits = row_bits[offset - 1 :]
        is_same_row = end_row_bits == row_bits[: len(end_row_bits)]
        keys.append((end_row_bits | hashes >> 32 - BUCKET_BITS)[is_same_row])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    keys = keys.astype(np.int64)
    return _SparseVectors(keys >> BUCKET_BITS, keys & _N_BUCKETS - 1, counts)
