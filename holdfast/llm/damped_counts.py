"""Corpus n-gram counts that down-weight heavily duplicated texts so no single text dominates.

A text's MinHash sketch is the minimum hash of its shingles under each of several hash functions.
Exact and near duplicates share most of these minima, so the median number of texts sharing each
minimum estimates the size of the text's duplicate cluster. Only fixed-size count arrays are
collected to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import count_buckets, sum_buckets
from holdfast.llm.text_blocks import TextBlock, Words, mix64

SHINGLE_TOKENS = 5
N_MINHASHES = 9
SLOTS_PER_MINHASH = 2**12
UNDAMPED_COPIES = 2

_N_SLOTS = N_MINHASHES * SLOTS_PER_MINHASH
_HASH_MULTIPLIERS = mix64(np.arange(1, N_MINHASHES + 1, dtype=np.uint64)) | 1
# Weights are summed as integer multiples of this step, so the result is independent of order.
_WEIGHT_STEP = 2**-16


def compute_damped_counts(
    docs: DataFrame,
    ngram_fn: Callable[[Words], tuple[np.ndarray, np.ndarray]],
    n_buckets: int,
    max_copy_share: float,
) -> np.ndarray:
    """Count n-gram buckets across all texts; ``ngram_fn`` gives each n-gram's text index and bucket.

    Every row contributes, but members of a large duplicate cluster are down-weighted: their total
    weight is about ``max_copy_share`` of the texts plus ``UNDAMPED_COPIES``. The corpus is scanned
    a second time only if it has such a cluster. Texts shorter than one shingle belong to no cluster
    and keep their full weight.
    """

    def compute_buckets_and_slots(texts: pa.Array) -> np.ndarray:
        tokens = TextBlock(texts).words_and_marks()
        return np.concatenate(
            [
                ngram_fn(tokens)[1],
                n_buckets + _compute_minhash_sketches(tokens)[1].ravel(),
            ]
        )

    totals = count_buckets(docs, compute_buckets_and_slots, n_buckets + _N_SLOTS)
    counts, slot_counts = np.split(totals, [n_buckets])
    max_cluster_size = (
        UNDAMPED_COPIES + max_copy_share * slot_counts.sum() / N_MINHASHES
    )
    if np.median(slot_counts.reshape(N_MINHASHES, -1).max(axis=1)) <= max_cluster_size:
        return counts

    def compute_excess_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = TextBlock(texts).words_and_marks()
        sketched_indices, slots = _compute_minhash_sketches(tokens)
        excess_steps = np.zeros(len(texts), np.int64)
        excess_steps[sketched_indices] = (
            1 - max_cluster_size / np.median(slot_counts[slots], axis=0)
        ) / _WEIGHT_STEP
        is_damped = excess_steps[tokens.owners] > 0
        text_indices, buckets = ngram_fn(
            Words(*(values[is_damped] for values in tokens))
        )
        return buckets, excess_steps[text_indices]

    return counts - _WEIGHT_STEP * sum_buckets(docs, compute_excess_weights, n_buckets)


def _compute_minhash_sketches(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of texts that have a shingle, and their MinHash slot per hash function."""
    shingle_starts, shingles = tokens.grams(range(SHINGLE_TOKENS))
    text_indices = tokens.owners[shingle_starts]
    text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles * factor, text_starts)
            for factor in _HASH_MULTIPLIERS
        ]
    )
    slots = (mix64(minhashes) % SLOTS_PER_MINHASH).view(np.int64)
    return (
        text_indices[text_starts],
        slots + np.arange(0, _N_SLOTS, SLOTS_PER_MINHASH)[:, None],
    )
