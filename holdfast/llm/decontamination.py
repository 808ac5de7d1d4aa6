"""Benchmark decontamination: detect benchmark text in training documents, allowing substitutions.

A document overlaps a benchmark item if it contains a window of the item's words with at most a few
word substitutions. Case, punctuation and whitespace are ignored. Both sides are hashed with fixed
masks that skip some positions (spaced seeds: Ma, Tromp and Li, 2002) and joined on the hash, then
each candidate is verified by comparing the surrounding words. At least one mask placement avoids
all substitutions regardless of their positions, so there are no false negatives.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, flat_map_texts
from holdfast.llm.documents import DOC_KEY, join_results, key_columns, unpack_document
from holdfast.llm.text_blocks import TextBlock, lengths_to_offsets
from holdfast.operators.joins import lookup_join
from holdfast.session import materialize

_SEED_SCHEMA = {
    "seed": "bigint",
    "place": "int",
    "n_words": "int",
    "context": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
}

# The Bloom filter uses 2 to 32 MB. Each seed sets three bits in one slot, selected by these shifts.
_MIN_FILTER_SLOTS = 2**18
_MAX_FILTER_SLOTS = 2**22
_BLOOM_FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and spaced-seed masks. A 0 in a mask skips the word at that position."""

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("10111111", "11101111", "11110010011")

    def __post_init__(self):
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError(
                "A mask consists of 0s and 1s, and starts and ends with a 1."
            )
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("The window must hold every mask, and at most 31 words.")
        if self.tolerance(self.window) < self.max_substitutions:
            raise ValueError(
                "These masks would miss some windows with so many substitutions."
            )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return how many substitutions the masks always tolerate in a ``length``-word window.

        The result is capped at ``max_substitutions``.
        """
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        bits = [1 << pos for pos in range(length)]
        for n in range(1, self.max_substitutions + 1):
            if any(
                all(seed & sum(subs) for seed in shifted_masks)
                for subs in combinations(bits, n)
            ):
                return n - 1
        return self.max_substitutions


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per overlap between a document and an item of ``benchmark`` (item_id, text).

    The columns are ``doc_id``, ``item_id``, the span ``start`` to ``end`` in code points from the
    first matching window to the last, its ``n_words``, and ``min_substitutions`` over its windows.

    An item shorter than the window must match over its full length, within the masks' substitution
    tolerance for that length. An item shorter than every mask is too common to indicate
    contamination and never matches; neither do null or empty texts. Null ids are preserved.
    Duplicate rows in either table count once, and other columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, seeds).drop(*DOC_KEY)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Append ``contaminated``, ``n_items``, and the longest overlap's length, item id and span.

    Ties are broken by lowest item id, then lowest start. All rows are kept, and existing columns
    with the same names are overwritten. An empty benchmark flags nothing.
    """
    longest = F.min(
        F.struct((-F.col("n_words")).alias("rank"), "item_id", "start", "end")
    )
    summary = (
        _compute_overlaps(docs, benchmark, seeds)
        .groupBy(*DOC_KEY)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            longest.alias("longest"),
        )
        .select(*DOC_KEY, "n_items", "longest.*")
    )
    return unpack_document(
        join_results(docs, materialize(summary, "contamination")),
        contaminated=F.isnotnull("n_items"),
        n_items=F.expr("ifnull(n_items, 0)"),
        overlap_words=F.expr("ifnull(-rank, 0L)"),
        overlap_item_id=F.col("item_id"),
        overlap_start=F.col("start"),
        overlap_end=F.col("end"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop the rows that overlap any benchmark item, leaving the columns unchanged."""
    flagged = (
        _compute_overlaps(docs, benchmark, seeds)
        .selectExpr(*DOC_KEY, "true AS leaks")
        .distinct()
    )
    return unpack_document(
        join_results(docs, materialize(flagged, "contamination")).filter(
            "leaks IS NULL"
        )
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = flat_map_texts(
        benchmark,
        partial(_extract_seed_rows, seeds=seeds),
        _SEED_SCHEMA,
        F.col("item_id"),
    )
    item_cols = [f"{name} AS item_{name}" for name in ("place", "n_words", "context")]
    items = materialize(
        items.selectExpr("item_id", "seed", *item_cols).distinct(), "benchmark"
    )
    extract_seeds = partial(
        _extract_seed_rows, seeds=seeds, slots=_build_bloom_filter(items)
    )
    candidates = materialize(
        flat_map_texts(
            docs, extract_seeds, _SEED_SCHEMA, F.col("doc_id"), *key_columns()
        ),
        "seeds",
    )
    return (
        _verify_windows(
            lookup_join(candidates, items, ["seed"], "id_key, place"), seeds
        )
        .groupBy(
            "doc_id", *DOC_KEY, "item_id", F.expr("place - item_place AS alignment")
        )
        .agg(
            F.expr("bigint(min(starts[shift])) AS start"),
            F.expr("bigint(max(ends[shift + width - 1])) AS end"),
            F.expr(
                "bigint(max(place + shift + width) - min(place + shift)) AS n_words"
            ),
            F.expr("min(n_substitutions) AS min_substitutions"),
        )
        .drop("alignment")
    )


def _verify_windows(candidates: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Slide a window over the document and item contexts, keeping the offsets within tolerance."""
    mismatch_mask = " + ".join(
        f"if(context[{pos}] = item_context[{pos}], 0L, {1 << pos}L)"
        for pos in range(seeds.lead + seeds.window)
    )
    tolerances = F.lit([seeds.tolerance(width) for width in range(seeds.window + 1)])
    n_substitutions = (
        "bit_count(shiftright(differences, shift) & (shiftleft(1L, width) - 1))"
    )
    return (
        candidates.withColumn("differences", F.expr(mismatch_mask))
        .withColumn("width", F.least("item_n_words", F.lit(seeds.window)))
        .withColumn("shift", F.explode(F.lit(list(range(seeds.lead + 1)))))
        .filter(f"place + shift - {seeds.lead} BETWEEN 0 AND n_words - width")
        .filter(f"item_place + shift - {seeds.lead} BETWEEN 0 AND item_n_words - width")
        .withColumn("n_substitutions", F.expr(n_substitutions))
        .filter(F.col("n_substitutions") <= tolerances[F.col("width")])
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds to prune most of the corpus before the join."""
    n_slots = min(
        max(2 << items.count().bit_length(), _MIN_FILTER_SLOTS), _MAX_FILTER_SLOTS
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_FILTER_SHIFTS
    )
    by_slot = items.groupBy(F.expr(f"seed & {n_slots - 1} AS slot"))
    slot_bits = by_slot.agg(F.expr(f"bit_or({bits}) AS bits")).toArrow()
    slots = np.zeros(n_slots, np.int64)
    slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return slots.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    bits = slots[(hashes & len(slots) - 1).view(np.int64)]
    hit_idx = np.flatnonzero(bits)
    for shift in _BLOOM_FILTER_SHIFTS:
        hit_idx = hit_idx[bits[hit_idx] >> (hashes[hit_idx] >> shift & 63) & 1 == 1]
    return hit_idx


def _extract_seed_rows(
    texts: pa.Array, seeds: SpacedSeeds, slots: np.ndarray | None = None
) -> tuple[np.ndarray, Columns]:
    """Extract one row per seed, with the hashes and spans of its context words.

    If ``slots`` is given, only seeds that pass that Bloom filter are returned.
    """
    block = TextBlock(texts)
    words = block.folded_words()
    ngrams = [
        words.grams([n for n, bit in enumerate(mask) if bit == "1"])
        for mask in seeds.masks
    ]
    seed_starts, hashes = map(np.concatenate, zip(*ngrams))
    if slots is not None:
        hit_idx = _probe_bloom_filter(hashes, slots)
        seed_starts, hashes = seed_starts[hit_idx], hashes[hit_idx]
    row_idx = words.owners[seed_starts]
    n_words = block.totals(words.owners)
    context_idx = seed_starts[:, None] + np.arange(-seeds.lead, seeds.window)

    def gather_context(values: np.ndarray) -> pa.ListArray:
        flat = values.take(context_idx.ravel(), mode="clip").astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(seed_starts) + 1) * context_idx.shape[1], flat
        )

    return row_idx, {
        "seed": hashes.view(np.int64),
        "place": seed_starts - lengths_to_offsets(n_words)[row_idx],
        "n_words": n_words[row_idx],
        "context": gather_context(words.hashes),
        "starts": gather_context(words.starts),
        "ends": gather_context(words.ends),
    }
