"""Corpus-wide deduplication of lines, paragraphs and passages.

Texts are split into units, and each unit is normalized to lowercase words and hashed to 128 bits.
Digests are grouped across the corpus; the first occurrence of each is kept and the others are
removed. Removed spans are reported as offsets into the original text.

Units are whole lines or paragraphs. These miss passages pasted into the middle of a line, so word
windows of half the passage length are also used as units. Window starts are content-defined
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so they are the same in every copy. A duplicate
of at least ``passage_words`` words always contains such a window. The match is then extended in
both directions while the words agree with the first occurrence, so the entire passage is removed.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, flat_map_texts, with_computed_columns
from holdfast.llm.documents import (
    DOC_KEY,
    join_results,
    key_columns,
    text_column,
    unpack_document,
)
from holdfast.llm.passage_ends import build_passage_boundaries, find_extension_spans
from holdfast.llm.text_blocks import (
    TextBlock,
    Words,
    hash_runs,
    mix64,
    lengths_to_offsets,
    places,
)
from holdfast.operators.joins import union_by_name
from holdfast.session import materialize

LINE_END = r"\n"
PARAGRAPH_END = r"\n(?:[ \t\r]*\n)+"

COMMON_FROM = 1_000
MAX_COMMON_UNITS = 100_000

_UNIT_ROW = {
    "high": "bigint",
    "low": "bigint",
    "start": "int",
    "end": "int",
    "is_line": "boolean",
}
_DIGEST = ["high", "low"]
_DEDUPLICATED = {
    "text": "string",
    "n_removed_spans": "bigint",
    "removed_chars": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
}


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text on the ``separator`` regex and into passages.

    Set ``passage_words`` to None to disable passage matching. Lines with fewer than ``min_words``
    words, such as headings, are skipped because they repeat by chance.
    """

    separator: str = LINE_END
    min_words: int = 4
    passage_words: int | None = 50

    def __post_init__(self):
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < 2
        ):
            raise ValueError("A unit needs at least one word, and a passage two.")

    @property
    def reach(self) -> int:
        """Maximum number of words a passage can extend beyond its outermost window."""
        return self.passage_words // 2 - 1 if self.passage_words else 0


DEFAULT_UNITS = UnitConfig()


def remove_repeats(
    docs: DataFrame, units: UnitConfig = DEFAULT_UNITS, rank: Column | None = None
) -> DataFrame:
    """Remove duplicate spans from ``text`` and append ``removed_spans`` with their count and size.

    Keeps the occurrence with the smallest numeric ``rank`` (such as a source priority), then the
    smallest ``doc_id``, then the earliest offset. Null ranks and ids sort last, and ties on id are
    broken by text hash. Lines are removed with their separator. Spans are end-exclusive code point
    offsets into the original text, and adjacent or overlapping spans are merged.

    All rows are preserved, even if their text becomes empty; null and empty texts are unchanged.
    Rows with the same id and text are treated as one document with their smallest rank, and get the
    same result. Existing output columns are overwritten.
    """
    rank_col = F.nanvl((F.lit(0) if rank is None else rank).cast("double"), F.lit(None))
    extra_cols = [
        F.coalesce(rank_col, F.lit(float("inf"))).alias("rank"),
        *key_columns(),
    ]
    unit_df = flat_map_texts(
        docs, partial(_extract_unit_rows, units=units), _UNIT_ROW, *extra_cols
    )
    repeats = materialize(
        _merge_adjacent_spans(
            _find_duplicate_occurrences(materialize(unit_df, "units"))
        ),
        "repeats",
    )
    spans = repeats.selectExpr(
        *DOC_KEY, "struct(greatest(start, floor) AS start, end) AS span"
    )
    boundaries = build_passage_boundaries(
        docs, repeats.filter("original IS NOT NULL"), units.reach
    )
    aggs = F.collect_list("span").alias("spans"), F.collect_list("passage_end").alias(
        "ends"
    )
    removals = union_by_name([spans, boundaries]).groupBy(*DOC_KEY).agg(*aggs)
    # Most documents have at least one line removed, so this join is not sparse.
    df = join_results(docs, materialize(removals, "cuts"), is_sparse=False)
    df = df.withColumn("text", F.col("document.text"))
    remove_spans = partial(_remove_duplicate_spans, reach=units.reach)
    df = with_computed_columns(
        df, remove_spans, _DEDUPLICATED, text_column(), F.col("spans"), F.col("ends")
    )
    return unpack_document(df, **{name: F.col(name) for name in _DEDUPLICATED})


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest, with that occurrence in ``first``.

    Units are shuffled once, by digest. To limit skew, hot keys (such as a line present in every
    document) are salted into groups of about ``COMMON_FROM`` occurrences, and the first occurrence
    across those groups is broadcast. Any other digest has at most ``COMMON_FROM`` occurrences, or
    accounts for at most 1 in ``MAX_COMMON_UNITS`` rows.
    """
    counts = units.groupBy("high").count().filter(F.col("count") > COMMON_FROM)
    hot_keys = counts.orderBy(F.desc("count"), "high").limit(MAX_COMMON_UNITS)
    hot_keys = F.broadcast(materialize(hot_keys, "common-units"))
    salt_hash = F.xxhash64(*DOC_KEY, "start", F.spark_partition_id())
    earliest = F.min(F.struct("rank", *DOC_KEY, "start", "end"))
    # In self-repeating text, a window may overlap its first occurrence, which must stay intact.
    min_start = F.expr(
        "if(id_key = first.id_key AND text_key = first.text_key, first.end, 0)"
    )
    salted = (
        units.join(hot_keys, "high", "left")
        .withColumn("piece", F.pmod(salt_hash, F.ceil(F.col("count") / COMMON_FROM)))
        .withColumn("first", earliest.over(Window.partitionBy(*_DIGEST, "piece")))
        .withColumn("common", F.when(F.col("piece").isNotNull(), F.struct(*_DIGEST)))
        .filter(F.col("common").isNotNull() | (min_start < F.col("end")))
    )
    candidates = materialize(
        salted.drop(*_DIGEST, "rank", "count", "piece"), "later-units"
    )
    global_first = (
        candidates.filter("common IS NOT NULL")
        .groupBy("common")
        .agg(F.min("first").alias("of_all"))
    )
    return (
        candidates.join(F.broadcast(global_first), "common", "left")
        .withColumn("first", F.coalesce("of_all", "first"))
        .withColumn("floor", min_start)
        .filter("floor < end")
    )


def _merge_adjacent_spans(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent lines, and overlapping windows with the same ``original`` and offset shift."""
    original = "if(is_line, NULL, struct(first.id_key, first.text_key)) AS original"
    shift = "if(is_line, NULL, first.start - start) AS shift"
    unit = F.struct("start", "end", "floor", F.col("first.end").alias("original_end"))
    run_starts = "filter(units, (u, n) -> ifnull(get(units, n - 1).end < u.start, true)) AS opening"
    run_ends = "filter(units, (u, n) -> ifnull(u.end < get(units, n + 1).start, true)) AS closing"
    return (
        duplicates.groupBy(*DOC_KEY, F.expr(original), F.expr(shift))
        .agg(F.sort_array(F.collect_set(unit)).alias("units"))
        .selectExpr(*DOC_KEY, "original", "shift", run_starts, run_ends)
        .select(
            *DOC_KEY, "original", "shift", F.inline(F.arrays_zip("opening", "closing"))
        )
        .selectExpr(
            *DOC_KEY,
            "opening.start",
            "closing.end",
            "opening.floor",
            "original",
            "opening.start + shift AS original_start",
            "closing.original_end",
        )
    )


def _extract_unit_rows(
    texts: pa.Array, units: UnitConfig
) -> tuple[np.ndarray, Columns]:
    block = TextBlock(texts)
    words = block.folded_words()
    units_by_kind = [_extract_lines(block, words, units)]
    if units.passage_words:
        units_by_kind.append(_winnow_windows(block, words, units.passage_words))
    word_idx, lengths, starts, ends = map(np.concatenate, zip(*units_by_kind))
    kind = np.repeat(
        np.arange(len(units_by_kind)), [len(indices) for indices, *_ in units_by_kind]
    )
    hashes = words.hashes[np.repeat(word_idx, lengths) + places(lengths)]
    high, low = (
        hash_runs(hashes, lengths, seed).view(np.int64) ^ kind for seed in (1, 2)
    )
    return words.owners[word_idx], dict(
        zip(_UNIT_ROW, (high, low, starts, ends, kind == 0))
    )


def _extract_lines(
    block: TextBlock, words: Words, units: UnitConfig
) -> tuple[np.ndarray, ...]:
    """Return the first word index, word count and span of each line with at least ``min_words``."""
    separator = re.compile(units.separator)
    bounds = [0]
    for offset, text in zip(block.bounds.tolist(), block.texts):
        bounds += [
            offset,
            *(offset + match.end() for match in separator.finditer(text)),
        ]
        bounds.append(offset + len(text))
    bounds = np.array(bounds)
    word_idx = np.searchsorted(block.bounds[words.owners] + words.starts, bounds)
    lengths = np.diff(word_idx)
    lines = np.flatnonzero(lengths >= units.min_words)
    offsets = block.bounds[words.owners[word_idx[lines]]]
    return (
        word_idx[lines],
        lengths[lines],
        bounds[lines] - offsets,
        bounds[lines + 1] - offsets,
    )


def _winnow_windows(
    block: TextBlock, words: Words, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Like ``_extract_lines``, for the minimum-hash window in each run of ``passage_words``."""
    n_candidates = passage_words // 2
    length = passage_words - n_candidates + 1
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
    hashes = mix64(prefix_sums[length:] - prefix_sums[:-length])
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for _ in range(n_candidates - 1):
        rolling_min = np.minimum(rolling_min[:-1], rolling_min[1:])
    first_idx = (
        rolling_min[words.windows(passage_words)].astype(np.uint32).astype(np.int64)
    )
    # In a run of one repeated word all windows tie; one in every ``n_candidates`` covers the run.
    idx_in_text = (
        first_idx
        - lengths_to_offsets(block.totals(words.owners))[words.owners[first_idx]]
    )
    is_new = np.diff(first_idx - idx_in_text % n_candidates, prepend=-1) != 0
    is_new[1:] |= hashes[first_idx[1:]] != hashes[first_idx[:-1]]
    first_idx = np.unique(first_idx[is_new])
    last_idx = first_idx + length - 1
    return (
        first_idx,
        np.full(len(first_idx), length),
        words.starts[first_idx],
        words.ends[last_idx],
    )


def _remove_duplicate_spans(
    texts: pa.Array, repeats: pa.Array, passage_ends: pa.Array, reach: int
) -> Columns:
    """Remove each text's duplicate spans, which may overlap, and their passage extensions."""
    removals = [
        [(span["start"], span["end"]) for span in doc_spans or ()]
        for doc_spans in repeats.to_pylist()
    ]
    for row, *span in np.column_stack(
        find_extension_spans(texts, passage_ends, reach)
    ).tolist():
        removals[row].append(tuple(span))
    deduped_texts, removed = [], []
    for text, doc_spans in zip(texts.to_pylist(), removals):
        segments, spans, position = [], [], 0
        for start, end in sorted(doc_spans):
            if start > position or not spans:
                segments.append(text[position:start])
                spans.append({"start": start})
            position = spans[-1]["end"] = max(position, end)
        deduped_texts.append("".join(segments) + text[position:] if spans else text)
        removed.append(spans)
    return {
        "text": deduped_texts,
        "n_removed_spans": [len(spans) for spans in removed],
        "removed_chars": [
            sum(span["end"] - span["start"] for span in spans) for spans in removed
        ],
        "removed_spans": removed,
    }
