"""Extend a duplicate passage word by word until it diverges from the original.

Each passage boundary (an *end*) has an offset ``place`` and a direction ``step``, -1 or 1, pointing
away from the passage. Only the hashes of the original's context words are joined to the duplicate,
so the two full texts never need to be in the same row.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, with_computed_columns
from holdfast.llm.documents import DOC_KEY, key_columns, text_column
from holdfast.llm.sparse_joins import filtered_join
from holdfast.llm.text_blocks import TextBlock, lengths_to_offsets
from holdfast.operators.joins import salted_join
from holdfast.session import materialize

_NO_WORD = 0


def build_passage_boundaries(
    docs: DataFrame, passages: DataFrame, reach: int
) -> DataFrame:
    """Return ``DOC_KEY`` and ``passage_end`` per passage boundary, for ``find_extension_spans``.

    A passage spans ``start`` to ``end`` in the document identified by ``DOC_KEY``, and
    ``original_start`` to ``original_end`` in the one identified by the ``original`` struct. It can
    be extended by up to ``reach`` words on either side, but cannot start before ``floor``.
    """
    ends = passages.selectExpr(
        f"struct({', '.join(DOC_KEY)}) AS copy",
        "original.*",
        "floor",
        """inline(array(
            struct(-1 AS step, original_start AS place, start AS copy_place),
            struct(1 AS step, original_end AS place, end AS copy_place)))""",
    )
    original_context = materialize(
        _get_original_context(docs, ends, reach), "originals"
    )
    return salted_join(
        ends, original_context, [*DOC_KEY, "place", "step"], "copy", "inner"
    ).selectExpr(
        "copy.*", "struct(copy_place AS place, step, floor, words) AS passage_end"
    )


def find_extension_spans(
    texts: pa.Array, ends: pa.ListArray, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each non-empty extension matching the original."""
    text_indices, hashes, outer_offsets = _extract_context_words(texts, ends, reach)
    offsets, min_starts = (
        _flatten_field(ends, name).to_numpy() for name in ("place", "floor")
    )
    original_hashes = (
        _flatten_field(ends, "words").flatten().to_numpy().reshape(hashes.shape)
    )
    n_matches = np.cumprod(
        (hashes == original_hashes) & (hashes != _NO_WORD), axis=1
    ).sum(axis=1)
    extended = np.column_stack([offsets, outer_offsets])[
        np.arange(len(offsets)), n_matches
    ]
    starts = np.maximum(np.minimum(offsets, extended), min_starts)
    stops = np.maximum(offsets, extended)
    return tuple(values[starts < stops] for values in (text_indices, starts, stops))


def _get_original_context(docs: DataFrame, ends: DataFrame, reach: int) -> DataFrame:
    """Return the context word hashes for each distinct boundary in the original documents.

    A text has at most two distinct boundaries per word, regardless of how often it is duplicated.
    """
    ends_by_doc = ends.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("place", "step")).alias("ends")
    )
    texts = docs.select("text", *key_columns())
    originals = filtered_join(
        texts, materialize(ends_by_doc, "ends"), list(DOC_KEY), "text_key", "inner"
    )
    hash_context = partial(_hash_context_words, reach=reach)
    schema = {"words": "array<array<int>>"}
    return (
        with_computed_columns(
            originals, hash_context, schema, text_column(), F.col("ends")
        )
        .select(*DOC_KEY, F.inline(F.arrays_zip("ends", "words")))
        .select(*DOC_KEY, "ends.*", "words")
        .distinct()
    )


def _hash_context_words(texts: pa.Array, ends: pa.ListArray, reach: int) -> Columns:
    text_indices, hashes, _ = _extract_context_words(texts, ends, reach)
    hashes_by_end = pa.ListArray.from_arrays(
        np.arange(len(text_indices) + 1) * reach, hashes.ravel()
    )
    n_ends = np.bincount(text_indices, minlength=len(texts))
    return {
        "words": pa.ListArray.from_arrays(lengths_to_offsets(n_ends), hashes_by_end)
    }


def _extract_context_words(
    texts: pa.Array, ends: pa.ListArray, reach: int
) -> tuple[np.ndarray, ...]:
    """Return each boundary's text index and the hashes and outer offsets of its context words.

    The context is the next ``reach`` words outside the passage, nearest first.
    """
    n_ends = ends.value_lengths().fill_null(0).to_numpy()
    block = TextBlock(texts.take(pa.array(np.arange(len(texts)), mask=n_ends == 0)))
    words = block.folded_words()
    text_indices = np.repeat(np.arange(len(block)), n_ends)
    offsets, step = (
        _flatten_field(ends, name).to_numpy()[:, None] for name in ("place", "step")
    )
    positions = block.bounds[words.owners] + words.starts
    nearest = np.searchsorted(positions, block.bounds[text_indices, None] + offsets) - (
        step < 0
    )
    word_indices = nearest + step * np.arange(reach)
    clipped = word_indices.clip(0, len(positions) - 1)
    in_bounds = (clipped == word_indices) & (
        words.owners[clipped] == text_indices[:, None]
    )
    hashes = np.where(in_bounds, words.hashes[clipped].astype(np.int32) | 1, _NO_WORD)
    return (
        text_indices,
        hashes,
        np.where(step < 0, words.starts[clipped], words.ends[clipped]),
    )


def _flatten_field(lists: pa.ListArray, name: str) -> pa.Array:
    return lists.flatten().field(name)
