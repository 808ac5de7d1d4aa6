"""SentencePiece encoding with deterministic BPE-dropout, and decoding.

Encoding starts from characters and processes a priority queue of candidate merges, highest score
first and leftmost on a tie. Dropout (Provilkov, Emelianenko and Voita, "BPE-Dropout", 2020) skips
some merges as they are dequeued, so that a model sees varied segmentations of each word. The
decision is a hash of the seed, document id, position and piece, so tokens are stable across task
retries and repartitioning. Use a different seed for each epoch.
"""

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, with_computed_columns
from holdfast.llm.documents import text_column
from holdfast.llm.text_blocks import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    code_points,
    lengths_to_offsets,
    places,
)
from holdfast.llm.vocabularies import (
    SPACE_MARKER,
    read_sentencepiece,
    get_text_piece_ids,
)

DROPOUT = 0.1
SEED = 42

_ENCODED_SCHEMA = {"token_ids": "array<int>", "n_tokens": "bigint"}
_NO_PIECE, _MERGED_AWAY = -1, -2
_NO_MERGE = 2**62
_POSITION_MASK = 2**32 - 1
_UINT64_MASK = 2**64 - 1
_MAX_VECTORIZED_RUN_LENGTH = 64


class MergeTable:
    """BPE merge rules, mapping each pair of adjacent pieces to its merge rank and merged piece.

    Lossless decoding requires a model with byte fallback and no text normalization. Pairs are keyed
    by ``left << 32 | right``. Two characters that are adjacent only inside a longer piece get a
    placeholder entry that never merges, so no piece can span a pair that has no entry.
    """

    def __init__(self, model_path: str | None = None):
        model = read_sentencepiece(model_path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = "A  \N{LATIN SMALL LIGATURE FI}\n"
        preserves_text = model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        if not preserves_text or model.unk_id() in self.byte_ids:
            raise ValueError(
                "The model must have byte fallback, and must not normalize text."
            )
        pieces = get_text_piece_ids(model)
        characters = {
            ord(text): piece for text, piece in pieces.items() if len(text) == 1
        }
        self.character_ids = np.full(max(characters) + 2, _NO_PIECE, np.int32)
        self.character_ids[list(characters)] = list(characters.values())

        scores = sorted(
            {model.get_score(piece) for piece in pieces.values()}, reverse=True
        )
        ranks = {score: rank << 32 for rank, score in enumerate(scores)}
        self.merges = {}
        for text, piece in pieces.items():
            for split in range(1, len(text)):
                if text[split - 1] in pieces and text[split] in pieces:
                    char_pair = pieces[text[split - 1]] << 32 | pieces[text[split]]
                    self.merges.setdefault(char_pair, (_NO_MERGE, _NO_PIECE))
                if text[:split] in pieces and text[split:] in pieces:
                    piece_pair = pieces[text[:split]] << 32 | pieces[text[split:]]
                    self.merges[piece_pair] = (ranks[model.get_score(piece)], piece)
        self.pairs = pd.Index(list(self.merges), np.int64)
        self.turns, self.results = map(
            np.array, zip(*self.merges.values(), (_NO_MERGE, _NO_PIECE))
        )

    def entries(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's index into ``turns`` and ``results``, or -1 (no merge) if missing."""
        return self.pairs.get_indexer(left_ids << 32 | right_ids)


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = SEED,
) -> DataFrame:
    """Tokenize each full text and append ``token_ids`` and ``n_tokens``.

    Without dropout the output matches SentencePiece, except that a literal U+2581 (its space
    marker) is encoded as bytes so that it round-trips. Null text gives null ids and empty text an
    empty array; both have zero tokens. Rows with the same ``doc_id``, including null, share random
    draws, so duplicates get the same tokens. Existing columns with the same names are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"The dropout must lie between 0 and 1, not at {dropout}")
    encode_batch = partial(
        _encode, table=MergeTable(model_path), skip_below=round(dropout * 2**32)
    )
    key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"))
    return with_computed_columns(
        docs, encode_batch, _ENCODED_SCHEMA, text_column(), key
    )


def decode(
    df: DataFrame, model_path: str | None = None, output: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` into the text column ``output``, overwriting it if it exists.

    A null array decodes to null, and control tokens are dropped. The unknown token, null elements,
    out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    model = read_sentencepiece(model_path)
    spellings = [b""] * (model.vocab_size() + 1)
    for text, piece in get_text_piece_ids(model).items():
        spellings[piece] = text.encode()
    for byte in range(256):
        spellings[model.piece_to_id(f"<0x{byte:02X}>")] = bytes([byte])
    spellings[model.unk_id()] = spellings[-1] = "\N{REPLACEMENT CHARACTER}".encode()
    decode_batch = partial(_decode, spellings=pa.array(spellings), output=output)
    return with_computed_columns(
        df, decode_batch, {output: "string"}, F.col("token_ids")
    )


def _decode(token_ids: pa.ListArray, spellings: pa.Array, output: str) -> Columns:
    ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    token_bytes = spellings.take(np.minimum(ids, len(spellings) - 1))
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=token_ids.is_null()), b""
    )
    texts = joined.to_pylist()
    return {
        output: [
            text and text.decode(errors="replace").removeprefix(" ") for text in texts
        ]
    }


def _encode(
    texts: pa.Array, keys: pa.Array, table: MergeTable, skip_below: int
) -> Columns:
    prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in prefixed])
    codes = code_points("".join(prefixed))
    offsets = lengths_to_offsets(lengths)
    seeds = places(lengths).view(np.uint64) * GOLDEN_GAMMA
    seeds += np.repeat(keys.to_numpy().view(np.uint64), lengths)
    # Append a sentinel symbol to serve as the neighbour at run boundaries.
    symbols = np.append(
        table.character_ids.take(codes, mode="clip"), np.int64(_NO_PIECE)
    )

    entries = table.entries(symbols[:-1], symbols[1:])
    entries[offsets[offsets > 0] - 1] = -1
    run_offsets = np.append(0, np.flatnonzero(entries < 0) + 1)
    runs = np.column_stack([run_offsets[:-1], run_offsets[1:]])
    run_lengths = np.diff(run_offsets)
    is_long = run_lengths > _MAX_VECTORIZED_RUN_LENGTH
    _merge_vectorized(
        symbols, seeds, runs[(run_lengths > 1) & ~is_long], entries, table, skip_below
    )
    for start, end in runs[is_long].tolist():
        run = slice(start, end)
        symbols[run] = _merge_by_heap(
            symbols[run].tolist(), seeds[run].tolist(), table, skip_below
        )

    keep_idx = np.flatnonzero(symbols[:-1] != _MERGED_AWAY)
    ids, n_ids = _with_byte_fallback(symbols[keep_idx], codes[keep_idx], table)
    id_offsets = lengths_to_offsets(n_ids)[np.searchsorted(keep_idx, offsets)]
    token_ids = pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())
    return {"token_ids": token_ids, "n_tokens": np.diff(id_offsets)}


def _is_merge_dropped(seed, piece, skip_below: int):
    """Hash ``seed`` and ``piece`` (ints or uint64 arrays) to decide whether to drop the merge."""
    hashed = seed ^ piece
    for multiplier in MIX_MULTIPLIERS:
        hashed = (hashed ^ hashed >> 30) * multiplier & _UINT64_MASK
    return hashed >> 32 < skip_below


def _merge_by_heap(
    symbols: list[int], seeds: list[int], table: MergeTable, skip_below: int
) -> list[int]:
    """Merge one run of any length using a heap, storing each piece at its start position."""
    end = len(symbols)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))
    heap = []

    def push_candidate(left: int, right: int) -> None:
        if left >= 0 and right < end:
            pair = symbols[left] << 32 | symbols[right]
            rank, piece = table.merges.get(pair, (_NO_MERGE, _NO_PIECE))
            if rank < _NO_MERGE:
                heapq.heappush(heap, (rank, left, right, pair, piece))

    for left, right in pairwise(range(end)):
        push_candidate(left, right)
    while heap:
        _, left, right, pair, piece = heapq.heappop(heap)
        is_current = symbols[left] << 32 | symbols[right] == pair
        if is_current and not _is_merge_dropped(seeds[left], piece, skip_below):
            symbols[left], symbols[right] = piece, _MERGED_AWAY
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
    return symbols


def _merge_vectorized(
    symbols: np.ndarray,
    seeds: np.ndarray,
    runs: np.ndarray,
    entries: np.ndarray,
    table: MergeTable,
    skip_below: int,
) -> None:
    """Merge many short runs in place, one merge per run per step, matching ``_merge_by_heap``."""
    sentinel_idx = len(symbols) - 1
    positions = np.arange(len(symbols))
    next_idx, prev_idx = positions + 1, positions - 1
    next_idx[runs[:, 1] - 1] = prev_idx[runs[:, 0]] = sentinel_idx
    entries = np.append(entries, -1)
    priorities = table.turns[entries] | positions

    def update_candidates(left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        entries[left_idx] = new_entries = table.entries(
            symbols[left_idx], symbols[right_idx]
        )
        priorities[left_idx] = table.turns[new_entries] | left_idx

    # With the runs in descending order, ``reduceat`` does not scan the gaps between them.
    runs = runs[::-1]
    while len(runs):
        best = np.minimum.reduceat(priorities, runs.ravel())[::2]
        active = np.flatnonzero(best < _NO_MERGE)
        runs, left_idx = runs.take(active, axis=0), best[active] & _POSITION_MASK
        priorities[left_idx] = _NO_MERGE
        pieces = table.results[entries[left_idx]]
        accepted = np.flatnonzero(
            ~_is_merge_dropped(seeds[left_idx], pieces.view(np.uint64), skip_below)
        )
        left_idx = left_idx[accepted]
        right_idx = next_idx[left_idx]
        symbols[left_idx], symbols[right_idx], priorities[right_idx] = (
            pieces[accepted],
            _MERGED_AWAY,
            _NO_MERGE,
        )
        next_idx[left_idx] = successors = next_idx[right_idx]
        prev_idx[successors] = left_idx
        update_candidates(
            np.concatenate([prev_idx[left_idx], left_idx]),
            np.concatenate([left_idx, successors]),
        )


def _with_byte_fallback(
    pieces: np.ndarray, codes: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unknown characters as UTF-8 byte tokens. Return all ids and the count per symbol."""
    is_unknown = pieces == _NO_PIECE
    encoded = [chr(code).encode() for code in codes[is_unknown].tolist()]
    n_ids = np.ones(len(pieces), np.int64)
    n_ids[is_unknown] = [len(char_bytes) for char_bytes in encoded]
    ids = np.repeat(pieces.astype(np.int32), n_ids)
    ids[ids == _NO_PIECE] = table.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    return ids, n_ids
