"""Vectorized word tokenization and hashing over texts concatenated into a code point array."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Kana and the common CJK ideographs, which are written without spaces.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so each bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def hash_runs(values: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each of the consecutive, non-empty runs of ``values`` to 64 bits."""
    salts = (places(lengths) + (seed << 32 | 1)).view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(salts + values), lengths_to_offsets(lengths)[:-1])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Words(NamedTuple):
    """A block's words in order, as parallel arrays of text index, span in that text, and hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of each sliding window of ``size`` words within a single text."""
        end_text_idx = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and a hash of its words at the ascending ``offsets``."""
        window_starts = self.windows(offsets[-1] + 1)
        offset_mask = sum(1 << offset for offset in offsets)
        combined = np.full(len(self.hashes[offsets[-1] :]), offset_mask, np.uint64)
        for offset in offsets:
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset : offset + len(combined)]
        return window_starts, mix64(combined[window_starts])


class TextBlock:
    """Newline-terminated texts stored as one array of code points. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.texts = [text or "" for text in texts.to_pylist()]
        self.codes = code_points("\n".join([*self.texts, ""]))
        self.bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in self.texts])
        )

    def __len__(self) -> int:
        return len(self.texts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )

    def totals(
        self, text_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count items per text, or sum their ``values`` if given."""
        return np.bincount(text_idx, values, minlength=len(self))

    def translate(self, func: Callable[[str], int]) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        table = np.bincount(self.codes).astype(np.uint32)
        distinct_codes = np.flatnonzero(table)
        table[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
        return table.take(self.codes)

    def plain_words(self) -> Words:
        """Split on ASCII whitespace, without normalization."""
        codes = self.codes
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        return self._words(codes, in_word, in_word[:-1] != in_word[1:])

    def words_and_marks(self) -> Words:
        """Split into alphanumeric runs and runs of other non-whitespace, without normalization."""
        classes = self.translate(
            lambda char: 0 if char.isspace() else 1 if _normalize_char(char) else 2
        )
        return self._words(self.codes, classes != 0, classes[:-1] != classes[1:])

    def folded_words(self) -> Words:
        """Split into lowercased alphanumeric runs; each kana or ideograph is a separate word."""
        codes = self.translate(_normalize_char)
        in_word = codes != 0
        can_merge = in_word & ((codes < _FIRST_UNSPACED) | (codes > _LAST_UNSPACED))
        return self._words(codes, in_word, ~(can_merge[:-1] & can_merge[1:]))

    def _words(
        self, codes: np.ndarray, in_word: np.ndarray, split_after: np.ndarray
    ) -> Words:
        is_boundary = np.concatenate([[True], split_after, [True]])
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        text_idx = self.owners(starts)
        text_starts = self.bounds[text_idx]
        hashes = hash_runs(codes[in_word], ends - starts)
        return Words(text_idx, starts - text_starts, ends - text_starts, hashes)


def _normalize_char(character: str) -> int:
    """Return the lowercase NFKC code point of a letter, number or combining mark, else zero."""
    if unicodedata.category(character)[0] not in "LNM":
        return 0
    normalized = unicodedata.normalize("NFKC", character)
    return ord((normalized if len(normalized) == 1 else character).lower()[0])
