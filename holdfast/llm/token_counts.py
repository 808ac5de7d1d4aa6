"""WordPiece token counts for a corpus, computed without materializing the tokens.

Greedy longest-match tokenization takes linear time on a trie with failure links (Song et al., "Fast
WordPiece tokenization", 2021). When no edge matches, the failure link points to where matching
resumes after the completed pieces (the failure pops). Only their count is stored, not the pieces.
"""

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, with_computed_columns
from holdfast.llm.vocabularies import WordPieces

TOKEN_COUNTS_SCHEMA = {"n_words": "bigint", "n_tokens": "bigint", "n_unknown": "bigint"}

# WordPiece tokenizers split on whitespace and isolate punctuation and all ASCII symbols.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_RE = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_WORD_ROOT, _SUFFIX_ROOT = 0, 1


class LongestMatchAutomaton:
    """Tries of word-initial and continuation pieces, with failure links."""

    def __init__(self, vocabulary: WordPieces):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminals = {
            *self._add(vocabulary.initial, _WORD_ROOT),
            *self._add(vocabulary.continuing, _SUFFIX_ROOT),
        }
        self.links: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_ROOT, _SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                failure = (
                    (_SUFFIX_ROOT, 1)
                    if node in terminals
                    else self._failure(parent, char)
                )
                self.links[node], self.pops[node] = failure
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching fails."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, n_pieces = _WORD_ROOT, 0
        for char in word:
            while (child := edges[node].get(char)) is None:
                n_pieces += pops[node]
                if (node := links[node]) is None:
                    return None
            node = child
        while node != _SUFFIX_ROOT:
            n_pieces += pops[node]
            if (node := links[node]) is None:
                return None
        return n_pieces

    def _add(self, pieces: Iterable[str], root: int) -> Iterable[int]:
        for piece in pieces:
            node = root
            for char in piece:
                node = self.edges[node].setdefault(char, len(self.edges))
                if node == len(self.edges):
                    self.edges.append({})
            yield node

    def _failure(self, parent: int, char: str) -> tuple[int | None, int]:
        """Find a non-terminal node's failure link and pop count by following its parent's links."""
        node = self.links[parent]
        n_pops = self.pops[parent]
        while node is not None and char not in self.edges[node]:
            node, n_pops = self.links[node], n_pops + self.pops[node]
        return (None, 0) if node is None else (self.edges[node][char], n_pops)


def with_token_counts(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Append ``n_words``, ``n_tokens`` and ``n_unknown`` for the full, unnormalized text.

    Each punctuation mark counts as a word. A word that cannot be tokenized counts as one unknown
    token, and there is no word length limit. Null and empty texts have zero counts. Rows are
    counted independently, including duplicates, and existing output columns are overwritten.
    """
    return with_computed_columns(
        docs,
        partial(_count, automaton=LongestMatchAutomaton(vocabulary)),
        TOKEN_COUNTS_SCHEMA,
    )


def aggregate_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``with_token_counts`` output by group to plan a training mix. Null keys form a group."""
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in TOKEN_COUNTS_SCHEMA]
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), *totals
    )


def _count(texts: pa.Array, automaton: LongestMatchAutomaton) -> Columns:
    """Count tokens, processing each distinct whitespace-delimited chunk in the block only once."""
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = chunks.flatten().dictionary_encode()
    chunk_words = [
        [chunk] if chunk.isalnum() else _WORD_RE.findall(chunk)
        for chunk in encoded.dictionary.to_pylist()
    ]
    n_pieces = np.array(
        [automaton.count(w) or 0 for words in chunk_words for w in words], np.int64
    )
    chunk_idx = np.repeat(
        np.arange(len(chunk_words)), [len(words) for words in chunk_words]
    )
    text_idx = np.repeat(np.arange(len(texts)), chunks.value_lengths())

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        per_chunk = np.bincount(chunk_idx, per_word, len(chunk_words))
        return np.bincount(text_idx, per_chunk[encoded.indices], len(texts)).astype(
            np.int64
        )

    return {
        "n_words": sum_per_text(np.ones(len(n_pieces))),
        "n_tokens": sum_per_text(np.maximum(n_pieces, 1)),
        "n_unknown": sum_per_text(n_pieces == 0),
    }
