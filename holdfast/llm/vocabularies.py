"""Readers for pretrained tokenizer vocabularies. No tokenizers are trained here."""

import json
import os
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
CONTINUATION_PREFIX = "##"


class WordPieces(NamedTuple):
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]


def resolve_vocabulary_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default model in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR.")
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_sentencepiece(path: str | None = None) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_vocabulary_path(path)))


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-special piece to its id, replacing the space marker with a literal space."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
        for piece_id in range(model.vocab_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }


def read_word_pieces(path: str | None = None) -> WordPieces:
    """Read a file with one piece per line, a WordPiece ``.json`` or a SentencePiece ``.model``.

    For SentencePiece models, pieces with a leading space are word-initial and the rest are
    continuations. A single character can be both, as in any WordPiece vocabulary.
    """
    file = resolve_vocabulary_path(path)
    if file.suffix == ".model":
        pieces = [
            piece
            for piece in get_text_piece_ids(read_sentencepiece(str(file)))
            if piece.strip()
        ]
        return WordPieces(
            frozenset(
                piece.lstrip(" ")
                for piece in pieces
                if piece[0] == " " or len(piece) == 1
            ),
            frozenset(piece for piece in pieces if piece[0] != " "),
        )
    if file.suffix == ".json":
        model = json.loads(file.read_text("utf-8"))["model"]
        if model.get("type") != "WordPiece":
            raise ValueError(
                f"{file} holds a {model.get('type')} model, not a WordPiece one."
            )
        return build_word_pieces(model["vocab"], model["continuing_subword_prefix"])
    return build_word_pieces(file.read_text("utf-8").split("\n"))


def build_word_pieces(
    tokens: Iterable[str], prefix: str = CONTINUATION_PREFIX
) -> WordPieces:
    """Split tokens into word-initial and continuation pieces by the continuation ``prefix``."""
    tokens = frozenset(tokens) - {""}
    prefixed = {
        token for token in tokens if token.startswith(prefix) and token != prefix
    }
    return WordPieces(
        tokens - prefixed, frozenset(token.removeprefix(prefix) for token in prefixed)
    )
