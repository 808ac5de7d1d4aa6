import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from holdfast.llm.token_counts import (
    LongestMatchAutomaton,
    aggregate_token_counts,
    with_token_counts,
)
from holdfast.llm.vocabularies import WordPieces, read_word_pieces, build_word_pieces
from tests.llm import corpus

VOCABULARY_STRATEGY = st.frozensets(st.text("ab", min_size=1, max_size=5), max_size=12)


def count_greedy_tokens(word, vocabulary):
    n_pieces = 0
    while word:
        candidates = vocabulary.continuing if n_pieces else vocabulary.initial
        matches = [piece for piece in candidates if word.startswith(piece)]
        if not matches:
            return None
        word, n_pieces = word[max(map(len, matches)) :], n_pieces + 1
    return n_pieces


@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("ab", min_size=1, max_size=12), max_size=30),
    st.booleans(),
)
def test_automaton_counts_match_greedy_tokenization(
    initial, continuing, words, has_alphabet
):
    alphabet = frozenset("ab" if has_alphabet else "")
    vocabulary = WordPieces(initial | alphabet, continuing | alphabet)
    automaton = LongestMatchAutomaton(vocabulary)
    assert [*map(automaton.count, words)] == [
        count_greedy_tokens(word, vocabulary) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocabulary = read_word_pieces()
    initial_pieces = [
        piece for piece in vocabulary.initial if not piece.startswith("##")
    ]
    tokens = [
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in vocabulary.continuing),
    ]
    tokenizer = Tokenizer(WordPiece({token: n for n, token in enumerate(tokens)}))
    tokenizer.pre_tokenizer = BertPreTokenizer()
    texts = [*corpus.EDGE_CASE_TEXTS[1:-2], "Don't re-do $5+x_y «so» ᚠᚢ!"]
    texts += [corpus.generate_text(1, 200, lang) for lang in corpus.SYLLABLES]
    encodings = enumerate(tokenizer.encode_batch(texts))
    expected = [
        (n, len(set(e.word_ids)), len(e.ids), e.ids.count(0)) for n, e in encodings
    ]
    tokenizer.save(str(tmp_path / "saved.json"))
    (tmp_path / "saved.txt").write_text("\n".join(tokens), "utf-8")
    for word_pieces in (
        vocabulary,
        *(read_word_pieces(str(path)) for path in tmp_path.iterdir()),
    ):
        counts_df = with_token_counts(
            corpus.make_numbered_documents(spark, texts), word_pieces
        ).drop("text")
        assert sorted(counts_df.collect()) == expected


def test_aggregates_counts_for_edge_case_rows_and_long_words(spark):
    vocabulary = build_word_pieces(["a", "##a", "##" + "a" * 50 + "b"])
    rows = [(None, "a" * 300_000), (1, None), (1, ""), (2, "a ax"), (2, "a ax")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    counts_df = with_token_counts(docs, vocabulary)
    corpus.assert_preserves_other_columns(counts_df, "n_words", "n_tokens")
    expected_totals = {(None, 1, 1, 300_000, 0), (1, 2, 0, 0, 0), (2, 2, 4, 4, 2)}
    assert set(aggregate_token_counts(counts_df, "doc_id").collect()) == expected_totals
    for no_text_df in (docs.limit(0), docs.filter("doc_id = 1")):
        assert (
            aggregate_token_counts(with_token_counts(no_text_df, vocabulary))
            .first()
            .n_tokens
            == 0
        )


def test_missing_vocabulary_error_names_environment_variable(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_word_pieces()
