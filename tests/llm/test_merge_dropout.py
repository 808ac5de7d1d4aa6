import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import merge_dropout
from holdfast.llm.merge_dropout import MergeTable, decode, encode
from holdfast.llm.text_blocks import GOLDEN_GAMMA
from holdfast.llm.vocabularies import (
    SPACE_MARKER,
    read_sentencepiece,
    get_text_piece_ids,
)
from tests.llm import corpus

FRAGMENTS = ("the", "r", "in", "e", " ", "on" * 40)
TEXTS = (
    *corpus.EDGE_CASE_TEXTS,
    *(corpus.generate_text(lang, 300, lang) for lang in corpus.SYLLABLES),
    "  <s> indented</s>" + " " * 90 + "-" * 150 + " <0x41> <unk> ",
    "".join(corpus.words("unbroken", 200)),
)


@pytest.fixture(scope="module")
def model():
    return read_sentencepiece()


def test_tokens_match_sentencepiece_without_dropout(spark, model):
    texts = [text for text in TEXTS if text is not None and SPACE_MARKER not in text]
    encoded_df = encode(corpus.make_numbered_documents(spark, texts), dropout=0)
    assert corpus.collect_ordered_column(encoded_df, "token_ids") == model.encode(texts)


@pytest.mark.parametrize("dropout", [0, 0.1, 1])
def test_decoding_is_lossless(spark, dropout):
    encoded_df = encode(
        corpus.make_numbered_documents(spark, TEXTS), dropout=dropout
    ).drop("text")
    assert corpus.collect_ordered_column(decode(encoded_df), "text") == list(TEXTS)


def test_dropout_matches_naive_bpe_implementation(model):
    piece_ids = get_text_piece_ids(model)
    merge_table = MergeTable()
    drop_threshold = 2**30

    @settings(deadline=None, max_examples=150)
    @given(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=9))
    def check(fragments):
        symbols = list(enumerate(" " + "".join(fragments)))
        while candidates := [
            (-model.get_score(piece_id), n)
            for n, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := piece_ids.get(left + right))
            and not merge_dropout._is_merge_dropped(
                (7 + position * GOLDEN_GAMMA) % 2**64, piece_id, drop_threshold
            )
        ]:
            n = min(candidates)[1]
            symbols[n : n + 2] = [(symbols[n][0], symbols[n][1] + symbols[n + 1][1])]
        texts = pa.array(["neighbour ", "".join(fragments)])
        token_ids = merge_dropout._encode(
            texts, pa.array([1, 7]), merge_table, drop_threshold
        )["token_ids"]
        assert token_ids[1].as_py() == [piece_ids[text] for _, text in symbols]

    check()


def test_tokens_vary_by_seed_doc_id_and_position_but_not_partitioning(spark, model):
    text = " ".join(["international"] * 200)
    docs = corpus.documents(spark, [(1, text), (1, text), (2, text)])
    first, duplicate, other = corpus.collect_ordered_column(encode(docs), "token_ids")
    assert first == duplicate != other
    assert corpus.collect_ordered_column(encode(docs.repartition(3)), "token_ids") == [
        first,
        duplicate,
        other,
    ]
    assert corpus.collect_ordered_column(encode(docs, seed=1), "token_ids")[0] != first
    assert 20 < first.count(model.piece_to_id(f"{SPACE_MARKER}international")) < 180


def test_token_count_increases_with_dropout(spark):
    text = corpus.generate_text(1, 500, "st")
    docs = corpus.documents(spark, [(None, text)])
    token_counts = [
        encode(docs, dropout=rate).first().n_tokens for rate in (0, 0.1, 0.5, 1)
    ]
    assert (
        token_counts == sorted(set(token_counts)) and token_counts[-1] == len(text) + 1
    )


def test_decode_skips_control_tokens_and_replaces_invalid_ids(spark, model):
    ids = [model.bos_id(), *model.encode("ok"), model.eos_id(), 0, -4, 10**6, None]
    df = spark.createDataFrame(
        [([*ids, model.piece_to_id("<0xFF>")],)], "token_ids array<int>"
    )
    assert decode(df).first().text == "ok" + "�" * 5


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert decode(encode(corpus.documents(spark, []))).collect() == []
    encoded_df = encode(
        corpus.with_conflicting_columns(
            corpus.make_numbered_documents(spark, [None, ""])
        )
    )
    corpus.assert_preserves_other_columns(encoded_df, "n_tokens")
    assert encoded_df.select("token_ids", "n_tokens").collect() == [(None, 0), ([], 0)]
