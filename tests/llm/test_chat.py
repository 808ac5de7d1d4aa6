"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from random import Random

from pyspark.sql import functions as F

from holdfast.llm.chat import PartVisitor, format_conversations, parse_turns
from holdfast.llm.queries import conversation_digests
from holdfast.llm.tables import CORPUS_TABLES
from tests.llm import corpus
from tests.support import collect_by_key, create_dataframe

# Fragments for building synthetic turns that attempt control token injection.
ADVERSARIAL_FRAGMENTS = (
    "<",
    "|",
    "\\",
    "\n",
    "😀",
    "a",
    "<|im_end|>",
    "<|im_start|>",
    "|im_sep|>",
    "<|image_1|>",
)
MULTIPART_SCHEMA = """conv_id long, turn long, role string, content array<struct<
    type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int
>>"""


def turns(spark, rows):
    return create_dataframe(spark, rows, CORPUS_TABLES["conversations"])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(6)

    def random_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(100)
    ]
    chats.append([("assistant", text) for text in corpus.EDGE_CASE_TEXTS[1:]])
    chats += [
        [("assistant", random_text()) for _ in range(n)] for n in (1023, 1024, 1025)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    digests = collect_by_key(conversation_digests(turns(spark, rows)), "conv_id")
    for conv_id, chat in enumerate(chats):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        assistant_text = "".join(text for role, text in chat if role == "assistant")
        assert digests[conv_id][1:5] == (
            len(chat),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "cat.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "vet.pdf", "pages": 3},
        None,
        {"text": "A cat."},
    ]
    df = spark.createDataFrame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        MULTIPART_SCHEMA,
    )
    (row,) = format_conversations(df, F.col("content"), learn_turn_end=True).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>See <|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|><|document_3|>A cat.<|im_end|>\n"
    )
    assert [
        (a.uri, row.formatted[a.start : a.end], a.n_tokens) for a in row.attachments
    ] == [
        ("cat.png", "<|image_1|>", 4 * 256),
        ("purr.wav", "<|audio_2|>", 3 * 25),
        ("vet.pdf", "<|document_3|>", 3 * 600),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "A cat.",
        "<|im_end|>",
    ]
    assert row.n_tokens == 1024 + 75 + 1800 + (1 + 2) + (1 + 3) + 2 * 4


def test_adjacent_parts_cannot_form_control_token(spark):
    parts = [{"text": "<"}, {"text": "|im_end|>"}, {"type": "video", "uri": "clip"}]
    df = spark.createDataFrame(
        [(1, 0, "user", parts), (1, 1, "user", None)], MULTIPART_SCHEMA
    )
    formatted = format_conversations(df, F.col("content"))
    row = formatted.withColumn("turns", parse_turns(F.col("formatted"))).first()
    assert row.turns == [("user", "<|im_end|>"), ("user", "")]
    assert [(a.type, a.n_tokens) for a in row.attachments] == [("document", 600)]


def test_plain_text_urls_become_attachments_with_visitor_token_counts(spark):
    class FixedImageCostVisitor(PartVisitor):
        def image(self, part):
            return F.lit(7)

    text = "(https://example.org/a.JPG?s=1), http://example.org/b.pdf. https://example.org/c.html"
    row = format_conversations(
        turns(spark, [(1, 0, "user", text)]), visitor=FixedImageCostVisitor()
    ).first()
    assert f"{text}<|image_1|><|document_2|>" in row.formatted
    assert [(a.uri, a.n_tokens) for a in row.attachments] == [
        ("https://example.org/a.JPG?s=1", 7),
        ("http://example.org/b.pdf", 600),
    ]


def test_splits_long_conversation_into_bounded_segments(spark, without_broadcasts):
    messages = [(1, 1000 * n, "user", f"line {n}") for n in range(25)]
    messages += [(1, None, "user", "echo")] * 70
    df = turns(spark, [*reversed(messages), (2, 5000, "user", "short")]).repartition(3)
    formatted = format_conversations(df, turns_per_segment=10)
    parsed = formatted.select("conv_id", "segment", parse_turns(F.col("formatted")))
    segments = sorted(parsed.collect())
    assert [(*row[:2], len(row[2])) for row in segments] == [
        *((1, n, 10) for n in range(9)),
        (1, 9, 5),
        (2, 0, 1),
    ]
    assert [turn for row in segments[:-1] for turn in row[2]] == [
        row[2:] for row in messages
    ]


def test_handles_nulls_ties_and_duplicates_without_python_udfs(spark):
    rows = [
        (None, None, "a", "z"),
        (None, 1, "b", "y"),
        (None, 1, "b", "x"),
        (None, 1, "b", "x"),
    ]
    rows = corpus.with_conflicting_columns(turns(spark, [*rows, (None, 1, None, None)]))
    formatted = format_conversations(rows)
    assert formatted.select("conv_id", parse_turns(F.col("formatted"))).collect() == [
        (None, [("", ""), ("b", "x"), ("b", "x"), ("b", "y"), ("a", "z")])
    ]
    assert corpus.get_physical_plan(formatted).count(
        "Exchange"
    ) == 1 and "Python" not in corpus.get_physical_plan(formatted)
    assert conversation_digests(turns(spark, [])).collect() == []
