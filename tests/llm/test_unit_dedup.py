import re
from collections import Counter
from itertools import count, islice
from random import Random

from pyspark.sql import functions as F

from holdfast.llm import unit_dedup
from holdfast.llm.batches import BLOCK_SIZE
from holdfast.llm.unit_dedup import PARAGRAPH_END, UnitConfig, remove_repeats
from tests.llm import corpus
from tests.support import collect_by_key


def test_line_dedup_matches_sequential_scan(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr(unit_dedup, "COMMON_FROM", 2)
    monkeypatch.setattr(unit_dedup, "MAX_COMMON_UNITS", 5)
    rng = Random(4)
    line_pool = [corpus.generate_text(seed, rng.randint(0, 9)) for seed in range(150)]
    formatters = (str, str.upper, lambda line: f" {line.replace(' ', ',  ')}!")
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in [*rng.choices(line_pool, k=5), "a b c d"]
        )
        for _ in range(60)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += "" if len(words) >= 4 and words in seen else line
            seen.add(words)
    docs = corpus.make_numbered_documents(spark, texts).repartition(3)
    assert (
        corpus.collect_ordered_column(
            remove_repeats(docs, UnitConfig(passage_words=None)), "text"
        )
        == expected
    )


def test_large_duplicate_group_does_not_inflate_join_row_counts(spark, monkeypatch):
    monkeypatch.setattr(unit_dedup, "COMMON_FROM", 20)
    dataframe_cls = type(spark.range(0))
    joined_dfs = []
    original_join = dataframe_cls.join

    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    def count_rows_per_join(n_groups: int) -> list[int]:
        joined_dfs.clear()
        texts = [corpus.generate_text(n % n_groups, 8) for n in range(300)]
        deduplicated_texts = corpus.collect_ordered_column(
            remove_repeats(corpus.make_numbered_documents(spark, texts)), "text"
        )
        assert deduplicated_texts == texts[:n_groups] + [""] * (300 - n_groups)
        return [df.count() for df in joined_dfs]

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    for skewed_count, balanced_count in zip(
        count_rows_per_join(1), count_rows_per_join(30), strict=True
    ):
        assert skewed_count <= 1.2 * balanced_count


def test_keeps_common_passage_only_in_top_ranked_document(spark, monkeypatch):
    monkeypatch.setattr(unit_dedup, "COMMON_FROM", 3)
    passage = corpus.generate_text("passage", 70)
    texts = [f"head{n} {passage} tail{n}" for n in range(40)]
    docs = corpus.make_numbered_documents(spark, texts).repartition(3)
    deduplicated_texts = corpus.collect_ordered_column(
        remove_repeats(docs, rank=F.expr("abs(doc_id - 17)")), "text"
    )
    assert deduplicated_texts == [
        texts[n] if n == 17 else f"head{n}  tail{n}" for n in range(40)
    ]


def test_removes_duplicate_passage_within_line_and_keeps_first_occurrence(spark):
    passages = [
        corpus.generate_text(("passage", n), 50 + 5 * (n // 20)) for n in range(60)
    ]
    texts = [
        f"😀 {corpus.generate_text(('head', n), n % 37)} {passage} {corpus.generate_text(('tail', n), n % 11)}"
        for n, passage in enumerate([*passages, *passages])
    ]
    rows = collect_by_key(
        remove_repeats(corpus.make_numbered_documents(spark, texts)), "doc_id"
    )
    assert [rows[n].text for n in range(60)] == texts[:60]
    for n, passage in enumerate(passages, start=60):
        ((start, end),) = rows[n].removed_spans
        removed_text = texts[n][start:end]
        assert rows[n].text == texts[n][:start] + texts[n][end:]
        assert (
            rows[n].removed_chars == len(removed_text)
            and len(removed_text.split()) >= 26
        )
        assert (
            " ".join(removed_text.split()[1:-1]) in passage and passage in removed_text
        )


def test_passage_dedup_matches_brute_force(spark, without_broadcasts):
    rng = Random(7)
    unique_words = (f"w{n}" for n in count())
    passages = [list(islice(unique_words, rng.randint(50, 200))) for _ in range(12)]

    def sample_excerpt() -> list[str]:
        passage = rng.choice(passages)
        start = rng.randint(0, len(passage) - 50)
        words = passage[start : rng.randint(start + 50, len(passage))]
        return [*islice(unique_words, rng.choice([0, 1, 30])), *words]

    docs_with_excerpts = [
        [*sample_excerpt(), *sample_excerpt(), *islice(unique_words, n % 3)]
        for n in range(150)
    ]
    texts = [
        "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", ", "]) for word in words
        )
        for words in [*passages, *docs_with_excerpts]
    ]
    seen, expected = set(), []
    for words in [*passages, *docs_with_excerpts]:
        duplicate_positions = set()
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            duplicate_positions.update(
                range(start, start + 50) if window in seen else ()
            )
            seen.add(window)
        expected.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    deduplicated_texts = corpus.collect_ordered_column(
        remove_repeats(corpus.make_numbered_documents(spark, texts).repartition(3)),
        "text",
    )
    assert [re.findall(r"\w+", text.lower()) for text in deduplicated_texts] == expected


def test_deduplicates_passages_in_every_block_of_a_batch(spark):
    passages = [corpus.generate_text(("passage", n), 60) for n in range(30)]
    prefixes = [f"{n}{'x' * (BLOCK_SIZE // 3)} " for n in range(60)]
    texts = [prefix + passage for prefix, passage in zip(prefixes, passages * 2)]
    deduplicated_texts = corpus.collect_ordered_column(
        remove_repeats(corpus.make_numbered_documents(spark, texts)), "text"
    )
    assert deduplicated_texts == texts[:30] + prefixes[30:]


def test_keeps_first_occurrence_of_repeats_within_a_document(spark):
    passage = corpus.generate_text("long", 40_000)
    docs = corpus.make_numbered_documents(
        spark, ["word " * 5000, f"{passage} {passage}"]
    )
    repeated_word_result, repeated_passage_result = corpus.collect_ordered_column(
        remove_repeats(docs), "text"
    )
    assert 26 <= len(repeated_word_result.split()) < 100
    assert repeated_passage_result == f"{passage} "


def test_rank_takes_precedence_over_doc_id_and_paragraphs_span_lines(spark):
    texts = [
        "one two\nthree four\n\nend",
        "one two three four\n \nmore",
        "One two three four",
    ]
    rank = F.expr("CASE doc_id WHEN 1 THEN 5 WHEN 2 THEN double('NaN') END")
    deduplicated_df = remove_repeats(
        corpus.make_numbered_documents(spark, texts), UnitConfig(PARAGRAPH_END), rank
    )
    assert corpus.collect_ordered_column(deduplicated_df, "text") == [
        "end",
        texts[1],
        "",
    ]


def test_handles_edge_case_rows(spark):
    line = corpus.generate_text("line", 8)
    edge_case_rows = list(enumerate(corpus.EDGE_CASE_TEXTS[:-1]))
    docs = corpus.documents(
        spark, [(None, line), (60, line), (60, line), (61, line), *edge_case_rows]
    )
    deduplicated_df = remove_repeats(corpus.with_conflicting_columns(docs))
    corpus.assert_preserves_other_columns(deduplicated_df)
    expected = [(None, ""), (60, line), (60, line), (61, ""), *edge_case_rows]
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        expected
    )


def test_handles_repeated_original_rows_and_duplicates_with_null_id(spark):
    passage = corpus.generate_text("passage", 70)
    original = (1, f"First {passage}.")
    duplicate = (None, f"Then {passage} again")
    deduplicated_df = remove_repeats(
        corpus.documents(spark, [original, duplicate] * 3)
    ).select("doc_id", "text")
    assert Counter(deduplicated_df.collect()) == {original: 3, (None, "Then  again"): 3}


def test_handles_empty_table(spark):
    assert remove_repeats(corpus.documents(spark, [])).collect() == []
