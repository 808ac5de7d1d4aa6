import re
from itertools import combinations
from random import Random

import pytest

from holdfast.llm.decontamination import (
    DEFAULT_SEEDS,
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    with_contamination,
)
from holdfast.llm.tables import CORPUS_TABLES
from tests.llm import corpus
from tests.support import column, create_dataframe


def benchmark(spark, rows):
    return create_dataframe(spark, rows, CORPUS_TABLES["benchmark"])


def substitute_words(words, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def find_overlaps_brute_force(text, item):
    """Return whether any window of the text matches a window of the item within the tolerance."""
    text, item = (re.findall(r"[^\W_]+", value.lower()) for value in (text, item))
    width = min(13, len(item))
    tolerance = DEFAULT_SEEDS.tolerance(width)
    return width >= 8 and any(
        sum(map(str.__ne__, text[i : i + width], item[j : j + width])) <= tolerance
        for i in range(len(text) - width + 1)
        for j in range(len(item) - width + 1)
    )


def test_detects_up_to_two_substitutions_at_any_position_but_not_three(spark):
    item = corpus.words("item", 13)
    edits = [positions for n in range(4) for positions in combinations(range(13), n)]
    docs = corpus.make_numbered_documents(
        spark, [substitute_words(item, positions) for positions in edits]
    )
    flagged_df = with_contamination(docs, benchmark(spark, [(7, " ".join(item))]))
    assert corpus.collect_ordered_column(flagged_df, "contaminated") == [
        len(positions) <= 2 for positions in edits
    ]


def test_overlaps_match_brute_force(spark, without_broadcasts):
    rng = Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(120)]
    items = [
        " ".join(rng.choices("ab", k=n)) for n in (7, 8, 9, 10, 11, 12, 13, 14, 25, 30)
    ]
    overlaps_df = find_overlaps(
        corpus.make_numbered_documents(spark, texts), benchmark(spark, enumerate(items))
    )
    expected = {
        (d, i)
        for d in range(120)
        for i in range(10)
        if find_overlaps_brute_force(texts[d], items[i])
    }
    assert 20 < len(expected) < 600
    assert {(row.doc_id, row.item_id) for row in overlaps_df.collect()} == expected


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = corpus.words("item", 30)
    leaked_text = substitute_words(item, {9, 20}).upper().replace(" ", ",\n", 4)
    text = f"😀 {corpus.generate_text('host', 60_000)} ({leaked_text})"
    items = benchmark(spark, [(5, " ".join(item))] * 2)
    (row,) = find_overlaps(corpus.documents(spark, [(1, text)] * 2), items).collect()
    assert (row.item_id, row.n_words, row.min_substitutions) == (5, 30, 1)
    assert text[row.start : row.end] == leaked_text


def test_edge_case_rows_are_flagged_by_their_own_text(spark):
    leaked_text = corpus.generate_text("item", 20)
    clean_text = corpus.generate_text("clean", 20)
    clean_rows = [
        (None, clean_text),
        (50, clean_text),
        (50, clean_text),
        *enumerate(corpus.EDGE_CASE_TEXTS),
    ]
    docs = corpus.documents(
        spark,
        [
            (None, leaked_text),
            (50, leaked_text),
            (51, leaked_text),
            (51, leaked_text),
            *clean_rows,
        ],
    )
    docs = corpus.with_conflicting_columns(docs)
    items = benchmark(
        spark,
        [(None, leaked_text), (2, leaked_text), (3, None), (4, ""), (5, "again and")],
    )
    items = items.selectExpr("*", "'mine' AS doc_id", "'mine' AS seed")

    flagged_df = with_contamination(docs, items)
    assert sorted(column(flagged_df, "n_items")) == [0] * len(clean_rows) + [2] * 4
    corpus.assert_preserves_other_columns(flagged_df, "contaminated")
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        clean_rows, key=repr
    )


def test_handles_empty_tables(spark):
    rows = [(1, corpus.generate_text(1, 20))]
    assert (
        drop_contaminated(corpus.documents(spark, rows), benchmark(spark, [])).count()
        == 1
    )
    assert (
        with_contamination(corpus.documents(spark, []), benchmark(spark, rows)).count()
        == 0
    )


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("1111111",))
