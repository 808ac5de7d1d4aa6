from collections import Counter

import pytest

from holdfast.llm import sparse_joins
from holdfast.llm.documents import join_results, key_columns, unpack_document
from holdfast.llm.sparse_joins import filtered_join, sparse_join
from holdfast.operators.joins import salted_join
from tests.llm import corpus
from tests.support import assert_same_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have join key 0 and some keys are null."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 11 > 0 THEN int(id - 9000) END AS key"
    )
    return spark.range(30_000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(-5000, 40_000, 10).selectExpr("id AS key", "array(id) AS found")


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the fact DataFrames that are passed to `salted_join` and therefore shuffled."""
    captured_dfs = []

    def salted_join_spy(facts, *args):
        captured_dfs.append(facts)
        return salted_join(facts, *args)

    monkeypatch.setattr(sparse_joins, "salted_join", salted_join_spy)
    return captured_dfs


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_plain_join_and_shuffles_few_unmatched_rows(
    facts, lookup, how, shuffled, without_broadcasts
):
    assert_same_rows(
        sparse_join(facts, lookup, ["key"], "id", how), facts.join(lookup, "key", how)
    )
    n_matches = facts.join(lookup, "key").count()
    assert (
        n_matches
        <= shuffled[0].count()
        < n_matches + 0.01 * (facts.count() - n_matches)
    )


def test_filter_false_positives_do_not_change_result(
    facts, lookup, shuffled, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "BITS_PER_KEY", 1)
    joined_df = filtered_join(facts, lookup, ["key"], "id", "left")
    assert_same_rows(joined_df, facts.join(lookup, "key", "left"))
    assert shuffled[0].join(lookup, "key", "left_anti").count() > 100


def test_falls_back_to_unfiltered_join_with_too_many_keys(
    facts, lookup, shuffled, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "MAX_FILTER_BITS", 100)
    joined_df = filtered_join(facts, lookup, ["key"], "id", "inner")
    assert_same_rows(joined_df, facts.join(lookup, "key"))
    assert shuffled[0] is facts


def test_preserves_columns_of_matched_and_unmatched_edge_case_documents(
    spark, without_broadcasts
):
    docs = corpus.documents(
        spark, [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    )
    docs = corpus.with_conflicting_columns(docs).selectExpr(
        "*", "1 AS _block", "2 AS _may_match"
    )
    results_df = (
        docs.filter("text = 'a' OR text IS NULL").select(*key_columns()).distinct()
    )
    joined_df = join_results(docs, results_df.selectExpr("*", "true AS found"))
    assert Counter(unpack_document(joined_df).collect()) == Counter(docs.collect())
    assert joined_df.filter("found").count() == 3


def test_empty_lookup_matches_no_rows(facts, lookup):
    joined_df = filtered_join(facts, lookup.limit(0), ["key"], "id", "left")
    assert joined_df.filter("found IS NULL").count() == facts.count()
