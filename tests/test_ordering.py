"""Test distributed ranks, ntiles and running totals against in-memory reference results."""

import random
from collections import Counter

import pytest

from holdfast.operators import ordering
from holdfast.operators.ordering import (
    Ranking,
    rank_by_risk,
    with_running_totals,
    with_previous_value,
)
from tests.support import column, create_dataframe


@pytest.mark.parametrize("size", [0, 1, 7, 10, 23, 501])
def test_ranks_and_ntiles_match_sort_order(spark, size):
    rng = random.Random(size)
    rows = [(f"c{i}", rng.choice([None, 0.2, 0.2, rng.random()])) for i in range(size)]
    ranking = rank_by_risk(
        create_dataframe(spark, rows, "churn_predictions").repartition(3)
    )
    actual = ranking.rows.select(
        "customer_id", "risk_rank", ranking.tile().alias("tile")
    ).collect()

    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert ranking.size == size
    assert [row.customer_id for row in actual] == [
        customer_id for customer_id, _ in sorted_rows
    ]
    assert [row.risk_rank for row in actual] == list(range(1, size + 1))
    assert [row.tile for row in actual] == sorted(i % 10 + 1 for i in range(size))


def test_tied_scores_are_spread_across_partitions(spark):
    tied_df = spark.range(4_000).selectExpr(
        "string(id) AS customer_id", "0.2D AS churn_probability"
    )
    partition_sizes = Counter(
        column(rank_by_risk(tied_df).rows.selectExpr("spark_partition_id() AS t"), "t")
    )
    assert max(partition_sizes.values()) < 1_500


def test_count_within_floors_exactly_and_validates_budget():
    assert Ranking(None, 100).count_within(0.29) == 29
    assert Ranking(None, 23).count_within(0.2) == 4
    with pytest.raises(ValueError, match="between 0 and 1"):
        Ranking(None, 23).count_within(20)


def test_running_totals_carry_across_range_partitions(spark):
    rng = random.Random(0)
    groups = ["huge"] * 20 + [None] * 10 + ["", *"abcdefgh"]
    rows = [(rng.choice(groups), step, rng.randrange(5)) for step in range(600)]
    df = create_dataframe(spark, rows, {"name": "string", "step": "int", "n": "bigint"})
    actual = with_running_totals(df, ["n"], ["step"], ["name"]).collect()

    assert len(actual) == len(rows)
    for row in actual:
        group_rows = [(step, n) for name, step, n in rows if name == row.name]
        assert row.running_n == sum(n for step, n in group_rows if step <= row.step)
        assert row.total_n == sum(n for _, n in group_rows)


def test_previous_value_carries_across_range_partitions(spark):
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, NULL, least(id % 50, 1)) AS name"
    )
    last_seen = {}
    for row in with_previous_value(df, "id", "id", ["name"]).orderBy("id").collect():
        assert row.previous_id == last_seen.get(row.name)
        last_seen[row.name] = row.id
    assert len(last_seen) == 3


@pytest.mark.parametrize("budget", [0, 0.2, 0.95])
def test_select_top_risk_prefilters_before_ranking(spark, monkeypatch, budget):
    score_expr = "if(id % 10 = 0, NULL, pmod(hash(id), 500) / 500) AS churn_probability"
    scored_df = spark.range(20_000).selectExpr("string(id) AS customer_id", score_expr)
    rankings = []

    def rank_by_risk_spy(df):
        rankings.append(rank_by_risk(df))
        return rankings[-1]

    monkeypatch.setattr(ordering, "rank_by_risk", rank_by_risk_spy)
    expected_df = (
        rank_by_risk(scored_df).rows.dropna().filter(f"risk_rank <= 20000 * {budget}")
    )
    assert (
        ordering.select_top_risk(scored_df, budget).collect() == expected_df.collect()
    )
    assert rankings[0].size <= 20_000 * (budget + 0.01)
