"""Tests that broadcast and salted lookup joins return the same rows as a plain join."""

from collections import Counter

import pytest

from holdfast.operators import joins
from holdfast.session import checkpoint
from tests.support import assert_same_rows, column, spark_settings


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 7 > 0 THEN string(id % 50) END AS key"
    return spark.range(3_000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(40).selectExpr(
        "if(id = 0, 'busy', string(id)) AS key", "id AS found"
    )


@pytest.fixture
def lookup_counts_as_large(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_join_matches_plain_join(facts, lookup, how):
    joined_df = joins.lookup_join(facts, lookup, ["key"], "id", how)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(facts, lookup, how, lookup_counts_as_large):
    joined_df = joins.lookup_join(facts, lookup, ["key"], "id", how)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))


def test_salting_spreads_duplicate_rows_across_partitions(
    spark, lookup, lookup_counts_as_large
):
    duplicates_df = spark.range(0, 1_500, numPartitions=50).selectExpr(
        "'busy' AS key", "0 AS id"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.lookup_join(checkpoint(duplicates_df), lookup, ["key"], "id")
        partition_sizes = Counter(
            column(joined_df.selectExpr("spark_partition_id() AS task"), "task")
        )
    assert sum(partition_sizes.values()) == 1_500
    assert max(partition_sizes.values()) < 750


def test_salting_spreads_skewed_key_across_partitions(
    spark, facts, lookup, lookup_counts_as_large
):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.lookup_join(facts, lookup, ["key"], "id")
        partition_ids_df = joined_df.selectExpr(
            "if(key = 'busy', spark_partition_id(), NULL) AS task"
        )
        partition_sizes = Counter(
            pid for pid in column(partition_ids_df, "task") if pid is not None
        )
    assert sum(partition_sizes.values()) == 1_500
    assert max(partition_sizes.values()) < 750
