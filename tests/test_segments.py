"""Tests for customer clustering and segment labelling."""

from collections import Counter

import numpy as np
import pytest
from holdfast.queries import features
from holdfast.queries import modelling as queries
from holdfast.session import checkpoint
from tests.support import (
    column,
    connect_duckdb,
    write_tables,
)


@pytest.fixture(scope="module")
def sql(any_source):
    return connect_duckdb(any_source)


@pytest.mark.parametrize(
    "rare, sizes", [([2, 3, 4, 5], [1, 1, 1, 1, 200]), ([2], [1, 200])]
)
def test_no_segment_is_empty_while_distinct_points_remain(spark, tmp_path, rare, sizes):
    rows = [
        {"customer_id": str(i), "tenure_months": t}
        for i, t in enumerate([1] * 200 + rare)
    ]
    assignments_df = queries.segment_customers(
        spark, write_tables(tmp_path, customer_records=rows)
    )
    assert sorted(Counter(column(assignments_df, "segment_id")).values()) == sizes


def test_refresh_returns_nulls_without_recognised_stored_label(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customer_records=[{"customer_id": "a"}],
        customer_segments=[("a", 0, "Retired")],
    )
    assert queries.segment_refresh(spark, source).collect() == [
        ("a", "Retired", None, None)
    ]
