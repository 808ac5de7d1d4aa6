"""Test exact quantiles against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.operators import quantiles
from holdfast.operators.quantiles import Distribution, describe_columns
from tests.support import create_dataframe


def describe_values(spark, values, probability):
    df = create_dataframe(spark, [(value,) for value in values], {"x": "double"})
    return describe_columns(df, ["x"], probability)["x"]


def test_quantiles_interpolate_and_ignore_nulls(spark):
    assert describe_values(spark, [1, 2, 3, 4, None], 0.75) == Distribution(
        4, 1, 3.25, 2.5, 1.25
    )
    assert describe_values(spark, [None, None], 0.5) == Distribution(n_missing=2)
    assert describe_values(spark, [0.1] * 7, 0.5) == Distribution(7, 0, 0.1, 0.1, 0.0)
    assert describe_values(spark, [-math.inf, 1, 2, 3, math.inf], 0.5).quantile == 2
    assert describe_values(spark, [1, 2, 1e250], 0.5).quantile == 2


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-1e100, 1e100), min_size=1), st.sampled_from([0, 0.5, 0.75, 1])
)
def test_quantile_matches_numpy_for_arbitrary_values(spark, values, probability):
    expected = np.quantile(values, probability)
    assert describe_values(spark, values, probability).quantile == pytest.approx(
        expected, rel=1e-12
    )


def test_multi_pass_search_resolves_closely_spaced_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_ZOOM", 8)
    rng = np.random.default_rng(0)
    columns = {
        "crowded": 1e9 + rng.random(3_000),
        "both_signs": rng.normal(size=3_000),
        "neighbours": 1 + rng.integers(0, 3, 3_000) * 2.0**-52,
    }
    df = create_dataframe(
        spark, list(zip(*columns.values())), dict.fromkeys(columns, "double")
    )
    for name, stats in describe_columns(df.repartition(5), list(columns), 0.5).items():
        assert stats.quantile == pytest.approx(np.median(columns[name]), rel=1e-15)
        assert stats.mean == pytest.approx(columns[name].mean())
        assert stats.variance == pytest.approx(columns[name].var(), rel=1e-5)
