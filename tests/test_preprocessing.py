"""Tests for fitting, saving and applying the preprocessor."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from holdfast.models import encoding
from holdfast.models.preprocessing import FittedPreprocessor, Preprocessor
from holdfast.models.scaling import Scale
from holdfast.operators.features import engineer_features
from holdfast.queries import features, features_sql
from holdfast.schemas import MissingInputError
from tests.support import assert_same_rows, column, create_dataframe, connect_duckdb

SCHEMA = {
    "x": "double",
    "flat": "double",
    "void": "double",
    "kind": "string",
    "blank": "string",
}
TRAINING_ROWS = [
    (x, 0.1, None, kind, None) for x, kind in zip([1, 2, 3, 4, None], "babaZ")
]


@pytest.fixture(scope="module")
def estimator():
    return Preprocessor(["x", "flat", "void", "absent"], ["kind", "blank"])


@pytest.fixture(scope="module")
def fitted(spark, estimator):
    return estimator.fit(create_dataframe(spark, TRAINING_ROWS, SCHEMA))


def test_scales_are_computed_after_imputation(fitted):
    assert fitted.features == list(SCHEMA)
    assert fitted.scales == {
        "x": Scale(2.5, 2.5, 1),
        "flat": Scale(0.1, 0.1, 1),
        "void": Scale(),
    }


def test_transforms_new_rows_without_refitting(spark, fitted):
    df = create_dataframe(
        spark, [(None, 0.1, None, None, None), (100, None, None, "q", "q")], SCHEMA
    )
    assert fitted.transform(df).collect() == [(0, 0, 0, 1, -1), (97.5, 0, 0, -1, -1)]
    assert list(column(fitted.with_vector(df), "features")[1]) == [97.5, 0, 0, -1, -1]


def test_transform_raises_on_missing_fitted_column(spark, fitted):
    with pytest.raises(MissingInputError, match="kind"):
        fitted.transform(create_dataframe(spark, [], SCHEMA).drop("kind"))


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    df = create_dataframe(spark, [*TRAINING_ROWS, {}], SCHEMA)
    assert encoding.impute_mode(df, ["kind", "blank"]).collect()[-1][3:] == ("a", None)


def test_save_load_round_trip_standalone_and_in_pipeline(
    spark, estimator, fitted, tmp_path
):
    df = create_dataframe(spark, TRAINING_ROWS, SCHEMA)
    fitted.save(f"{tmp_path}/alone")
    Pipeline(stages=[estimator]).fit(df).save(f"{tmp_path}/staged")
    for model_cls, subdir in [(FittedPreprocessor, "alone"), (PipelineModel, "staged")]:
        assert_same_rows(
            model_cls.load(f"{tmp_path}/{subdir}").transform(df), fitted.transform(df)
        )


@pytest.mark.parametrize("name", ["preprocessor_fit", "apply_preprocessor"])
def test_join_based_encoding_of_large_vocabulary_matches_sql(
    spark, awkward_source, monkeypatch, name
):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", 3)
    expected = connect_duckdb(awkward_source).sql(getattr(features_sql, name.upper()))
    assert_same_rows(getattr(features, name)(spark, awkward_source), expected)


def test_long_values_are_encoded_without_truncating_or_collecting(spark):
    long_prefix = "x" * 50_000
    df = create_dataframe(
        spark,
        [(long_prefix + "b",), ("a",), (None,), (long_prefix + "a",)],
        {"kind": "string"},
    )
    vocabulary = encoding.fit_vocabulary(df, ["kind"])
    assert not isinstance(vocabulary.values, dict)
    codes = dict(vocabulary.encode(df, prefix="code_").collect())
    assert codes == {"a": 0, None: 0, long_prefix + "a": 1, long_prefix + "b": 2}


def test_engineer_features_clips_tenure_and_allows_missing_optional_columns(spark):
    rows = [
        {"tenure_months": months, "num_logins_30d": 15, "num_support_calls": 0}
        for months in (0, None, 24, 25)
    ]
    records_df = create_dataframe(spark, rows, "customer_records")
    features_df = engineer_features(
        records_df.drop("avg_session_duration_mins", "support_escalations")
    )
    assert column(features_df, "tenure_months") == [1, None, 24, 25]
    assert column(features_df, "is_long_tenure") == [0, 0, 0, 1]
    assert features_df.select("engagement_score", "escalation_rate").first() == (0.5, 0)
