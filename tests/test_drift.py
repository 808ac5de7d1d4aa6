"""Tests for feature drift detection using the population stability index (PSI)."""

import logging
import math

import pytest
from pyspark.sql import functions as F

from holdfast.operators.drift import feature_drift
from holdfast.plans.modelling import check_drift
from tests.support import collect_by_key, create_dataframe

SCHEMA = {"x": "double", "kind": "string"}


def compute_drift_by_feature(spark, baseline_rows, current_rows):
    dfs = create_dataframe(spark, baseline_rows, SCHEMA), create_dataframe(
        spark, current_rows, SCHEMA
    )
    return collect_by_key(feature_drift(*dfs, ["x"], ["kind"]), "feature")


def test_psi_is_computed_from_bin_proportions(spark):
    report = compute_drift_by_feature(
        spark, [(0, "other"), (1, None)] * 2, [(0, "other")] + [(1, None)] * 3
    )
    expected_psi = -0.25 * math.log(0.25 / 0.5) + 0.25 * math.log(0.75 / 0.5)
    assert report["x"][1:] == (0, 0, pytest.approx(expected_psi), "major")
    assert report["kind"][1:] == (0.5, 0.75, pytest.approx(expected_psi), "major")


@pytest.mark.parametrize("moved_to", [-math.inf, 4.5, 1e300])
def test_detects_drift_from_constant_baseline(spark, moved_to):
    report = compute_drift_by_feature(spark, [(5, "other")] * 3, [(moved_to, "unseen")])
    assert {row.drift for row in report.values()} == {"major"}


def test_drift_is_null_when_either_input_is_empty(spark):
    assert compute_drift_by_feature(spark, [(5, "a")], [])["x"][1:] == (
        0,
        None,
        None,
        None,
    )
    assert compute_drift_by_feature(spark, [], [(5, "a")])["kind"][1:] == (
        None,
        0,
        None,
        None,
    )


def test_check_drift_flags_only_drifted_features(spark, extract, tmp_path, caplog):
    drifted_df = spark.read.parquet(extract).withColumns(
        {"nps_score": F.col("nps_score") / 2, "region": F.upper("region")}
    )
    drifted_df.drop("support_escalations").write.parquet(f"{tmp_path}/moved")
    with caplog.at_level(logging.WARNING):
        report = collect_by_key(
            check_drift(spark, extract, f"{tmp_path}/moved", str(tmp_path)), "feature"
        )
    changed_features = {"nps_score", "region", "support_escalations"}
    assert {name for name, row in report.items() if row.psi > 0} == {
        *changed_features,
        "escalation_rate",
    }
    assert all(
        report[name].drift == "major" and name in caplog.text
        for name in changed_features
    )
    assert report["support_escalations"].current_missing_rate == 1
