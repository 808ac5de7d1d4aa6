"""Feature drift between a model's training baseline and current customers.

Drift is measured by the population stability index (PSI): the sum of ``(q - p) * ln(q / p)`` over
a feature's bins, where ``p`` is a bin's share of the baseline and ``q`` of the current rows.
Nulls get their own bin, so a column that is no longer delivered also registers as drift.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import union_by_name
from holdfast.operators.reshaping import unpivot_features
from holdfast.schemas import CATEGORICAL_COLUMNS, NUMERIC_FEATURES

N_BINS = 10
# Numeric values are first quantized in steps of 0.5% (0.005 near zero). This needs no prior
# knowledge of their range, and the range of a double caps the steps at under 300,000 per feature.
STEPS_PER_UNIT = 200
# Categories below this share of the baseline are grouped into one bin with unseen categories.
MIN_CATEGORY_SHARE = 0.01
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-4

# Conventional PSI thresholds.
MODERATE_DRIFT = 0.1
MAJOR_DRIFT = 0.25


def feature_drift(
    baseline: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Return each feature's missing rates, ``psi`` and drift severity, highest PSI first."""
    combined = union_by_name(
        [
            baseline.withColumn("is_baseline", F.lit(True)),
            current.withColumn("is_baseline", F.lit(False)),
        ]
    )
    available_cols = set(combined.columns)
    binned = union_by_name(
        [
            _bin_numeric_features(
                combined, [name for name in numeric_cols if name in available_cols]
            ),
            _bin_categorical_features(
                combined, categorical_cols, MIN_CATEGORY_SHARE * baseline.count()
            ),
        ]
    )
    p = _clip_to_min_share("baseline_share")
    q = _clip_to_min_share("current_share")
    psi = F.col("psi")
    severity = (
        F.when(psi >= MAJOR_DRIFT, "major")
        .when(psi >= MODERATE_DRIFT, "moderate")
        .when(psi.isNotNull(), "stable")
    )
    return (
        binned.groupBy("feature", "bin")
        .agg(_bin_share("baseline"), _bin_share("current"))
        .groupBy("feature")
        .agg(
            F.expr("sum(baseline_share * int(bin IS NULL)) AS baseline_missing_rate"),
            F.expr("sum(current_share * int(bin IS NULL)) AS current_missing_rate"),
            F.sum((q - p) * F.ln(q / p)).alias("psi"),
        )
        .withColumn("drift", severity)
        .orderBy(psi.desc(), "feature")
    )


def _bin_numeric_features(combined: DataFrame, features: Sequence[str]) -> DataFrame:
    """Quantize values into steps and assign each step to the baseline decile of its mid-rank."""
    step = F.floor(F.asinh("value") * STEPS_PER_UNIT).alias("step")
    step_counts = (
        unpivot_features(combined, ["is_baseline"], features)
        .groupBy("feature", step)
        .agg(*_count_exprs())
    )
    window = Window.partitionBy("feature")
    baseline_count = F.when(F.col("step").isNotNull(), F.col("baseline"))
    mid_rank = F.sum(baseline_count).over(window.orderBy("step")) - baseline_count / 2
    decile = F.floor(
        N_BINS * mid_rank / F.greatest(F.sum(baseline_count).over(window), F.lit(1))
    )
    return step_counts.withColumn("bin", decile).selectExpr(
        "feature",
        f"string(if(bin = {N_BINS}, bin - 1, bin)) AS bin",
        "baseline",
        "current",
    )


def _bin_categorical_features(
    combined: DataFrame, features: Sequence[str], min_rows: float
) -> DataFrame:
    category = F.col("category")
    frequent_label = F.when(
        F.col("baseline") >= max(min_rows, 1), F.concat(F.lit("value "), category)
    )
    bin_label = F.when(category.isNotNull(), frequent_label.otherwise("other"))
    return (
        combined.unpivot("is_baseline", list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(*_count_exprs())
        .select("feature", bin_label.alias("bin"), "baseline", "current")
    )


def _count_exprs() -> list[Column]:
    is_baseline = F.col("is_baseline")
    return [
        F.count_if(is_baseline).alias("baseline"),
        F.count_if(~is_baseline).alias("current"),
    ]


def _bin_share(count_col: str) -> Column:
    """Return a bin's share of the baseline or current rows, or null if that dataset is empty."""
    feature_total = F.sum(F.sum(count_col)).over(Window.partitionBy("feature"))
    return F.try_divide(F.sum(count_col), feature_total).alias(f"{count_col}_share")


def _clip_to_min_share(share_col: str) -> Column:
    return F.when(F.col(share_col) < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(
        F.col(share_col)
    )
