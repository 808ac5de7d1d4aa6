"""Isotonic calibration of scores to observed churn rates, without reversing their order."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import checkpoint

CALIBRATED_COLUMN = "calibrated_probability"

_IS_PROBABILITY = "churn_probability BETWEEN 0 AND 1"


def recalibrate(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit an isotonic regression on ``outcomes`` and add the calibrated probability to ``scores``.

    Predictions are interpolated linearly between fitted scores and constant outside their range.
    The result is null for scores outside [0, 1], and for all rows if there is no data to fit on.

    Equal scores are aggregated before fitting, so a common fallback score becomes one weighted
    point. MLlib pools each score range in a separate task and collects only the curve's breakpoints.
    """
    calibration_df = checkpoint(
        outcomes.filter(_IS_PROBABILITY)
        .groupBy(F.col("churn_probability").alias("_score"))
        .agg(F.avg("churned").alias("label"), F.count("*").alias("n_customers"))
    )
    if calibration_df.isEmpty():
        return scores.withColumn(CALIBRATED_COLUMN, F.lit(None).cast("double"))
    calibrator = IsotonicRegression(featuresCol="_score", weightCol="n_customers").fit(
        calibration_df
    )
    input_df = scores.withColumn(
        "_score", F.expr(f"if({_IS_PROBABILITY}, churn_probability, 0D)")
    )
    calibrated_df = (
        calibrator.setPredictionCol(CALIBRATED_COLUMN)
        .transform(input_df)
        .drop("_score")
    )
    return calibrated_df.withColumn(
        CALIBRATED_COLUMN, F.expr(f"if({_IS_PROBABILITY}, {CALIBRATED_COLUMN}, NULL)")
    )
