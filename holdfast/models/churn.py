"""Churn classifiers: gradient-boosted trees and a logistic regression baseline."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.literals import create_small_dataframe
from holdfast.functions.risk import risk_tier
from holdfast.models.preprocessing import FittedPreprocessor, Preprocessor
from holdfast.models.splits import filter_labelled
from holdfast.models.training_data import SEED, checkpoint_for_training
from holdfast.schemas import MissingInputError
from holdfast.session import map_concurrently, run_concurrently

BOOSTED = "boosted"
LOGISTIC = "logistic"

# Only the probability is needed; an empty name disables an output column.
_COLUMN_PARAMS = {
    "labelCol": "churned",
    "probabilityCol": "_probabilities",
    "predictionCol": "",
    "rawPredictionCol": "",
}


@dataclass(frozen=True)
class BoostedTrees:
    """GBT hyperparameters; ``validation.cross_validate`` compares them with alternatives."""

    n_trees: int = 20
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 20

    def estimator(self, n_rows: int) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )


@dataclass(frozen=True)
class LogisticConfig:
    """Logistic regression hyperparameters. The objective is summed log loss + ``0.5 * ||w||^2``."""

    tolerance: float = 1e-6
    max_iterations: int = 100

    def estimator(self, n_rows: int) -> LogisticRegression:
        # MLlib averages the loss over rows, so the L2 penalty is also divided by the row count.
        return LogisticRegression(
            family="binomial",
            regParam=1 / n_rows,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
        )


Candidates = Mapping[str, BoostedTrees | LogisticConfig]

BOOSTED_ONLY: Candidates = {BOOSTED: BoostedTrees()}


@dataclass(frozen=True)
class ChurnModel:
    """Named classifiers and the fitted preprocessor used to train them."""

    preprocessor: FittedPreprocessor
    classifiers: Mapping[str, Model]

    def probabilities(self, customers: DataFrame) -> DataFrame:
        """Append ``<name>_probability`` for each classifier to feature-engineered customer rows."""
        df = self.preprocessor.with_vector(customers)
        for name, classifier in self.classifiers.items():
            df = with_probability(df, classifier, f"{name}_probability")
        return df.drop("features")

    def score(self, customers: DataFrame, name: str = BOOSTED) -> DataFrame:
        """Append ``churn_probability`` and ``churn_risk_tier`` using the named classifier."""
        scored = with_probability(
            self.preprocessor.with_vector(customers), self.classifiers[name]
        )
        return scored.drop("features").select("*", risk_tier())

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the total split gain in the boosted model."""
        scores = self.classifiers[BOOSTED].featureImportances.toArray().tolist()
        ranked = sorted(
            zip(self.preprocessor.features, scores), key=lambda row: (-row[1], row[0])
        )
        return create_small_dataframe(
            spark,
            [(*row, rank) for rank, row in enumerate(ranked, start=1)],
            {"feature": "string", "importance": "double", "importance_rank": "int"},
        )


def with_probability(
    df: DataFrame, classifier: Model, output_col: str = "churn_probability"
) -> DataFrame:
    """Append the churn probability to a DataFrame with a ``features`` vector column."""
    scored = classifier.transform(df)
    class_probs = scored[_COLUMN_PARAMS["probabilityCol"]]
    return scored.withColumn(output_col, vector_to_array(class_probs)[1]).drop(
        class_probs
    )


def train(
    customers: DataFrame,
    candidates: Candidates = BOOSTED_ONLY,
    preprocessor: FittedPreprocessor | None = None,
) -> ChurnModel:
    """Fit the candidates concurrently on labelled rows, fitting a preprocessor if none is given."""
    spark = customers.sparkSession
    if preprocessor is None:
        preprocessor = Preprocessor().fit(customers)
        n_rows = preprocessor.n_fitted_rows
    else:
        n_rows = customers.count()
    if not n_rows:
        raise MissingInputError("There are no labelled customers to train on")
    vectors = preprocessor.with_vector(customers).select(
        "customer_id", "features", "churned"
    )
    train_df = checkpoint_for_training(vectors, n_rows)

    def fit(name: str) -> Model:
        estimator = candidates[name].estimator(n_rows)
        for param, column in _COLUMN_PARAMS.items():
            estimator.set(estimator.getParam(param), column)
        return estimator.fit(train_df)

    return ChurnModel(preprocessor, map_concurrently(spark, fit, candidates))


def odds_ratios(customers: DataFrame) -> DataFrame:
    """Fit the logistic regression to convergence and return each term's churn odds ratio.

    Ratios are per standard deviation for numeric features, and per unit of the encoded value for
    categorical features. Unless both classes are present there is no optimum, and ratios are null.
    """
    spark = customers.sparkSession
    labelled = filter_labelled(customers)
    n_classes, preprocessor = run_concurrently(
        spark,
        labelled.select("churned").distinct().count,
        lambda: Preprocessor().fit(customers),
    )
    terms = [*preprocessor.features, "intercept"]
    ratios = [None] * len(terms)
    if n_classes == 2:
        candidates = {LOGISTIC: LogisticConfig(tolerance=1e-9, max_iterations=1_000)}
        model = train(labelled, candidates, preprocessor).classifiers[LOGISTIC]
        ratios = [math.exp(weight) for weight in [*model.coefficients, model.intercept]]
    return create_small_dataframe(
        spark, zip(terms, ratios), {"term": "string", "odds_ratio": "double"}
    )
