"""Feature preprocessing that is fitted on training data, saved, and reused on new data.

Both classes are standard ``pyspark.ml`` stages, so they can be used and saved in a ``Pipeline``.
"""

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import create_small_dataframe
from holdfast.models.encoding import Vocabulary, fit_vocabulary
from holdfast.models.scaling import Scale, fit_scales_with_count
from holdfast.schemas import CATEGORICAL_COLUMNS, NUMERIC_FEATURES, require_columns
from holdfast.session import run_concurrently
from holdfast.sources.files import Files

_METADATA_FILE = "metadata/part-00000"
_STATISTICS_SCHEMA = {
    "feature": "string",
    "fill_number": "double",
    "center": "double",
    "spread": "double",
    "fill_text": "string",
    "categories": "array<string>",
}


class FittedPreprocessor(Model, MLWritable, MLReadable):
    """Imputes, standardizes and encodes the columns that it was fitted on."""

    def __init__(
        self,
        scales: dict[str, Scale],
        vocabulary: Vocabulary,
        n_fitted_rows: int | None = None,
    ):
        super().__init__()
        self.scales = scales
        self.vocabulary = vocabulary
        self.n_fitted_rows = n_fitted_rows

    @property
    def features(self) -> list[str]:
        """The fitted column names, in feature vector order."""
        return [*self.scales, *self.vocabulary.modes]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the preprocessed values as a ``features`` vector, leaving other columns unchanged."""
        require_columns(df, self.features, "The input of the fitted preprocessor")
        code_columns = [f"_code_{name}" for name in self.vocabulary.modes]
        feature_exprs = [
            scale.sql(name) for name, scale in self.scales.items()
        ] + code_columns
        return (
            self.vocabulary.encode(df, prefix="_code_")
            .withColumn(
                "features",
                array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")),
            )
            .drop(*code_columns)
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per feature."""
        values = self.vocabulary.values
        inline_values = {} if isinstance(values, DataFrame) else values
        numeric_rows = [
            (name, *scale, None, None) for name, scale in self.scales.items()
        ]
        categorical_rows = [
            (name, None, None, None, mode, inline_values.get(name, []))
            for name, mode in self.vocabulary.modes.items()
        ]
        stats_df = create_small_dataframe(
            spark, numeric_rows + categorical_rows, _STATISTICS_SCHEMA
        )
        if not isinstance(values, DataFrame):
            return stats_df
        categories_df = values.groupBy("feature").agg(
            F.expr("sort_array(collect_list(category)) AS all")
        )
        joined_df = stats_df.join(categories_df, "feature", "left")
        return joined_df.withColumn("categories", F.coalesce("all", "categories")).drop(
            "all"
        )

    def write(self) -> MLWriter:
        return _PreprocessorWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PreprocessorReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Replace each fitted column with its preprocessed value."""
        require_columns(dataset, self.features, "The input of the fitted preprocessor")
        scaled_columns = {
            name: F.expr(scale.sql(name)) for name, scale in self.scales.items()
        }
        return self.vocabulary.encode(dataset).withColumns(scaled_columns)


class Preprocessor(Estimator):
    """Fits imputation values, scales and ordinal codes, skipping columns absent from the input."""

    def __init__(
        self,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        categories: Sequence[str] = CATEGORICAL_COLUMNS,
    ):
        super().__init__()
        self.numbers = numbers
        self.categories = categories

    def _fit(self, dataset: DataFrame) -> FittedPreprocessor:
        input_columns = set(dataset.columns)
        (scales, n_rows), vocabulary = run_concurrently(
            dataset.sparkSession,
            lambda: fit_scales_with_count(
                dataset, [name for name in self.numbers if name in input_columns]
            ),
            lambda: fit_vocabulary(
                dataset, [name for name in self.categories if name in input_columns]
            ),
        )
        return FittedPreprocessor(scales, vocabulary, n_rows)


class _PreprocessorWriter(MLWriter):
    def __init__(self, fitted: FittedPreprocessor):
        super().__init__()
        self.fitted = fitted

    def saveImpl(self, path: str) -> None:
        values = self.fitted.vocabulary.values
        if isinstance(values, DataFrame):
            values.write.parquet(f"{path}/codes")
        metadata = {
            "class": f"{FittedPreprocessor.__module__}.{FittedPreprocessor.__name__}",
            "scales": self.fitted.scales,
            "modes": self.fitted.vocabulary.modes,
            "values": None if isinstance(values, DataFrame) else values,
        }
        Files(self.sparkSession, path).create_text(_METADATA_FILE, json.dumps(metadata))


class _PreprocessorReader(MLReader):
    def load(self, path: str) -> FittedPreprocessor:
        metadata = json.loads(Files(self.sparkSession, path).read_text(_METADATA_FILE))
        values = metadata["values"]
        if values is None:
            values = self.sparkSession.read.parquet(f"{path}/codes")
        scales = {name: Scale(*scale) for name, scale in metadata["scales"].items()}
        return FittedPreprocessor(scales, Vocabulary(metadata["modes"], values))
