"""Feature engineering and preprocessing queries that turn the customer extract into model input."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import saved, splits
from holdfast.models.encoding import fit_vocabulary
from holdfast.models.preprocessing import Preprocessor
from holdfast.models.scaling import impute_median
from holdfast.operators import features
from holdfast.operators.customer_files import LINE_KEY
from holdfast.operators.quantiles import estimate_percentiles
from holdfast.plans.ingestion import prepare_customer_files
from holdfast.plans.modelling import check_drift, fit_preprocessor
from holdfast.queries.loading import load_and_prepare
from holdfast.schemas import CATEGORICAL_COLUMNS, MEASURE_SCHEMA, NUMERIC_FEATURES
from holdfast.session import run_concurrently, new_scratch_path
from holdfast.sources.store import Store
from holdfast.sources.tables import read_table, read_tables, table_path


def engineer_features(spark: SparkSession, source: str) -> DataFrame:
    """Add the eight derived behavioural ratios and flags to the extract."""
    return features.engineer_features(read_table(spark, source, "customer_records"))


def impute_missing(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing numeric values with the median and categorical values with the mode."""
    numeric_cols = [name for name in NUMERIC_FEATURES if name in MEASURE_SCHEMA]
    records_df = read_table(spark, source, "customer_records")
    imputed_df, vocabulary = run_concurrently(
        spark,
        lambda: impute_median(records_df, numeric_cols),
        lambda: fit_vocabulary(records_df, CATEGORICAL_COLUMNS),
    )
    return vocabulary.fill(imputed_df).select(
        "customer_id", *numeric_cols, *CATEGORICAL_COLUMNS
    )


def preprocessor_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit, save and return the imputation, scaling and encoding parameters of the 27 features."""
    return saved.load_preprocessor(
        _fit_and_save_preprocessor(spark, source)
    ).statistics(spark)


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the 27 imputed, standardized and encoded features for each customer."""
    features_df = engineer_features(spark, source)
    preprocessor = Preprocessor().fit(features_df)
    return preprocessor.transform(features_df).select(
        "customer_id", *preprocessor.features
    )


def apply_preprocessor(spark: SparkSession, source: str) -> DataFrame:
    """Transform incoming customer files with the saved preprocessor fitted on the extract."""
    model_store, incoming_df = run_concurrently(
        spark,
        lambda: _fit_and_save_preprocessor(spark, source),
        lambda: load_and_prepare(spark, source),
    )
    preprocessor = saved.load_preprocessor(model_store)
    return preprocessor.transform(incoming_df).select(
        *LINE_KEY, "customer_id", *preprocessor.features
    )


def ordinal_encode(spark: SparkSession, source: str) -> DataFrame:
    """Ordinal-encode warehouse customers with the extract's vocabulary; unseen values map to -1."""
    records_df, customers_df = read_tables(
        spark, source, "customer_records", "customers"
    ).values()
    return fit_vocabulary(records_df, CATEGORICAL_COLUMNS).encode(
        customers_df.select("customer_id", *CATEGORICAL_COLUMNS)
    )


def holdout_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign each labelled customer to the train or test split."""
    records_df = read_table(spark, source, "customer_records")
    return splits.holdout_split(records_df.select("customer_id", "churned"))


def approx_feature_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and 75th percentile of the numeric features in a single pass."""
    records_df = read_table(spark, source, "customer_records")
    features_df = features.derive_features(records_df, spender_limit=None)
    return estimate_percentiles(
        features_df, [*MEASURE_SCHEMA, *features.RATIO_FEATURES], [50, 75]
    )


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure per-feature drift of incoming customers, using the extract as the baseline."""
    output_dir = new_scratch_path(spark, "drift")
    prepare_customer_files(spark, table_path(source, "customer_file_lines"), output_dir)
    return check_drift(
        spark, table_path(source, "customer_records"), output_dir, output_dir
    )


def _fit_and_save_preprocessor(spark: SparkSession, source: str) -> Store:
    extract_path = table_path(source, "customer_records")
    return fit_preprocessor(
        spark, extract_path, new_scratch_path(spark, "preprocessor")
    )
