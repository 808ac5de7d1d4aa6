"""Validate, derive features for and score customer CSV files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import saved
from holdfast.operators import customer_files
from holdfast.operators.features import derive_features
from holdfast.schemas import MissingInputError
from holdfast.session import cached
from holdfast.sources.files import Files
from holdfast.sources.keyed_table import append_with_compaction
from holdfast.sources.store import Draft, Store
from holdfast.sources.text_lines import with_line_numbers, with_file_and_split
from holdfast.streaming.runner import Pace, read_stream, run_stream, watched

INPUT_FORMATS = ("csv", "parquet")

SCORES = "file_scores"
QUARANTINE = "file_rejects"

_SCORE_COLUMNS = (
    *customer_files.LINE_KEY,
    "customer_id",
    "is_high_spender",
    "churn_probability",
    "churn_risk_tier",
)


def score_arriving_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    target: str,
    pace: Pace = Pace(),
    input_format: str = "csv",
) -> DataFrame:
    """Append scores for valid lines and quarantine invalid ones. Each file is scored only once.

    Depending on ``input_format``, ``input_path`` receives either CSV files or Parquet files that
    each contain the lines of complete CSV files. All fitted parameters come from the saved model,
    so each line is scored independently of the others.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(f"The input format must be csv or parquet, not {input_format}")
    if not Files(spark, input_path).exists():
        raise MissingInputError(f"{input_path} does not exist")
    model_store = Store(spark, model_path)
    store = Store(spark, target)
    model = saved.load_model(model_store)
    high_spender_threshold = saved.load_spender_limit(model_store)
    has_line_numbers = input_format == "parquet"
    if has_line_numbers:
        line_stream = read_stream(spark, input_path, "customer_file_lines", pace)
    else:
        text_stream = pace.reader(spark).text(
            watched(spark, input_path), recursiveFileLookup=True
        )
        line_stream = with_file_and_split(text_stream, input_path)

    def score_batch(draft: Draft, lines: DataFrame) -> None:
        validated = customer_files.validate_lines(
            lines if has_line_numbers else with_line_numbers(lines)
        )
        with cached(validated):
            features = derive_features(
                customer_files.accepted(validated), high_spender_threshold
            )
            scores = model.score(features).select(*_SCORE_COLUMNS)
            for table_name, df in (
                (SCORES, scores),
                (QUARANTINE, customer_files.rejected(validated)),
            ):
                append_with_compaction(draft, table_name, df, customer_files.LINE_KEY)

    run_stream(SCORES, line_stream, store, score_batch, pace)
    return store.read(SCORES)
