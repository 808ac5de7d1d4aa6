"""Model training, validation and scoring queries. Each function fits its models from scratch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import churn, clustering, saved, segments, validation
from holdfast.operators.features import derive_features
from holdfast.operators.joins import union_by_name
from holdfast.operators.snapshots import SNAPSHOT_TABLES
from holdfast.plans import dashboard, modelling
from holdfast.plans.full_run import run_everything
from holdfast.plans.promotion import promote_if_better
from holdfast.queries.features import engineer_features
from holdfast.session import checkpoint, new_scratch_path
from holdfast.sources.store import Store
from holdfast.sources.tables import read_table, read_tables, table_path

BACKTEST_DATES = (date(2023, 9, 30), date(2023, 11, 30))
PUBLISHED_BUDGETS = (0.25, 0.2)


def train_churn_models(spark: SparkSession, source: str) -> DataFrame:
    """Train and save GBT and logistic regression models, and compare them on the holdout set."""
    return modelling.train_and_compare(
        spark, _get_extract_path(source), new_scratch_path(spark, "models")
    )


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the 27 features by their importance in the GBT model."""
    return Store(spark, _train_and_save_model(spark, source)).read(
        saved.FEATURE_IMPORTANCE
    )


def score_customers(spark: SparkSession, source: str) -> DataFrame:
    """Predict each customer's churn probability and risk tier with the reloaded model."""
    model_path = _train_and_save_model(spark, source)
    return modelling.score_customers(
        spark, _get_extract_path(source), model_path, model_path
    )


def churn_reason_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the three features that most increase each campaign customer's score."""
    model_path = _train_and_save_model(spark, source)
    return modelling.explain_campaign(
        spark, _get_extract_path(source), model_path, model_path
    )


def retention_lift_run(spark: SparkSession, source: str) -> DataFrame:
    """Save the model's holdout lift and return the decile table with summary columns added."""
    model_store = modelling.measure_lift(
        spark, _get_extract_path(source), new_scratch_path(spark, "models")
    )
    summary = model_store.read(saved.LIFT_SUMMARY).drop("n_customers", "n_contacted")
    summary_col = summary.select(F.struct("*")).scalar().alias("summary")
    deciles = model_store.read(saved.DECILE_TABLE)
    return (
        deciles.select("*", summary_col)
        .select(*deciles.columns, "summary.*")
        .orderBy("decile")
    )


def dashboard_export(spark: SparkSession, source: str) -> DataFrame:
    """Write the seven dashboard reports from fresh scores and segments, and return their lines."""
    model_store = modelling.measure_lift(
        spark, _get_extract_path(source), new_scratch_path(spark, "models")
    )
    export_path = new_scratch_path(spark, "exports")
    exports = dashboard.export_dashboards(
        spark, _get_extract_path(source), model_store.path, export_path
    )
    return dashboard.read_exported_lines(exports)


def dashboard_publish(spark: SparkSession, source: str) -> DataFrame:
    """Publish to the same paths once per contact budget, and report the contents after each run."""
    base_path = new_scratch_path(spark, "published")
    run_results = []
    paths = f"{base_path}/models", f"{base_path}/exports"
    model_store = modelling.train_if_missing(spark, _get_extract_path(source), paths[0])
    scoring = dashboard.score_and_segment(_get_extract_path(source), model_store)
    for run_no, budget in enumerate(PUBLISHED_BUDGETS, start=1):
        dashboard.publish_dashboards(
            spark, _get_extract_path(source), *paths, budget, scoring=scoring
        )
        published = dashboard.inspect_published(spark, *paths)
        run_results.append(checkpoint(published.selectExpr(f"{run_no} AS run_no", "*")))
    return union_by_name(run_results)


def model_promotion_run(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate a challenger model against the stored scores, replacing them if clearly better."""
    model_path = new_scratch_path(spark, "models")
    output_path = new_scratch_path(spark, "promotion")
    return promote_if_better(
        spark, _get_extract_path(source), model_path, source, output_path
    )


def retention_full_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the full pipeline from raw customer files to exports, and return output row counts."""
    lines_path = table_path(source, "customer_file_lines")
    return run_everything(spark, lines_path, new_scratch_path(spark, "run"))


def logistic_odds_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Return each feature's churn odds ratio from the converged logistic regression model."""
    return churn.odds_ratios(engineer_features(spark, source))


def model_cross_validation(spark: SparkSession, source: str) -> DataFrame:
    """Compare logistic regression and GBT at two depths by 3-fold cross-validated ROC AUC."""
    return validation.cross_validate(engineer_features(spark, source))


def out_of_time_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Train on one snapshot date and evaluate on the cancellations that follow a later one."""
    return validation.backtest(
        read_tables(spark, source, *SNAPSHOT_TABLES), *BACKTEST_DATES
    )


def segment_customers(spark: SparkSession, source: str) -> DataFrame:
    """Cluster all customers into five labelled segments, each with its retention tactic."""
    model_path = new_scratch_path(spark, "segments")
    return modelling.segment_customers(
        spark, _get_extract_path(source), model_path
    ).drop("scored_at")


def segment_new_customers(spark: SparkSession, source: str) -> DataFrame:
    """Assign a segment and tactic to each customer file line with a model fitted on the extract."""
    model_path = new_scratch_path(spark, "segments")
    output_path = new_scratch_path(spark, "newcomers")
    modelling.segment_customers(spark, _get_extract_path(source), model_path)
    lines_path = table_path(source, "customer_file_lines")
    return modelling.segment_new_customers(spark, lines_path, model_path, output_path)


def label_segments(spark: SparkSession, source: str) -> DataFrame:
    """Assign a label and tactic to each stored cluster from its customers' current behaviour."""
    records, stored_segments = read_tables(
        spark, source, "customer_records", "customer_segments"
    ).values()
    clustered = derive_features(records, spender_limit=None).join(
        stored_segments, "customer_id"
    )
    return segments.label_segments(clustered)


def segment_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Recluster on current behaviour, warm-starting from the stored segments to preserve labels."""
    records, stored_segments = read_tables(
        spark, source, "customer_records", "customer_segments"
    ).values()
    return segments.refresh_segments(
        derive_features(records, spender_limit=None), stored_segments
    )


def segment_count_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Return the clusters for k = 3 to 7, to validate the choice of five segments."""
    records = read_table(spark, source, "customer_records")
    return clustering.count_sweep(derive_features(records, spender_limit=None))


def _train_and_save_model(spark: SparkSession, source: str) -> str:
    """Train and save the GBT model on the extract, and return the model path."""
    model_path = new_scratch_path(spark, "models")
    modelling.train_models(spark, _get_extract_path(source), model_path)
    return model_path


def _get_extract_path(source: str) -> str:
    return table_path(source, "customer_records")
