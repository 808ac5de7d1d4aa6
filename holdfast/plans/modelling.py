"""Jobs that train, evaluate and apply the churn and segment models.

A data path is a flat customer extract, or the output of ``prepare_customer_files``. A model path is
a store that holds the fitted models and their evaluation results.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import timestamp_literal, utc_now
from holdfast.functions.literals import typed_literal, double_literal_sql
from holdfast.models import churn, reasons, saved
from holdfast.models.preprocessing import Preprocessor
from holdfast.models.segments import N_SEGMENTS, SegmentModel, fit_segments
from holdfast.models.splits import holdout_split
from holdfast.models.validation import compute_holdout_aucs, train_with_holdout
from holdfast.operators import evaluation
from holdfast.operators.audit import validate_primary_key
from holdfast.operators.customer_files import LINE_KEY
from holdfast.operators.drift import feature_drift
from holdfast.operators.features import (
    derive_features,
    compute_high_spender_threshold,
    with_high_spender_flag,
)
from holdfast.operators.ordering import CONTACT_BUDGET, Ranking, rank_by_risk
from holdfast.plans.ingestion import ACCEPTED, CURRENT_CUSTOMERS, ingest_into
from holdfast.schemas import TABLE_SCHEMAS
from holdfast.session import checkpoint, run_concurrently
from holdfast.sources.store import Store
from holdfast.sources.tables import read_customers

PREDICTIONS = "churn_predictions"
SEGMENTS = "customer_segments"
NEW_SEGMENTS = "new_customer_segments"
REASON_CODES = "churn_reason_codes"
DRIFT = "feature_drift"

log = logging.getLogger(__name__)


def read_training_data(
    spark: SparkSession, data_path: str
) -> tuple[DataFrame, float | None]:
    """Return one feature row per customer, and the high-spender threshold of those rows."""
    if prepared_store := _find_prepared_store(spark, data_path):
        return (
            prepared_store.read(CURRENT_CUSTOMERS),
            prepared_store.notes["prepared_spender_limit"],
        )
    records = read_customers(spark, data_path)
    spender_threshold = compute_high_spender_threshold(records)
    return derive_features(records, spender_threshold), spender_threshold


def read_engineered_features(
    spark: SparkSession, data_path: str, spender_threshold: float | None
) -> DataFrame:
    """Read one feature row per customer using the given threshold; labels are optional."""
    if prepared_store := _find_prepared_store(spark, data_path):
        return with_high_spender_flag(
            prepared_store.read(CURRENT_CUSTOMERS), spender_threshold
        )
    return derive_features(
        read_customers(spark, data_path, need_label=False), spender_threshold
    )


def read_scoring_data(data_path: str, models: Store) -> DataFrame:
    """Read customers with the same feature engineering as the saved model's training data."""
    return read_engineered_features(
        models.spark, data_path, saved.load_spender_limit(models)
    )


def fit_preprocessor(spark: SparkSession, data_path: str, model_path: str) -> Store:
    """Fit the preprocessor on all customers and save it without a classifier."""
    customers, spender_threshold = read_training_data(spark, data_path)
    models = Store(spark, model_path)
    with saved.updating(models) as draft:
        saved.save_model(
            draft,
            churn.ChurnModel(Preprocessor().fit(customers), {}),
            spender_threshold,
        )
    return models


def train_models(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    candidates: churn.Candidates = churn.BOOSTED_ONLY,
) -> DataFrame:
    """Train on all customers outside the holdout set, and save the models and feature importances.

    Returns every labelled customer's ``split`` and predicted probability from each model.
    """
    customers, spender_threshold = read_training_data(spark, data_path)
    model, scored = train_with_holdout(customers, candidates)
    with saved.updating(Store(spark, model_path)) as draft:
        saved.save_model(draft, model, spender_threshold)
    return scored


def train_and_compare(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    trees: churn.BoostedTrees = churn.BoostedTrees(),
) -> DataFrame:
    """Train and save boosted trees and a logistic model, and report the holdout ROC AUC of each.

    The AUCs are logged, saved in the model store's metadata, and added as columns to the result,
    which otherwise matches that of ``train_models``.
    """
    candidates = {churn.BOOSTED: trees, churn.LOGISTIC: churn.LogisticConfig()}
    customers, spender_threshold = read_training_data(spark, data_path)
    model, scored = train_with_holdout(customers, candidates)
    scored = checkpoint(scored)
    with saved.updating(Store(spark, model_path)) as draft:
        aucs, _ = run_concurrently(
            spark,
            lambda: compute_holdout_aucs(scored, candidates),
            lambda: saved.save_model(draft, model, spender_threshold),
        )
        draft.notes[saved.HOLDOUT_AUCS] = aucs
    log.info("Held-out ROC areas: %s", aucs)
    return scored.selectExpr(
        "*", *(f"{double_literal_sql(aucs[name])} AS {name}_auc" for name in aucs)
    )


def train_if_missing(spark: SparkSession, data_path: str, model_path: str) -> Store:
    """Return the model store, training the boosted model first if none has been saved."""
    models = Store(spark, model_path)
    if churn.BOOSTED not in models:
        train_models(spark, data_path, model_path)
    return models


def rank_holdout(scored: DataFrame) -> Ranking:
    """Rank the scored customers in the holdout set by churn risk."""
    holdout = holdout_split(scored).filter("split = 'test'")
    return rank_by_risk(
        checkpoint(holdout.select("customer_id", "churned", "churn_probability"))
    )


def measure_lift(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    budget: float = CONTACT_BUDGET,
    value_per_customer: float = evaluation.VALUE_PER_CUSTOMER,
    *,
    ranking: Ranking | None = None,
) -> Store:
    """Save the boosted model's decile table and lift summary, computed on the holdout set only.

    A model is trained first if none has been saved. To avoid rescoring, Python callers can pass a
    ``ranking`` built by ``rank_holdout`` from customers that this model has already scored.
    """
    models = train_if_missing(spark, data_path, model_path)
    if ranking is None:
        customers = read_scoring_data(data_path, models)
        ranking = rank_holdout(saved.load_model(models).score(customers))
    summary = evaluation.retention_lift(ranking, budget, value_per_customer)
    with saved.updating(models) as draft:
        run_concurrently(
            spark,
            lambda: draft.replace(
                saved.DECILE_TABLE, evaluation.decile_lift_table(ranking), "csv"
            ),
            lambda: draft.replace(saved.LIFT_SUMMARY, summary, "json"),
        )
    return models


def score_customers(
    spark: SparkSession, data_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score every customer with the saved model, and publish ``churn_predictions``."""
    models = Store(spark, model_path)
    customers = read_scoring_data(data_path, models)
    model, _ = run_concurrently(
        spark, lambda: saved.load_model(models), lambda: validate_primary_key(customers)
    )
    scores = model.score(customers).select(
        "customer_id", "churn_probability", "churn_risk_tier"
    )
    output = Store(spark, output_path)
    output.publish({PREDICTIONS: scores})
    return output.read(PREDICTIONS)


def explain_campaign(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    output_path: str,
    budget: float = CONTACT_BUDGET,
) -> DataFrame:
    """Publish the features that most raise each campaign customer's score under the saved model."""
    models = Store(spark, model_path)
    model = saved.load_model(models)
    customers = read_scoring_data(data_path, models)
    contributions = saved.load_leaf_contributions(models, model)
    output = Store(spark, output_path)
    output.publish(
        {REASON_CODES: reasons.reason_codes(customers, model, contributions, budget)}
    )
    return output.read(REASON_CODES)


def check_drift(
    spark: SparkSession, baseline_path: str, data_path: str, output_path: str
) -> DataFrame:
    """Publish each feature's drift from the training data, and log a warning on major drift."""
    baseline, spender_threshold = read_training_data(spark, baseline_path)
    output = Store(spark, output_path)
    output.publish(
        {
            DRIFT: feature_drift(
                baseline, read_engineered_features(spark, data_path, spender_threshold)
            )
        }
    )
    report = output.read(DRIFT)
    if drifted_features := [
        row.feature for row in report.filter("drift = 'major'").collect()
    ]:
        log.warning(
            "Major drift in %s; check the input or train again",
            ", ".join(drifted_features),
        )
    return report


def segment_customers(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    n_segments: int = N_SEGMENTS,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Cluster customers into labelled segments, and publish the model and ``customer_segments``."""
    # Segmentation does not use the high-spender flag, so skip the scan that computes its threshold.
    prepared_store = _find_prepared_store(spark, data_path)
    customers = (
        prepared_store.read(CURRENT_CUSTOMERS)
        if prepared_store
        else derive_features(read_customers(spark, data_path), spender_limit=None)
    )
    model, _ = run_concurrently(
        spark,
        lambda: fit_segments(customers, n_segments),
        lambda: validate_primary_key(customers),
    )
    models = Store(spark, model_path)
    save_segments(models, model, model.assign(customers), scored_at)
    return models.read(SEGMENTS)


def save_segments(
    models: Store,
    model: SegmentModel,
    segmented: DataFrame,
    scored_at: datetime | None = None,
) -> None:
    """Overwrite the store's segment model and its assignments in a single commit."""
    assignments = segmented.withColumn(
        "scored_at", timestamp_literal(scored_at or utc_now())
    )
    with models.update() as draft:
        saved.save_segment_model(draft, model)
        draft.replace(SEGMENTS, assignments.select(*TABLE_SCHEMAS[SEGMENTS]))


def segment_new_customers(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Assign a segment to each valid line of raw customer files, without refitting the saved model.

    The assignments are published together with the accepted and the quarantined lines.
    """
    model = saved.load_segment_model(Store(spark, model_path))
    output = Store(spark, output_path)
    with output.update() as draft:
        ingest_into(draft, input_path)
        segmented = model.assign(
            derive_features(draft.read(ACCEPTED), spender_limit=None)
        )
        centroid = typed_literal(model.centres, "array<array<double>>")[
            segmented["segment_id"]
        ]
        segment_cols = (
            "segment_id",
            "segment_label",
            "retention_tactic",
            centroid.alias("center"),
        )
        draft.replace(
            NEW_SEGMENTS,
            segmented.select(*LINE_KEY, "customer_id", *segment_cols, "distance"),
        )
    return output.read(NEW_SEGMENTS)


def _find_prepared_store(spark: SparkSession, data_path: str) -> Store | None:
    store = Store(spark, data_path)
    return store if not store.files.is_file() and CURRENT_CUSTOMERS in store else None
