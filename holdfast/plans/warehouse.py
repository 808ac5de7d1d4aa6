"""Warehouse jobs: stakeholder reports, the campaign list and in-warehouse scoring."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import churn, saved
from holdfast.models.splits import holdout_split
from holdfast.models.validation import HORIZON_DAYS
from holdfast.operators import warehouse_reports as reports
from holdfast.operators.feature_base import (
    COUNT_COLUMNS,
    FEATURE_TABLES,
    SIGNAL_TABLES,
    VIEW_NAME,
    build_feature_base,
    legacy_feature_base,
    publish_view,
)
from holdfast.operators.features import derive_features, compute_high_spender_threshold
from holdfast.operators.ordering import CONTACT_BUDGET, rank_by_risk
from holdfast.operators.snapshots import SNAPSHOT_TABLES, build_labelled_snapshots
from holdfast.plans.manifest import build_manifest
from holdfast.plans.modelling import PREDICTIONS, SEGMENTS
from holdfast.schemas import TABLE_SCHEMAS
from holdfast.session import checkpoint, map_concurrently, run_concurrently
from holdfast.sources.store import Draft, Store
from holdfast.sources.tables import (
    create_placeholder,
    find_table,
    find_source_with_table,
    read_table,
    read_tables,
)

# Maps each output of the report job to the aggregate expression that counts its customers.
CUSTOMER_COUNT_EXPRS = {
    VIEW_NAME: "count(*)",
    "churn_by_segment_contract": "sum(total_customers)",
    "churn_by_risk_signal": "sum(n_customers)",
    "segment_summary": "sum(n_customers)",
    "decile_lift": "sum(n_customers)",
    "monthly_churn_trend": "sum(churned_customers)",
}

LEGACY_VIEW = "legacy_feature_base"
OVERFLOWING_COUNTS = "overflowing_counts"

log = logging.getLogger(__name__)


def run_reports(
    spark: SparkSession, source: str, target: str, as_of: date
) -> DataFrame:
    """Publish the feature base and five reports in one commit, and return an output manifest.

    The activity tables are scanned once; the view and reports read the materialized feature base.
    Predictions and segments already loaded into the target take precedence over the source's.
    """
    tables = read_tables(spark, source, *FEATURE_TABLES)
    predictions_source = (
        find_source_with_table(spark, PREDICTIONS, target, source) or source
    )
    tables[PREDICTIONS] = read_table(spark, predictions_source, PREDICTIONS)
    store = Store(spark, target)
    with store.update() as draft:
        segments_df, _ = run_concurrently(
            spark,
            lambda: _ensure_segments(draft, source),
            lambda: draft.replace(VIEW_NAME, build_feature_base(tables, as_of)),
        )
        base_df = draft.read(VIEW_NAME)
        builders = {
            "churn_by_segment_contract": lambda: reports.churn_by_segment_contract(
                base_df
            ),
            "churn_by_risk_signal": lambda: reports.churn_by_risk_signal(base_df),
            "segment_summary": lambda: reports.segment_summary(base_df, segments_df),
            "decile_lift": lambda: reports.decile_lift(base_df, tables[PREDICTIONS]),
            "monthly_churn_trend": lambda: reports.monthly_churn_trend(
                tables["customers"], tables["billing"]
            ),
        }
        map_concurrently(
            spark, lambda name: draft.replace(name, builders[name]()), builders
        )
    publish_view(base_df)
    return build_manifest(
        store,
        CUSTOMER_COUNT_EXPRS,
        lambda name, df: [f"ifnull({CUSTOMER_COUNT_EXPRS[name]}, 0) AS n_customers"],
    )


def rebuild_legacy_view(
    spark: SparkSession, source: str, target: str, as_of: date
) -> DataFrame:
    """Publish the legacy join-then-aggregate feature view for migration reconciliation.

    Counts that overflow 64 bits are null. The affected customers are also published as
    ``overflowing_counts``, and their number is logged as a warning.
    """
    store = Store(spark, target)
    tables = read_tables(spark, source, *FEATURE_TABLES)
    with store.update() as draft:
        draft.replace(LEGACY_VIEW, legacy_feature_base(tables, as_of))
        counts_df = draft.read(LEGACY_VIEW).select("customer_id", *COUNT_COLUMNS)
        draft.replace(
            OVERFLOWING_COUNTS,
            counts_df.filter(" OR ".join(f"{name} IS NULL" for name in COUNT_COLUMNS)),
        )
    if n_affected := store.read(OVERFLOWING_COUNTS).count():
        log.warning(
            "Counts of %d customers overflow: %s",
            n_affected,
            *store.folders(OVERFLOWING_COUNTS),
        )
    return store.read(LEGACY_VIEW)


def run_sql(spark: SparkSession, source: str, statement: str, as_of: date) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and the view ``churn_feature_base``."""
    optional_tables = map_concurrently(
        spark, lambda name: find_table(spark, source, name), TABLE_SCHEMAS
    )
    tables = {name: df for name, df in optional_tables.items() if df is not None}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if tables.keys() >= set(FEATURE_TABLES):
        publish_view(build_feature_base(tables, as_of))
    return spark.sql(statement)


def export_active_campaign(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    budget: float = CONTACT_BUDGET,
) -> DataFrame:
    """Publish the campaign list of active customers as CSV, ordered by contact priority."""
    tables = read_tables(
        spark, source, *SIGNAL_TABLES, "billing", PREDICTIONS, SEGMENTS
    )
    campaign_df = reports.active_customer_campaign(tables, as_of, budget)
    Store(spark, target).publish({"active_customer_campaign": campaign_df}, "csv")
    return campaign_df


def train_and_score(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    trees: churn.BoostedTrees = churn.BoostedTrees(),
) -> DataFrame:
    """Train on the feature base and publish the model, predictions and decile lift in one commit.

    Features and labels share the same as-of date, by which churned customers are already inactive,
    so target leakage inflates the lift. Use ``forecast_churn`` for forward-looking predictions.
    """
    store = Store(spark, target)
    with saved.updating(store) as draft:
        draft.replace(
            VIEW_NAME,
            build_feature_base(read_tables(spark, source, *FEATURE_TABLES), as_of),
        )
        base_df = draft.read(VIEW_NAME)
        high_spender_threshold = compute_high_spender_threshold(base_df)
        features_df = holdout_split(derive_features(base_df, high_spender_threshold))
        model = churn.train(
            features_df.filter("split = 'train'"), {churn.BOOSTED: trees}
        )

        def write_predictions() -> None:
            columns = ("customer_id", "split", "churned", "churn_probability")
            ranking = rank_by_risk(
                checkpoint(model.score(features_df).select(*columns))
            )
            decile = ranking.tile().alias("decile")
            draft.replace(PREDICTIONS, ranking.rows.select(*columns, decile))
            draft.replace(
                "decile_lift",
                reports.compute_lift_from_deciles(draft.read(PREDICTIONS), base_df),
            )

        run_concurrently(
            spark,
            write_predictions,
            lambda: saved.save_model(draft, model, high_spender_threshold),
        )
    publish_view(base_df)
    return store.read(PREDICTIONS)


def forecast_churn(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
    trees: churn.BoostedTrees = churn.BoostedTrees(),
) -> DataFrame:
    """Publish each active customer's churn probability within the horizon, along with the model.

    The model is trained on a snapshot from ``horizon_days`` before ``as_of``, labelled with churn
    since then, so training and inference share the same prediction task. No data after ``as_of``
    is used, so later sign-ups are excluded. An unknown sign-up date gets the median tenure.
    """
    if horizon_days < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon_days}")
    tables = read_tables(spark, source, *SNAPSHOT_TABLES)
    snapshot_dates = [as_of - timedelta(days=horizon_days), as_of]
    train_df, current_df = build_labelled_snapshots(
        tables, snapshot_dates, horizon_days, with_undated=True
    )
    model = churn.train(train_df, {churn.BOOSTED: trees})
    predictions_df = model.score(current_df).select(
        "customer_id", "churn_probability", "churn_risk_tier"
    )
    store = Store(spark, target)
    with saved.updating(store) as draft:
        draft.notes.update(
            forecast_as_of=str(as_of), forecast_horizon_days=horizon_days
        )
        run_concurrently(
            spark,
            lambda: draft.replace(PREDICTIONS, predictions_df),
            lambda: saved.save_model(draft, model, spender_limit=None),
        )
    return store.read(PREDICTIONS)


def _ensure_segments(draft: Draft, source: str) -> DataFrame:
    """Read the segment table from the target, falling back to the source, then to an empty one."""
    if segments_source := find_source_with_table(
        draft.spark, SEGMENTS, draft.path, source
    ):
        return read_table(draft.spark, segments_source, SEGMENTS)
    if SEGMENTS not in draft:
        create_placeholder(draft, SEGMENTS)
    return draft.read(SEGMENTS)
