"""CSV exports for the dashboards and the outreach team, written to fixed paths."""

import logging
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import saved
from holdfast.models.segments import N_SEGMENTS, SegmentModel, fit_segments
from holdfast.operators import dashboards
from holdfast.operators.joins import left_join_on_customer, union_by_name
from holdfast.operators.ordering import CONTACT_BUDGET, Ranking
from holdfast.plans import modelling
from holdfast.plans.modelling import PREDICTIONS, SEGMENTS
from holdfast.session import materialize, map_concurrently, run_concurrently
from holdfast.sources.fixed_files import FixedFiles
from holdfast.sources.store import CSV_DIALECT, READ_OPTIONS, Store
from holdfast.sources.tables import read_tables
from holdfast.sources.text_lines import with_line_numbers

OVERVIEW = "01_executive_overview"
SEGMENT_CHURN = "02_segment_churn_analysis"
BEHAVIOURAL_SEGMENTS = "03_kmeans_segments"
TOP_FEATURES = "04_feature_importance"
DECILES = "05_decile_lift"
CAMPAIGN = "06_retention_campaign_list"
COHORTS = "07_churn_drivers"
REPORTS = (
    OVERVIEW,
    SEGMENT_CHURN,
    BEHAVIOURAL_SEGMENTS,
    TOP_FEATURES,
    DECILES,
    CAMPAIGN,
    COHORTS,
)

_SAVED_INPUTS = {TOP_FEATURES: saved.FEATURE_IMPORTANCE, DECILES: saved.DECILE_TABLE}
_REPORTED_COLUMNS = (
    "customer_id",
    "customer_segment",
    "contract_type",
    "monthly_charges",
    "tenure_months",
    "churned",
    "churn_probability",
    "segment_id",
    "segment_label",
    "retention_tactic",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """An extract's customers, segment model and scores, all independent of the contact budget."""

    customers: DataFrame
    segments: SegmentModel
    scored: DataFrame

    @cached_property
    def held_out(self) -> Ranking:
        return modelling.rank_holdout(self.scored)


def score_and_segment(
    data_path: str, models: Store, n_segments: int = N_SEGMENTS
) -> ScoringResult:
    """Cluster all customers and score them with the saved model."""
    customers = modelling.read_scoring_data(data_path, models)
    churn_model, segment_model = run_concurrently(
        models.spark,
        lambda: saved.load_model(models),
        lambda: fit_segments(customers, n_segments),
    )
    segmented = segment_model.assign(churn_model.score(customers))
    return ScoringResult(
        customers,
        segment_model,
        materialize(segmented.select(*_REPORTED_COLUMNS), "scored"),
    )


def export_dashboards(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    export_path: str,
    budget: float = CONTACT_BUDGET,
    n_segments: int = N_SEGMENTS,
    *,
    scoring: ScoringResult | None = None,
) -> FixedFiles:
    """Score and segment all customers once, and overwrite the seven CSV reports in ``export_path``.

    The two reports built from saved model results are skipped if those results are missing. The
    segment model and its assignments are saved to the model directory, as in the ``segment`` job.
    Python callers can pass ``scoring`` to reuse a ``score_and_segment`` result for the same data
    and model.
    """
    models = Store(spark, model_path)
    exports = FixedFiles(spark, export_path)
    scoring = scoring or score_and_segment(data_path, models, n_segments)
    customers = scoring.customers
    segment_model = scoring.segments
    scored = scoring.scored
    builders = {
        OVERVIEW: lambda: dashboards.executive_overview(scored),
        SEGMENT_CHURN: lambda: dashboards.analyze_churn_by_segment(scored),
        BEHAVIOURAL_SEGMENTS: lambda: dashboards.build_segment_report(scored),
        TOP_FEATURES: lambda: dashboards.get_top_features(
            models.read(saved.FEATURE_IMPORTANCE)
        ),
        DECILES: lambda: models.read(saved.DECILE_TABLE).orderBy("decile"),
        CAMPAIGN: lambda: dashboards.build_campaign_list(scored, budget),
        COHORTS: lambda: dashboards.compute_churn_drivers(customers),
    }
    for report, dependency in _SAVED_INPUTS.items():
        if dependency not in models:
            log.warning(
                "Skipping %s, as %s holds no %s", report, model_path, dependency
            )
            del builders[report]
    run_concurrently(
        spark,
        lambda: modelling.save_segments(models, segment_model, scored),
        lambda: exports.publish(
            builders, withdrawn=REPORTS - builders.keys(), in_parts=[CAMPAIGN]
        ),
    )
    return exports


def publish_dashboards(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    export_path: str,
    budget: float = CONTACT_BUDGET,
    *,
    scoring: ScoringResult | None = None,
) -> FixedFiles:
    """Refresh all dashboard inputs for one budget: the model's lift and the seven reports.

    Both are derived from the same ``scoring``. To publish several budgets for the same data and
    model from Python, compute it once with ``score_and_segment`` and pass it to each call.
    """
    models = modelling.train_if_missing(spark, data_path, model_path)
    scoring = scoring or score_and_segment(data_path, models)
    modelling.measure_lift(
        spark, data_path, model_path, budget, ranking=scoring.held_out
    )
    return export_dashboards(
        spark, data_path, model_path, export_path, budget, scoring=scoring
    )


def inspect_published(
    spark: SparkSession, model_path: str, export_path: str
) -> DataFrame:
    """Return each output's header and row count, reading it by fixed path as a dashboard would."""
    paths = {"exports": export_path, "models": model_path}

    def inspect_output(folder: str, name: str) -> DataFrame:
        file_format = "json" if name == saved.LIFT_SUMMARY else "csv"
        file_name = f"{name}.{file_format}"
        options = READ_OPTIONS.get(file_format, {})
        df = spark.read.load(f"{paths[folder]}/{file_name}", file_format, **options)
        header = ",".join(df.columns) if file_format == "csv" else None
        metadata_cols = (
            F.lit(value).cast("string") for value in (folder, file_name, header)
        )
        return df.select(*metadata_cols, F.count("*")).toDF(
            "folder", "file_name", "header", "n_rows"
        )

    outputs = [
        *product(["exports"], REPORTS),
        *product(["models"], saved.RESULT_DATASETS),
    ]
    return union_by_name(
        map_concurrently(
            spark, lambda output: inspect_output(*output), outputs
        ).values()
    )


def export_campaign(
    spark: SparkSession, source: str, export_path: str, budget: float = CONTACT_BUDGET
) -> DataFrame:
    """Publish only the campaign list, using the scores and segments stored in the warehouse."""
    tables = read_tables(spark, source, "customer_records", PREDICTIONS, SEGMENTS)
    campaign = dashboards.build_campaign_list(
        left_join_on_customer(*tables.values()), budget
    )
    FixedFiles(spark, export_path).publish(
        {CAMPAIGN: lambda: campaign}, in_parts=[CAMPAIGN]
    )
    return campaign


def read_exported_lines(exports: FixedFiles) -> DataFrame:
    """Read the reports back as ``report, row_no, csv_line``, one row per record."""
    records = union_by_name(
        exports.read(name).select(
            F.lit(name).alias("file_name"),
            F.col("_metadata.file_name").alias("split_start"),
            F.to_csv(F.struct("*"), CSV_DIALECT).alias("line_text"),
        )
        for name in REPORTS
        if name in exports
    )
    return with_line_numbers(records).toDF("report", "row_no", "csv_line")
