"""Exploratory data analysis of a customer extract, producing the source tables for its charts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.saved import DECILE_TABLE, LIFT_SUMMARY
from holdfast.operators import profiling
from holdfast.plans.manifest import build_manifest
from holdfast.sources.store import Store
from holdfast.sources.tables import read_customers

ANALYSES = {
    "dataset_overview": profiling.dataset_overview,
    "missing_values": profiling.missing_values,
    "churn_rate_by_category": profiling.churn_rate_by,
    "class_histograms": profiling.class_histograms,
    "correlation_matrix": profiling.correlation_matrix,
    "label_correlations": profiling.label_correlations,
    "signal_analysis": profiling.signal_analysis,
}

log = logging.getLogger(__name__)


def explore(
    spark: SparkSession, data_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Publish the analysis tables and any saved lift results, and return their manifest."""
    customers = read_customers(spark, data_path)
    tables = {name: analyse(customers) for name, analyse in ANALYSES.items()}
    models = Store(spark, model_path)
    output = Store(spark, output_path)
    for name in (LIFT_SUMMARY, DECILE_TABLE):
        if name in models:
            tables[f"model_{name}"] = models.read(name)
        else:
            log.warning(
                "%s holds no %s; measure the lift first to include it", model_path, name
            )
    with output.update() as draft:
        draft.retire(f"model_{LIFT_SUMMARY}", f"model_{DECILE_TABLE}")
        draft.replace_all(tables)
    return build_manifest(
        output, tables, lambda name, df: [f"{len(df.columns)} AS n_columns"]
    )
