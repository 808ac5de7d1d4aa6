"""Tests that multi-pass queries return the same rows when executors are lost between passes."""

import pytest

from holdfast.queries import (
    exploration,
    exploration_sql,
    loading,
    loading_sql,
    modelling,
    scores,
    scores_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_rows, connect_duckdb


def simulate_executor_loss(spark) -> None:
    """Drop the executors' shuffle outputs and cached partitions."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_with_executor_loss(spark, query, source):
    """Run a query, simulating executor loss after every collect or checkpoint."""
    dataframe_cls = type(spark.range(0))
    simulated_losses = []

    def inject_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulated_losses.append(simulate_executor_loss(spark))
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("collect", "checkpoint"):
            patch.setattr(
                dataframe_cls,
                method_name,
                inject_executor_loss(getattr(dataframe_cls, method_name)),
            )
        result_df = query(spark, source)
    assert simulated_losses
    return result_df


@pytest.mark.parametrize(
    "query, statements",
    [
        (scores.assign_deciles, scores_sql),
        (scores.roc_curve, scores_sql),
        (scores.model_quality_by_segment, scores_sql),
        (exploration.segment_profiles, exploration_sql),
        (warehouse.active_customer_campaign, warehouse_sql),
        (loading.load_and_prepare, loading_sql),
    ],
)
def test_results_match_sql_after_executor_loss(spark, source, query, statements):
    expected = connect_duckdb(source).sql(getattr(statements, query.__name__.upper()))
    assert_same_rows(run_with_executor_loss(spark, query, source), expected)


def test_iterative_clustering_is_unaffected_by_executor_loss(spark, awkward_source):
    assert_same_rows(
        run_with_executor_loss(spark, modelling.segment_refresh, awkward_source),
        modelling.segment_refresh(spark, awkward_source),
    )
