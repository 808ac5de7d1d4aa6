"""Model promotion: replace the stored scores only if a candidate model is significantly better."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.literals import double_literal_sql, create_small_dataframe
from holdfast.models import churn, saved
from holdfast.models.splits import holdout_split
from holdfast.operators.audit import validate_primary_key
from holdfast.operators.joins import left_join_on_customer
from holdfast.operators.uncertainty import compare_aucs
from holdfast.plans.modelling import PREDICTIONS, read_scoring_data, train_models
from holdfast.schemas import TABLE_SCHEMAS
from holdfast.sources.store import Store
from holdfast.sources.tables import find_source_with_table, read_table

COMPARISON = "promotion_comparison"
DECISIONS = "promotion_decisions"

# Critical z-value for a one-sided test at the 2.5% significance level.
MIN_STANDARD_ERRORS = 1.96

_METRIC_COLUMNS = ("stored_auc", "new_auc", "std_error")
_DECISION_SCHEMA = {
    "version": "bigint",
    **dict.fromkeys(_METRIC_COLUMNS, "double"),
    "promoted": "boolean",
}

log = logging.getLogger(__name__)


def promote_if_better(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    source: str,
    target: str,
    trees: churn.BoostedTrees = churn.BoostedTrees(),
) -> DataFrame:
    """Train and save a candidate model, and upsert its scores if it is significantly better.

    New and stored scores are compared by ROC AUC on the holdout customers who have a stored score.
    The target's ``churn_predictions`` is initialized from the source and changes only on promotion;
    customers outside the extract keep their scores. The comparison and the decision are published
    in the same commit.

    Returns the stored, new and currently effective scores of every customer in the extract, along
    with the decision.
    """
    table_source = find_source_with_table(spark, PREDICTIONS, target, source) or source
    stored_scores = read_table(spark, table_source, PREDICTIONS)
    train_models(spark, data_path, model_path, {churn.BOOSTED: trees})
    store = Store(spark, target)
    with store.update() as draft:
        draft.replace(
            COMPARISON,
            _join_new_and_stored_scores(
                Store(spark, model_path), data_path, stored_scores
            ),
        )
        comparison = draft.read(COMPARISON)
        aucs = compare_aucs(
            comparison.filter("compared"), "stored_probability", "new_probability"
        )
        promoted = None not in aucs and (
            aucs.second - aucs.first > MIN_STANDARD_ERRORS * aucs.std_error
        )
        if promoted:
            new_scores = comparison.select("customer_id", "new_probability").toDF(
                *TABLE_SCHEMAS[PREDICTIONS]
            )
            draft.replace(
                PREDICTIONS,
                new_scores.union(
                    stored_scores.join(new_scores, "customer_id", "left_anti")
                ),
            )
        elif table_source != target:
            draft.replace(PREDICTIONS, stored_scores)
        decision = (draft.current().number, *aucs, promoted)
        draft.append(
            DECISIONS, create_small_dataframe(spark, [decision], _DECISION_SCHEMA)
        )
    log.info("%s the candidate: %s", "Promoted" if promoted else "Turned down", aucs)
    return left_join_on_customer(
        comparison, read_table(spark, target, PREDICTIONS)
    ).selectExpr(
        "* EXCEPT (churned)",
        *(
            f"{double_literal_sql(value)} AS {name}"
            for name, value in zip(_METRIC_COLUMNS, aucs)
        ),
        f"{promoted} AS promoted",
    )


def _join_new_and_stored_scores(
    models: Store, data_path: str, stored_scores: DataFrame
) -> DataFrame:
    customers = read_scoring_data(data_path, models)
    validate_primary_key(customers)
    scored = saved.load_model(models).score(customers)
    new_scores = scored.selectExpr(
        "customer_id", "churned", "churn_probability AS new_probability"
    )
    splits = holdout_split(customers).select("customer_id", "split")
    return left_join_on_customer(new_scores, splits, stored_scores).selectExpr(
        "customer_id",
        "churned",
        "split <=> 'test' AND churn_probability IS NOT NULL AS compared",
        "churn_probability AS stored_probability",
        "new_probability",
    )
