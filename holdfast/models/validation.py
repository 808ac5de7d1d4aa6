"""Out-of-sample evaluation of churn models: holdout, cross-validation and backtesting."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame

from holdfast.functions.literals import create_small_dataframe
from holdfast.models.churn import (
    BoostedTrees,
    Candidates,
    ChurnModel,
    LogisticConfig,
    train,
)
from holdfast.models.splits import holdout_split, with_folds
from holdfast.operators.evaluation import auc_roc
from holdfast.operators.feature_base import Tables
from holdfast.operators.joins import union_by_name
from holdfast.operators.snapshots import build_labelled_snapshots
from holdfast.session import map_concurrently

HORIZON_DAYS = 60

CANDIDATES: Candidates = {
    "logistic": LogisticConfig(),
    "boosted_depth_3": BoostedTrees(depth=3),
    "boosted_depth_5": BoostedTrees(depth=5),
}

_FOLD_REPORT_SCHEMA = {
    "candidate": "string",
    "fold": "int",
    "n_test": "bigint",
    "n_churners": "bigint",
    "auc": "double",
    "mean_auc": "double",
    "is_best": "boolean",
}


def auc_by_model(
    scored_df: DataFrame, names: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC of each ``<name>_probability`` column, keyed by ``candidate``."""
    stack_args = [f"'{name}', `{name}_probability`" for name in names]
    unpivot_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (candidate, churn_probability)"
    return auc_roc(
        scored_df.selectExpr("churned", *by, unpivot_sql), ["candidate", *by]
    )


def train_with_holdout(
    customers: DataFrame, candidates: Candidates
) -> tuple[ChurnModel, DataFrame]:
    """Fit on the training split, and score all labelled customers with every candidate."""
    split_df = holdout_split(customers)
    model = train(split_df.filter("split = 'train'"), candidates)
    score_columns = [f"{name}_probability" for name in candidates]
    return model, model.probabilities(split_df).select(
        "customer_id", "split", "churned", *score_columns
    )


def compute_holdout_aucs(
    scored_df: DataFrame, candidates: Candidates
) -> dict[str, float | None]:
    """Return each candidate's ROC AUC on the test split, or None if either class is absent."""
    auc_rows = auc_by_model(scored_df.filter("split = 'test'"), candidates).collect()
    return dict.fromkeys(candidates) | {row.candidate: row.auc for row in auc_rows}


def cross_validate(
    customers: DataFrame, candidates: Candidates = CANDIDATES, n_folds: int = 3
) -> DataFrame:
    """Compute the ROC AUC per candidate and fold, and flag the candidate with the best mean.

    The preprocessor is refitted per fold to prevent data leakage. The default boosted candidates
    differ only in tree depth.
    """
    folds_df = with_folds(customers, n_folds)

    def score_fold(fold: int) -> DataFrame:
        model = train(folds_df.filter(f"fold <> {fold}"), candidates)
        return model.probabilities(folds_df.filter(f"fold = {fold}"))

    scored_df = union_by_name(
        map_concurrently(
            customers.sparkSession, score_fold, range(1, n_folds + 1)
        ).values()
    )
    fold_auc_rows = sorted(auc_by_model(scored_df, candidates, ["fold"]).collect())
    aucs_by_candidate = defaultdict(list)
    for row in fold_auc_rows:
        if row.auc is not None:
            aucs_by_candidate[row.candidate].append(row.auc)
    mean_aucs = {name: fmean(aucs) for name, aucs in aucs_by_candidate.items()}
    best_candidate = max(mean_aucs, key=mean_aucs.get, default=None)
    report_rows = [
        (
            name,
            fold,
            n_churners + n_active,
            n_churners,
            auc,
            mean_aucs.get(name),
            name == best_candidate,
        )
        for name, fold, n_churners, n_active, auc in fold_auc_rows
    ]
    return create_small_dataframe(
        customers.sparkSession, report_rows, _FOLD_REPORT_SCHEMA
    )


def backtest(
    tables: Tables,
    train_date: date,
    test_date: date,
    horizon_days: int = HORIZON_DAYS,
    classifier: BoostedTrees | LogisticConfig = LogisticConfig(),
) -> DataFrame:
    """Train on churn within the horizon after ``train_date``; score the ``test_date`` snapshot."""
    if (test_date - train_date).days < horizon_days:
        raise ValueError("The training labels must be known by the test date")
    train_df, test_df = build_labelled_snapshots(
        tables, [train_date, test_date], horizon_days
    )
    scored_df = train(train_df, {"backtest": classifier}).score(test_df, "backtest")
    return scored_df.selectExpr(
        "customer_id", f"churned AS churns_in_{horizon_days}d", "churn_probability"
    )
