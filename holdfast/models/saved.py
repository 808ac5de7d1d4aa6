"""Saving and loading fitted models. A preprocessor and its classifiers are published together."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel

from holdfast.models.churn import BOOSTED, ChurnModel
from holdfast.models.preprocessing import FittedPreprocessor
from holdfast.models.reasons import LeafCredits
from holdfast.models.segments import SegmentModel
from holdfast.session import map_concurrently, run_concurrently
from holdfast.sources.files import Files
from holdfast.sources.fixed_files import FixedFiles
from holdfast.sources.store import Draft, Store

PREPROCESSOR = "preprocessor"
SEGMENT_MODEL = "segment_model"
FEATURE_IMPORTANCE = "feature_importance"
DECILE_TABLE = "decile_lift_table"
LIFT_SUMMARY = "retention_lift"
HOLDOUT_AUCS = "held_out_roc_areas"
RESULT_DATASETS = (FEATURE_IMPORTANCE, DECILE_TABLE, LIFT_SUMMARY)

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (GBTClassificationModel, LogisticRegressionModel)
}


@contextmanager
def updating(models: Store) -> Iterator[Draft]:
    """Update a model store, then refresh the fixed-path copies of its ``RESULT_DATASETS``."""
    before = models.current().datasets
    with models.update() as draft:
        yield draft
    after = models.current().datasets
    changed = [
        name
        for name in RESULT_DATASETS
        if name in after and after[name] != before.get(name)
    ]
    FixedFiles(models.spark, models.path).publish(
        {name: partial(models.read, name) for name in changed},
        withdrawn=[name for name in RESULT_DATASETS if name not in after],
        as_json=[LIFT_SUMMARY],
    )


def save_model(draft: Draft, model: ChurnModel, spender_limit: float | None) -> None:
    """Replace the saved model and its feature importances, and drop the old evaluation results.

    ``spender_limit`` is stored so that scoring uses the same feature engineering as training.
    """
    spark = draft.spark
    draft.retire(*draft.notes.get("classifiers", ()))
    draft.retire(*RESULT_DATASETS)
    draft.notes.pop(HOLDOUT_AUCS, None)
    stages = {PREPROCESSOR: model.preprocessor, **model.classifiers}
    writes = [
        partial(stage.write().session(spark).save, draft.folder(name))
        for name, stage in stages.items()
    ]
    if BOOSTED in stages:
        importances = model.feature_importance(spark)
        writes.append(partial(draft.replace, FEATURE_IMPORTANCE, importances, "csv"))
    run_concurrently(spark, *writes)
    draft.notes.update(
        classifiers={
            name: type(classifier).__name__
            for name, classifier in model.classifiers.items()
        },
        fitted_columns=model.preprocessor.features,
        model_spender_limit=spender_limit,
    )


def load_model(store: Store, *names: str) -> ChurnModel:
    """Load the preprocessor and the named classifiers (the boosted classifier by default)."""
    paths = {
        name: store.folders(name)[0] for name in (*(names or [BOOSTED]), PREPROCESSOR)
    }
    classes = {
        name: _MODEL_CLASSES[class_name]
        for name, class_name in store.notes["classifiers"].items()
    }
    classes[PREPROCESSOR] = FittedPreprocessor
    spark = store.spark
    stages = map_concurrently(
        spark, lambda n: classes[n].read().session(spark).load(paths[n]), paths
    )
    return ChurnModel(stages.pop(PREPROCESSOR), stages)


def load_preprocessor(store: Store) -> FittedPreprocessor:
    return (
        FittedPreprocessor.read()
        .session(store.spark)
        .load(store.folders(PREPROCESSOR)[0])
    )


def load_spender_limit(store: Store) -> float | None:
    """Return the high-spender threshold used to build the saved model's training features."""
    store.dataset(PREPROCESSOR)
    return store.notes["model_spender_limit"]


def load_leaf_contributions(store: Store, model: ChurnModel) -> LeafCredits:
    return LeafCredits.of(
        model, store.spark.read.parquet(f"{store.folders(BOOSTED)[0]}/data")
    )


def save_segment_model(draft: Draft, model: SegmentModel) -> None:
    files = Files(draft.spark, draft.folder(SEGMENT_MODEL))
    files.create_text("model.json", json.dumps(asdict(model)))


def load_segment_model(store: Store) -> SegmentModel:
    files = Files(store.spark, store.folders(SEGMENT_MODEL)[0])
    return SegmentModel.from_dict(json.loads(files.read_text("model.json")))
