"""End-to-end pipeline from raw CSV files to the dashboard exports, run in resumable stages."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.churn import BoostedTrees
from holdfast.operators.joins import union_by_name
from holdfast.operators.ordering import CONTACT_BUDGET
from holdfast.plans import dashboard, ingestion, modelling
from holdfast.plans.manifest import build_manifest
from holdfast.sources.fixed_files import FixedFiles
from holdfast.sources.store import Store

STAGES = ("prepare", "train", "lift", "export")
OUTPUTS = (ingestion.PREPARED, ingestion.REJECTED, *dashboard.REPORTS)

log = logging.getLogger(__name__)


def run_everything(
    spark: SparkSession,
    input_path: str,
    work_path: str,
    budget: float = CONTACT_BUDGET,
    stages: Collection[str] = STAGES,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Run the requested ``stages`` that are not yet complete, and return each output's row count.

    Stages exchange data only through the store at ``work_path``. A stage is complete once its
    outputs are published, until its inputs change: changed input files invalidate every stage, and
    a changed setting invalidates the stage that uses it and all downstream stages.
    """
    store = Store(spark, work_path)
    stage_runners = {
        "prepare": lambda: ingestion.prepare_customer_files(
            spark, input_path, work_path
        ),
        "train": lambda: modelling.train_and_compare(
            spark, work_path, work_path, trees
        ),
        "lift": lambda: modelling.measure_lift(spark, work_path, work_path, budget),
        "export": lambda: dashboard.export_dashboards(
            spark, work_path, model_path=work_path, export_path=work_path, budget=budget
        ),
    }
    stage_inputs = {
        "prepare": _fingerprint_input(spark, input_path),
        "train": trees,
        "lift": budget,
    }
    stage_keys = [f"{stage}:{stage_inputs.get(stage, '')}" for stage in STAGES]
    for index, stage in enumerate(STAGES):
        completed_keys = store.notes.get("finished_stages", [])
        if (
            stage not in stages
            or completed_keys[: index + 1] == stage_keys[: index + 1]
        ):
            log.info("Not running the stage %s", stage)
            continue
        if completed_keys[:index] != stage_keys[:index]:
            raise ValueError(
                f"The stages before {stage} have not been run on these inputs"
            )
        if len(completed_keys) > index:
            store.note(finished_stages=stage_keys[:index])
        stage_runners[stage]()
        store.note(finished_stages=stage_keys[: index + 1])
    manifest = union_by_name(
        build_manifest(sink, names)
        for sink in (store, FixedFiles(spark, work_path))
        if (names := [name for name in OUTPUTS if name in sink])
    )
    return manifest.withColumnRenamed("report", "output_name")


def _fingerprint_input(spark: SparkSession, path: str) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()[0][0]
