"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, so keep generated code within the limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming and iterative jobs generate identical code; these let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB to keep per-customer streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 9
MAX_OPEN_FILES_PER_TASK = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/holdfast-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory so they survive executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so reads of wide data benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so tasks writing few partitions skip the sort."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, MAX_OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to keep the cluster utilized."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
