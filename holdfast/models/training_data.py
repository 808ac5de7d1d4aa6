"""Partitioning and checkpointing of training data for iterative algorithms."""

import math

from pyspark.sql import DataFrame

from holdfast.session import checkpoint

SEED = 42

# Partition size and count both grow with the row count, until the size reaches the maximum.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 1_000_000


def checkpoint_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition customer rows evenly, drop ``customer_id`` and checkpoint the result.

    Every iteration waits for its slowest task and incurs per-task overhead, so one upfront shuffle
    is quickly amortized. MLlib's seeded sampling depends on partitioning, so partition count and
    row order are determined by the data alone, not the file layout or cluster. If an executor is
    lost, its cached training partitions are reloaded from the checkpoint.
    """
    n_partitions = max(
        1,
        math.isqrt(n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    repartitioned_df = df.repartition(n_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    return checkpoint(repartitioned_df.drop("customer_id"))
