"""Holdout splits and folds by customer id hash, stable across runs and as the data grows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_FRACTION = 0.2

_RESOLUTION = 1_000_000


def filter_labelled(customers: DataFrame) -> DataFrame:
    """Keep the customers whose churn label is 0 or 1."""
    return customers.filter("churned IN (0, 1)")


def holdout_split(
    customers: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Keep the labelled customers and add ``split``, either ``train`` or ``test``."""
    hash_bucket = f"pmod(xxhash64(customer_id, 'holdout'), {_RESOLUTION})"
    is_held_out = f"{hash_bucket} < {round(test_fraction * _RESOLUTION)}"
    return filter_labelled(customers).withColumn(
        "split", F.expr(f"if({is_held_out}, 'test', 'train')")
    )


def with_folds(customers: DataFrame, n_folds: int) -> DataFrame:
    """Keep the labelled customers and add a 1-based ``fold`` number."""
    fold = F.expr(f"int(pmod(xxhash64(customer_id, 'fold'), {n_folds}) + 1)")
    return filter_labelled(customers).withColumn("fold", fold)
