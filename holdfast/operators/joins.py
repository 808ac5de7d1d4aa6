"""Join helpers that handle data skew caused by hot keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 10_000
MAX_PUSHED_IDS = 1_000


def left_join_on_customer(customers: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join tables with at most one row per customer. All joins share one partitioning."""
    for table in tables:
        customers = customers.join(table, "customer_id", "left")
    return customers


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_join_rollups(rollups: Iterable[DataFrame]) -> DataFrame:
    """Full-join per-customer rollups whose only common column is ``customer_id``.

    Each metric comes from exactly one rollup, so ``max`` just collapses them into one row. This is
    a single hash aggregation on the existing partitioning, whereas joins would sort each input.
    """
    unioned = union_by_name(rollups)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name != "customer_id"
    ]
    return unioned.groupBy("customer_id").agg(*agg_exprs)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    shuffled_join: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` of scalars and numeric arrays with one row per key.

    The lookup is broadcast if its estimated size is small enough. Otherwise hot keys are salted by
    the SQL expression ``spread_by``, using ``salted_join`` or a custom ``shuffled_join`` with the
    same signature. ``how`` is ``inner`` or ``left``. Size estimation evaluates the lookup a second
    time, so checkpoint it first if it is expensive.
    """
    if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(on), how)
    return (shuffled_join or salted_join)(facts, lookup, list(on), spread_by, how)


def filter_to_batch_customers(
    existing: DataFrame, batch: DataFrame, spread_by: str
) -> DataFrame:
    """Return the rows of ``existing`` whose customer appears in ``batch``.

    A small set of ids is pushed down as a filter, so Parquet skips most of a sorted file and Spark
    skips the scan entirely if the set is empty. Larger sets fall back to ``lookup_join``.
    """
    batch_customers = batch.select("customer_id").distinct()
    customer_ids = [
        row.customer_id for row in batch_customers.limit(MAX_PUSHED_IDS + 1).collect()
    ]
    if len(customer_ids) <= MAX_PUSHED_IDS:
        return existing.filter(F.col("customer_id").isin(customer_ids))
    return lookup_join(existing, batch_customers, ["customer_id"], spread_by)


def _estimate_size_bytes(df: DataFrame) -> int:
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"ifnull(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"ifnull(16 + 8 * array_size(`{name}`), 0)")
    return df.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").collect()[0][0]


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], spread_by: str, how: str
) -> DataFrame:
    """Join with hot keys salted in proportion to their row counts and lookup rows replicated.

    A key outside the top ``MAX_SALTED_KEYS`` holds less than ``1 / MAX_SALTED_KEYS`` of the rows
    and is joined unsalted. Null keys never match, so they can take any salt. The salt also hashes
    the source partition id, which spreads exact duplicates and is stable across retries.
    """
    hot_keys = F.broadcast(
        facts.groupBy(*on)
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _pieces"))
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in on)
    salt_hash = f"xxhash64({spread_by}, spark_partition_id())"
    salted_facts = facts.join(hot_keys, on, "left").withColumn(
        "_salt",
        F.expr(
            f"if({has_null_key}, {salt_hash}, pmod({salt_hash}, ifnull(_pieces, 1)))"
        ),
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.expr("explode(sequence(0L, ifnull(_pieces, 1) - 1))")
    )
    return (
        salted_facts.drop("_pieces")
        .join(replicated_lookup.drop("_pieces"), [*on, "_salt"], how)
        .drop("_salt")
    )
