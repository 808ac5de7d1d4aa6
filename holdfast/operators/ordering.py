"""Exact global ranks, ntiles and running totals without a single-partition window.

Rows are range-partitioned on their full sort key, which also spreads tied scores or a skewed group
across many tasks. Each task then needs only the totals of the preceding partitions. Spark resamples
the range boundaries on every run, so the partitioned data is checkpointed before it is counted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import typed_literal
from holdfast.session import checkpoint

# The fraction of customers that a retention campaign can afford to contact.
CONTACT_BUDGET = 0.2

_CUTOFF_ACCURACY = 1_000


@dataclass(frozen=True)
class Ranking:
    """Rows sorted by their ``risk_rank``, which runs from 1 to ``size``."""

    rows: DataFrame
    size: int

    def tile(self, n_tiles: int = 10) -> Column:
        """Assign tiles like ``NTILE``: sizes differ by at most one, with larger tiles first."""
        base_size, n_large_tiles = divmod(self.size, n_tiles)
        rows_in_large_tiles = n_large_tiles * (base_size + 1)
        return F.expr(
            f"""int(1 + if(risk_rank <= {rows_in_large_tiles},
                           (risk_rank - 1) div {base_size + 1},
                           (risk_rank - 1 - {n_large_tiles}) div {max(base_size, 1)}))"""
        )

    def count_within(self, budget: float) -> int:
        return count_rows_in_budget(budget, self.size)


def count_rows_in_budget(budget: float, n_rows: int) -> int:
    """Return ``floor(budget * n_rows)`` without floating-point error, so 0.29 of 100 is 29."""
    if not 0 <= budget <= 1:
        raise ValueError(
            f"The contact budget must lie between 0 and 1, not at {budget}"
        )
    return int(n_rows * Fraction(str(budget)))


def risk_sort_order() -> list[Column]:
    """Return sort keys for highest risk first, nulls last, with a deterministic ID tie-breaker."""
    return [F.desc_nulls_last("churn_probability"), F.asc("customer_id")]


def rank_by_risk(scored: DataFrame) -> Ranking:
    """Rank all rows by ``risk_sort_order`` with one distributed sort.

    Sampling the range boundaries evaluates the input twice, so checkpoint expensive inputs first.
    """
    sorted_df = checkpoint(
        scored.orderBy(risk_sort_order()).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets, total_rows = {}, 0
    for partition_id, n_rows, first_row_id in sorted(partition_stats):
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += n_rows
    offset_lookup = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    rank = (
        sorted_df["_place"]
        + typed_literal(offset_lookup, "array<bigint>")[sorted_df["_range"]]
    )
    return Ranking(
        sorted_df.withColumn("risk_rank", rank).drop("_range", "_place"), total_rows
    )


def select_top_risk(scored: DataFrame, budget: float) -> DataFrame:
    """Return the exact top scored rows by ``risk_rank``, up to a ``budget`` fraction of all rows.

    Only rows at or above a cutoff score are sorted. The cutoff is an approximate percentile,
    lowered by more than the sketch's error bound so that no qualifying row is dropped.
    """
    cutoff_quantile = min(max(1 - budget - 3 / _CUTOFF_ACCURACY, 0.0), 1.0)
    score = F.coalesce("churn_probability", F.lit(-math.inf))
    approx_cutoff = F.percentile_approx(score, cutoff_quantile, _CUTOFF_ACCURACY)
    n_rows, cutoff = scored.agg(F.count("*"), approx_cutoff).collect()[0]
    max_rank = count_rows_in_budget(budget, n_rows)
    ranking = rank_by_risk(scored.filter(F.col("churn_probability") >= cutoff))
    return ranking.rows.filter(f"risk_rank <= {max_rank}")


def with_running_totals(
    df: DataFrame,
    count_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>`` (including the current row) and ``total_<c>`` per count column and group.

    ``order_by`` must be unique within a group.
    """
    partitioned = _partition_by_range(df, order_by, by)
    local_window = Window.partitionBy("_range", "_group")
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in count_cols:
        totals[f"running_{name}"] = F.sum(name).over(running_window) + F.zeroifnull(
            f"_before_{name}"
        )
        totals[f"total_{name}"] = F.sum(name).over(full_window) + F.zeroifnull(
            f"_elsewhere_{name}"
        )
    joined = partitioned.join(
        F.broadcast(_compute_partition_offsets(partitioned, count_cols)),
        ["_range", "_group"],
        "left",
    )
    return joined.select(
        *df.columns, *(total.alias(name) for name, total in totals.items())
    )


def compute_running_totals_by_step(
    steps: DataFrame, n_steps: int, count_cols: Sequence[str]
) -> DataFrame:
    """Like ``with_running_totals``, for at most one row per ``step`` from 1 to ``n_steps``.

    The input is small enough to collect into a single array. The output has one row per step, in
    order, with missing steps counted as 0.
    """
    dtypes = dict(steps.dtypes)

    def sum_if(name: str, condition: str) -> str:
        merge_fn = f"(total, s) -> total + if({condition}, ifnull(s.{name}, 0), 0)"
        return f"aggregate(steps, CAST(0 AS {dtypes[name]}), {merge_fn})"

    conditions = {"": "s.step = step", "running_": "s.step <= step", "total_": "true"}
    totals = [
        f"{sum_if(name, conditions[prefix])} AS {prefix}{name}"
        for name in count_cols
        for prefix in conditions
    ]
    return (
        steps.agg(F.collect_list(F.struct("step", *count_cols)).alias("steps"))
        .selectExpr("steps", f"explode(sequence(1, {n_steps})) AS step")
        .selectExpr("step", *totals)
    )


def with_previous_value(
    df: DataFrame, column: str, order_by: str, by: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, the lag of ``column`` within each group. It must have no nulls."""
    partitioned = _partition_by_range(df, [order_by], by)
    cross_partition_window = Window.partitionBy("_group").orderBy("_range")
    boundary_values = (
        partitioned.groupBy("_range", "_group")
        .agg(
            F.lag(F.max_by(column, order_by))
            .over(cross_partition_window)
            .alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    local_window = Window.partitionBy("_range", "_group").orderBy(order_by)
    previous = F.coalesce(F.lag(column).over(local_window), "_carried")
    joined = partitioned.join(
        F.broadcast(boundary_values), ["_range", "_group"], "left"
    )
    return joined.select(*df.columns, previous.alias(f"previous_{column}"))


def _partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Checkpoint with partition ID ``_range`` and ``_group``, a non-empty, null-safe struct key."""
    group_key = f"struct({', '.join(['0', *by])}) AS _group"
    partitioned = df.repartitionByRange(*by, *order_by)
    return checkpoint(
        partitioned.selectExpr("*", "spark_partition_id() AS _range", group_key)
    )


def _compute_partition_offsets(
    partitioned: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's totals in the preceding partitions and in all other partitions.

    Only a partition's first and last groups can cross its boundaries, so the result has at most
    two rows per shuffle partition, regardless of the number of groups.
    """
    subtotals = partitioned.groupBy("_range", "_group").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    window_prefix = (
        "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return subtotals.selectExpr(
        "_range",
        "_group",
        f"count(*) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _n_pieces",
        *(
            f"sum({name}) OVER ({window_prefix} 1 PRECEDING) AS _before_{name}"
            for name in count_cols
        ),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) - {name} AS _elsewhere_{name}"
            for name in count_cols
        ),
    ).filter("_n_pieces > 1")
