"""Exact and approximate quantiles for columns of any size.

Spark's ``percentile`` collects every distinct value in one task. This module finds exact quantiles
by iterative histogram refinement instead: count the values in ordered buckets, select the bucket
containing the target rank, and subdivide it. Each pass is one scan with map-side aggregation for
all columns, and narrows the search range by a factor of a few thousand.
"""

import math
from bisect import insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import typed_literal, create_small_dataframe
from holdfast.operators.joins import union_by_name
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshaping import unpivot_features, explode_expressions

BUCKETS_PER_DOUBLING = 32
BUCKETS_PER_ZOOM = 8192

# Log-scale buckets need no known value range: a fixed number per power of two on each side of zero.
# The offset makes every logarithm positive, so the sign separates negative from positive values.
_BY_MAGNITUDE = f"""if(value = 0, 0,
    signum(value) * (floor(log2(abs(value)) * {BUCKETS_PER_DOUBLING}) + 1e6D))"""

# A rank error of 0.01%, one tenth of the tolerance guaranteed by the approximate reports.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class Distribution:
    """Summary statistics of a column's ``count`` non-null values; None if there are no values."""

    count: int = 0
    n_missing: int = 0
    quantile: float | None = None
    mean: float | None = None
    variance: float | None = None


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int
    mean: float
    variance: float


@dataclass
class _Histogram:
    buckets: list[_Bucket] = field(default_factory=list)
    n_missing: int = 0


class _RankSearch(NamedTuple):
    """Search state for the value at zero-based rank ``skip`` within ``bucket``."""

    column: str
    bucket: _Bucket
    skip: int


def describe_columns(
    df: DataFrame, columns: Sequence[str], share: float
) -> dict[str, Distribution]:
    """Compute each column's exact, linearly interpolated quantile, mean and population variance."""
    histograms = _build_histograms(df, columns, F.expr(_BY_MAGNITUDE))
    buckets_by_column = {
        name: hist.buckets for name, hist in zip(columns, histograms) if hist.buckets
    }
    null_counts = {name: hist.n_missing for name, hist in zip(columns, histograms)}
    positions = {
        name: (sum(bucket.size for bucket in buckets) - 1) * Fraction(str(share))
        for name, buckets in buckets_by_column.items()
    }
    searches = {
        (name, rank): _locate_rank(name, buckets_by_column[name], rank)
        for name, position in positions.items()
        for rank in (math.floor(position), math.ceil(position))
    }
    values = _resolve_searches(df, searches)
    distributions = {
        name: Distribution(n_missing=null_counts[name]) for name in columns
    }
    for name, position in positions.items():
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        quantile = (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )
        distributions[name] = _combine_bucket_stats(
            buckets_by_column[name], null_counts[name], quantile
        )
    return distributions


def describe_incremental(
    df: DataFrame, columns: Sequence[str], share: float, state: Mapping[str, Sequence]
) -> tuple[dict[str, Distribution], dict[str, Sequence]]:
    """Like ``describe_columns``, over this and all prior batches. Also return the next ``state``.

    The state keeps only the first-pass buckets, as plain numbers. Counts and moments are exact, and
    the quantile is accurate to its bucket (about 2% relative error), regardless of batch order.
    """
    distributions, new_state = {}, {}
    for name, hist in zip(
        columns, _build_histograms(df, columns, F.expr(_BY_MAGNITUDE))
    ):
        n_missing, prior_buckets = state.get(name, (0, ()))
        n_missing += hist.n_missing
        all_buckets = sorted([*hist.buckets, *map(_Bucket._make, prior_buckets)])
        buckets = [
            _merge_buckets(list(group))
            for _, group in groupby(all_buckets, _log_bucket_key)
        ]
        new_state[name], distributions[name] = (n_missing, buckets), Distribution(
            n_missing=n_missing
        )
        if buckets:
            rank = int(share * (sum(bucket.size for bucket in buckets) - 1))
            distributions[name] = _combine_bucket_stats(
                buckets, n_missing, _locate_rank(name, buckets, rank).bucket.mean
            )
    return distributions, new_state


def compute_grouped_medians(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and the exact ``median_value`` of ``value`` per group.

    Scales to any number of groups of any size.
    """
    frequencies = values.groupBy(*by, "value").agg(F.count("value").alias("n"))
    lower = "min(if(2 * running_n >= total_n, value, NULL))"
    upper = "min(if(2 * running_n > total_n, value, NULL))"
    return (
        with_running_totals(frequencies, ["n"], ["value"], by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("try_divide(sum(value * n), sum(n)) AS mean_value"),
            F.expr(f"({lower} + {upper}) / 2 AS median_value"),
        )
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in one pass with mergeable sketches, one row per column and percentile.

    Each column is a separate group, so the partial sketches are merged in parallel. A null
    placeholder row per column keeps its group in the output when the input is empty.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    placeholders = create_small_dataframe(
        df.sparkSession, zip(columns), {"feature": "string"}
    )
    return (
        union_by_name([unpivot_features(df, [], columns), placeholders])
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("found"),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("i", "percentile"))
        .selectExpr("feature", "percentile", "n_values", "found[i] AS estimate")
    )


def _as_double_sql(column: str) -> str:
    return f"double(`{column}`)"


def _build_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bucket: Column,
    condition: Column | str = "true",
) -> list[_Histogram]:
    """Collect each column's non-empty buckets, sorted. Each must be an interval of ``value``."""
    if not columns:
        return []
    bucket_stats = (
        explode_expressions(df, [], [_as_double_sql(name) for name in columns])
        .filter(condition)
        .groupBy("entry", bucket)
        .agg(
            F.min("value"),
            F.max("value"),
            F.count("*"),
            F.avg("value"),
            F.var_pop("value"),
        )
    )
    histograms = [_Histogram() for _ in columns]
    for column_index, _, *stats in bucket_stats.collect():
        current_bucket = _Bucket(*stats)
        if current_bucket.low is None:
            histograms[column_index].n_missing = current_bucket.size
        else:
            insort(histograms[column_index].buckets, current_bucket)
    return histograms


def _refine_histograms(
    df: DataFrame, spans: Sequence[tuple[str, _Bucket]]
) -> list[_Histogram]:
    """Split each (column, bucket) span into equal-width sub-buckets and recount its values."""
    span_index = F.expr("entry")
    value = F.expr("value")
    low = typed_literal([bucket.low for _, bucket in spans], "array<double>")[
        span_index
    ]
    high = typed_literal([bucket.high for _, bucket in spans], "array<double>")[
        span_index
    ]
    sub_bucket = F.floor((value - low) / (high - low) * BUCKETS_PER_ZOOM)
    return _build_histograms(
        df, [column for column, _ in spans], sub_bucket, value.between(low, high)
    )


def _locate_rank(column: str, buckets: Sequence[_Bucket], rank: int) -> _RankSearch:
    for bucket in buckets:
        if rank < bucket.size:
            return _RankSearch(column, bucket, rank)
        rank -= bucket.size
    raise RuntimeError(f"The values of {column} changed between two passes")


def _resolve_searches(
    df: DataFrame, searches: Mapping[tuple, _RankSearch]
) -> dict[tuple, float]:
    """Refine every search until its bucket contains a single distinct value."""
    searches = dict(searches)
    while pending := {
        key: s for key, s in searches.items() if s.bucket.low < s.bucket.high
    }:
        spans = list(dict.fromkeys((s.column, s.bucket) for s in pending.values()))
        refined = dict(zip(spans, _refine_histograms(df, spans)))
        for key, (column, bucket, rank) in pending.items():
            searches[key] = _locate_rank(column, refined[column, bucket].buckets, rank)
    return {key: search.bucket.low for key, search in searches.items()}


def _combine_bucket_stats(
    buckets: Sequence[_Bucket], n_missing: int, quantile: float
) -> Distribution:
    count = sum(bucket.size for bucket in buckets)
    if buckets[0].low == buckets[-1].high:
        return Distribution(count, n_missing, quantile, quantile, 0.0)
    mean = sum(bucket.size * bucket.mean for bucket in buckets) / count
    sum_of_squares = sum(
        b.size * (b.variance + (b.mean - mean) * (b.mean - mean)) for b in buckets
    )
    return Distribution(count, n_missing, quantile, mean, sum_of_squares / count)


def _log_bucket_key(bucket: _Bucket) -> tuple[bool, float] | None:
    log_magnitude = bucket.low and math.log2(abs(bucket.low))
    return (
        (bucket.low > 0, log_magnitude * BUCKETS_PER_DOUBLING // 1)
        if bucket.low
        else None
    )


def _merge_buckets(buckets: list[_Bucket]) -> _Bucket:
    combined = _combine_bucket_stats(buckets, 0, buckets[0].low)
    high = max(bucket.high for bucket in buckets)
    return _Bucket(
        buckets[0].low, high, combined.count, combined.mean, combined.variance
    )
