"""Median imputation and standardization of numeric features.

MLlib's ``Imputer`` approximates the median and its ``StandardScaler`` uses the sample standard
deviation. This module uses the exact median and the population standard deviation, and computes
both from the same scans.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double_literal_sql
from holdfast.operators.quantiles import Distribution, describe_columns


class Scale(NamedTuple):
    """Parameters to impute nulls with ``fill``, then scale as ``(value - center) / spread``."""

    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    @classmethod
    def of(cls, stats: Distribution) -> "Scale":
        """Derive the imputed column's mean and standard deviation from its non-null statistics."""
        if not stats.count:
            return cls()
        null_fraction = stats.n_missing / (stats.count + stats.n_missing)
        offset = stats.quantile - stats.mean
        variance = (1 - null_fraction) * (
            stats.variance + null_fraction * offset * offset
        )
        center = stats.mean + null_fraction * offset
        return cls(stats.quantile, center, math.sqrt(variance) or 1.0)

    def sql(self, column: str) -> str:
        """Build SQL to standardize a column. Imputing last lets Spark infer it is non-nullable."""
        scaled_sql = f"(double(`{column}`) - {double_literal_sql(self.center)}) / {double_literal_sql(self.spread)}"
        return f"ifnull({scaled_sql}, {double_literal_sql((self.fill - self.center) / self.spread)})"


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit each column's scaling parameters. A constant or all-null column standardizes to 0."""
    return fit_scales_with_count(df, columns)[0]


def fit_scales_with_count(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, Scale], int]:
    """Like ``fit_scales``, but also return the row count obtained from the same scans."""
    column_stats = describe_columns(df, columns, 0.5)
    row_counts = [stats.count + stats.n_missing for stats in column_stats.values()] or [
        df.count()
    ]
    return {name: Scale.of(stats) for name, stats in column_stats.items()}, row_counts[
        0
    ]


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast to double and replace nulls with the exact median. An all-null column stays null."""
    column_stats = describe_columns(df, columns, 0.5)
    return df.withColumns(
        {
            name: F.expr(
                f"ifnull(double(`{name}`), {double_literal_sql(stats.quantile)})"
            )
            for name, stats in column_stats.items()
        }
    )
