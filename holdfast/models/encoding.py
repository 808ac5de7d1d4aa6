"""Mode imputation and ordinal encoding: sorted categories are indexed from 0, unseen ones as -1."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import typed_literal
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import with_running_totals
from holdfast.session import materialize

UNSEEN = -1
MAX_INLINE_VALUES = 1_000
MAX_INLINE_BYTES = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """The mode and sorted distinct values of each categorical column.

    With at most ``MAX_INLINE_VALUES`` values in total, each at most ``MAX_INLINE_BYTES`` long,
    ``values`` holds Python lists and encoding uses a column expression. Otherwise it is a lookup
    table of ``feature, category, code`` and encoding uses a join.
    """

    modes: dict[str, str | None]
    values: dict[str, list[str]] | DataFrame

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace nulls with each column's mode."""
        return df.withColumns(
            {name: F.coalesce(name, F.lit(mode)) for name, mode in self.modes.items()}
        )

    def encode(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Impute nulls and write each column's ordinal code to ``<prefix><name>``."""
        if isinstance(self.values, DataFrame):
            for name in self.modes:
                df = self._encode_by_join(df, name, prefix + name)
            return df
        codes = {}
        for name, mode in self.modes.items():
            categories = typed_literal(self.values[name], "array<string>")
            position = F.array_position(categories, F.coalesce(name, F.lit(mode)))
            codes[prefix + name] = F.coalesce(position - 1, F.lit(UNSEEN)).cast("int")
        return df.withColumns(codes)

    def _encode_by_join(self, df: DataFrame, name: str, target: str) -> DataFrame:
        codes = self.values.filter(F.col("feature") == name).selectExpr(
            "category AS _category", "code AS _code"
        )
        imputed_df = df.withColumn(
            "_category", F.coalesce(name, F.lit(self.modes[name]))
        )
        all_columns_sql = ", ".join(f"`{column}`" for column in df.columns)
        return (
            lookup_join(
                imputed_df, codes, ["_category"], spread_by=all_columns_sql, how="left"
            )
            .withColumn(target, F.coalesce("_code", F.lit(UNSEEN)))
            .drop("_category", "_code")
        )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Fit a vocabulary sorted by code point. Ties for the mode resolve to the smallest value."""
    if not columns:
        return Vocabulary({}, {})
    counts = (
        df.unpivot([], list(columns), "feature", "category")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .count()
    )
    inline_category = F.when(
        F.octet_length("category") <= MAX_INLINE_BYTES, F.col("category")
    )
    count_rows = counts.withColumn("category", inline_category).take(
        MAX_INLINE_VALUES + 1
    )
    if len(count_rows) > MAX_INLINE_VALUES or any(
        row.category is None for row in count_rows
    ):
        return _fit_as_table(counts, columns)
    frequencies = defaultdict(dict)
    for feature, category, count in sorted(count_rows):
        frequencies[feature][category] = count
    return Vocabulary(
        {
            name: max(frequencies[name], key=frequencies[name].get, default=None)
            for name in columns
        },
        {name: list(frequencies[name]) for name in columns},
    )


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with each column's mode. An all-null column stays null."""
    return fit_vocabulary(df, columns).fill(df)


def _fit_as_table(counts: DataFrame, columns: Sequence[str]) -> Vocabulary:
    indexed_df = with_running_totals(
        counts.selectExpr("*", "1 AS n"), ["n"], ["category"], ["feature"]
    )
    codes_df = materialize(
        indexed_df.selectExpr(
            "feature", "category", "count", "int(running_n - 1) AS code"
        ),
        "codes",
    )
    mode_per_feature = codes_df.groupBy("feature").agg(
        F.expr("min_by(category, struct(-count, category))")
    )
    modes = dict.fromkeys(columns) | dict(mode_per_feature.collect())
    return Vocabulary(modes, codes_df.drop("count"))
