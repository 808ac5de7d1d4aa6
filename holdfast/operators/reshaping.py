"""Wide-to-long reshaping, so that a single aggregation can process many columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def explode_expressions(
    df: DataFrame, id_cols: Sequence[str], exprs: Sequence[str]
) -> DataFrame:
    """Emit one row per SQL expression in ``exprs``, with its index ``entry`` and its ``value``.

    ``unpivot`` and ``stack`` generate a single method for all values, which is too large for the
    JVM to compile beyond about a dozen. Exploding a prebuilt array is five times as fast.
    """
    array_df = df.selectExpr(*id_cols, f"array({', '.join(exprs)}) AS _values")
    return array_df.selectExpr(*id_cols, "posexplode_outer(_values) AS (entry, value)")


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` rows, keeping ``id_cols``."""
    quoted_names = ", ".join(f"'{name}'" for name in features)
    exploded = explode_expressions(
        df, id_cols, [f"double(`{name}`)" for name in features]
    )
    return exploded.selectExpr(
        *id_cols, f"array({quoted_names})[entry] AS feature", "value"
    )
