"""Manifests that summarize a job's published outputs."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from holdfast.operators.joins import union_by_name
from holdfast.sources.fixed_files import FixedFiles
from holdfast.sources.store import Store


def build_manifest(
    store: Store | FixedFiles,
    names: Iterable[str],
    extra_metrics: Callable[[str, DataFrame], Sequence[str]] = lambda name, df: (),
) -> DataFrame:
    """Read each output back and return its ``report`` name, ``n_rows`` and any extra metrics."""

    def summarize_output(name: str) -> DataFrame:
        df = store.read(name)
        metric_exprs = ["count(*) AS n_rows", *extra_metrics(name, df)]
        return df.selectExpr(f"'{name}' AS report", *metric_exprs)

    return union_by_name(map(summarize_output, names))
