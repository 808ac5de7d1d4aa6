"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.tables import CORPUS_TABLES
from tests.support import create_arrow_table, create_dataframe

SYLLABLES = {
    "ka": ("ka", "ki", "ku", "mo", "na", "ro", "shi", "to", "wa", "yu", "e"),
    "st": ("sch", "ung", "ei", "ber", "ä", "ach", "ge", "lich", "ver", "to", "e"),
    "ru": ("по", "ни", "сто", "ва", "ли", "же", "ко", "ра", "ум", "да", "я"),
}

# Synthetic edge cases: null, empty, blank, no letters, non-BMP, control characters, no spaces, very long.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\v\f ",
    "12 + 3 = 15!",
    "one",
    "𝒜 😀 wide gap here Kelvin İstanbul é",
    "nul\x00byte\x1f and \x85 ▁ mark\r\n",
    "日本語の文章には空白がありません。",
    "x" * 70_000,
    "again and " * 30_000,
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id_key",
        "text_key",
        "document",
        "_spare0",
        "_salt",
        "_pieces",
        "count",
        "key",
        "rank",
    ),
    *(
        "start",
        "end",
        "label",
        "words",
        "seed",
        "item_id",
        "mask",
        "a.b",
        "Score",
        "kept",
    ),
    *(
        "fingerprint",
        "n_words",
        "n_tokens",
        "contaminated",
        "spans",
        "parts",
        "segment",
    ),
)


def words(seed: object, n_words: int, lang: str = "ka") -> list[str]:
    rng = Random(f"{seed}")
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int, lang: str = "ka") -> str:
    return " ".join(words(seed, n_words, lang))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_other_columns(df: DataFrame, *output_columns: str) -> None:
    """Assert that column names are unique and only ``output_columns`` overwrote input columns."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    row = df.first()
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in output_columns
    )
    assert all(row[name] != "mine" for name in output_columns)


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def query_corpus(corpus_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection.sql(query)
