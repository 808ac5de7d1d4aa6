"""Test each query that has reference SQL against it on the shared, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from holdfast.queries import get_named_queries
from holdfast.session import map_concurrently
from tests.support import assert_same_rows, connect_duckdb


def get_query_sql_pairs():
    """Pair each query function with the same-named SQL constant in its sibling `_sql` module."""
    for query in get_named_queries().values():
        sql_module_name = f"{query.__module__}_sql"
        statements = (
            vars(import_module(sql_module_name)) if find_spec(sql_module_name) else {}
        )
        if statement := statements.get(query.__name__.upper()):
            yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize("query, statement", list(get_query_sql_pairs()))
def test_query_matches_reference_sql(
    spark, source, awkward_source, empty_source, query, statement
):
    def assert_matches_sql(source_dir: str) -> None:
        try:
            assert_same_rows(
                query(spark, source_dir), connect_duckdb(source_dir).sql(statement)
            )
        except AssertionError as error:
            raise AssertionError(f"On the tables in {source_dir}: {error}") from error

    map_concurrently(spark, assert_matches_sql, [source, awkward_source, empty_source])
