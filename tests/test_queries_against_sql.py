"""Compare every query that can be expressed in SQL against its reference statement."""

import pytest

from macrotide.queries.registry import all_queries
from macrotide.queries.statements import render_statement, list_statement_names
from tests.support import assert_matches_sql, connect_duckdb


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "query", [name for name in all_queries() if name in list_statement_names()]
)
def test_query_matches_reference_sql(result, data_dir, query, data):
    n_rows = assert_matches_sql(
        result, connect_duckdb(data_dir), render_statement(query)
    )
    assert (
        n_rows > 0 or data == "sample"
    ), "the awkward data should give every query something to return"
