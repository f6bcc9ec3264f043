"""Check that every query with an exact SQL equivalent returns the same rows as its reference SQL."""

import pytest

from lectern.queries import sql
from lectern.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
