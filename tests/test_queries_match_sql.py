"""Check that each query with a reference SQL statement returns the same schema and rows."""

import pytest

from termflock.queries import corpus, feed, fits, given_centres, groups, streams
from tests.comparing import assert_same_rows

SQL_QUERY_CASES = [
    pytest.param(getattr(module, name[:-4].lower()), statement, id=name[:-4].lower())
    for module in (corpus, feed, fits, given_centres, groups, streams)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(warehouse, query, statement):
    actual = query(warehouse.spark, warehouse.folder)
    expected = warehouse.sql(statement)
    assert (
        actual.dtypes
        == warehouse.spark.createDataFrame(expected.schema.empty_table()).dtypes
    )
    assert_same_rows(actual.collect(), expected.to_pylist())
