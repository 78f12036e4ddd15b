"""Each query with reference SQL returns what DuckDB returns for that SQL on the same tables."""

import pytest

from larder.catalog import QUERIES, reference_sql
from tests import oracle

WITH_SQL = sorted(name for name in QUERIES if reference_sql(name) is not None)


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, sf001, con, name):
    oracle.assert_same(QUERIES[name](spark, sf001), con, reference_sql(name))


@pytest.fixture(scope="module")
def odd_con(odd):
    return oracle.duck(odd)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name):
    oracle.assert_same(QUERIES[name](spark, odd), odd_con, reference_sql(name))
