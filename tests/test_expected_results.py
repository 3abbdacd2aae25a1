"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_tables_equal, run_sql
from tradewind import catalog

QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.expected_sql(name)
}
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]


def check(name, tables):
    result = QUERIES[name](tables.spark, tables.data_dir)
    assert_tables_equal(
        result.toArrow(), run_sql(tables.data_dir, catalog.expected_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_edge_case_tables(name, awkward):
    check(name, awkward)


@pytest.mark.parametrize(
    "name", ["refresh_trade_data", "backfill_years", "build_fact", *REPORTS]
)
def test_matches_reference_sql_on_sample_tables(name, sample):
    check(name, sample)
