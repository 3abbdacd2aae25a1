"""Tests for the three report views: hand-calculated results and catalog/DataFrame parity."""

import pytest

from tests.support import assert_rows_equal, assert_tables_equal, make_fact_df, make_df
from tradewind import catalog
from tradewind.plans.star_schema import (
    STAR_TABLES,
    VIEWS,
    create_star_schema,
    publish_views,
)
from tradewind.reports.partners import country_concentration, top_partner_by_year
from tradewind.trade import COUNTRIES

FACT_ROWS = [
    (2023, 1, "MG", 20, 300, 0),
    (2023, 1, "SP", 10, 400, 50),
    (2023, 2, "MG", 21, 200, 0),
    (2023, 3, "ZZ", 99, 100, 0),
    (2024, 1, "SP", 10, 60, 0),
    (2024, 1, "SP", 20, 60, 0),
    (2025, 1, "SP", 10, 0, 5),
]


@pytest.fixture
def fact(spark):
    return make_fact_df(spark, FACT_ROWS)


def test_concentration_groups_by_code_and_is_null_without_exports(fact):
    assert_rows_equal(
        country_concentration(fact), [(2023, 3000.0), (2024, 5000.0), (2025, None)]
    )


def test_top_partner_merges_codes_by_name_and_breaks_ties_by_name(spark, fact):
    country_rows = [(10, "Alfa", None), (20, "Holanda", None), (21, "Holanda", None)]
    assert_rows_equal(
        top_partner_by_year(fact, make_df(spark, COUNTRIES.table, country_rows)),
        [(2023, "Holanda", 500, 0.5), (2024, "Alfa", 60, 0.5), (2025, "Alfa", 0, None)],
    )


def test_catalog_views_reflect_later_loads_and_match_dataframe_results(
    spark, warehouse, awkward
):
    create_star_schema(warehouse, awkward.labels)
    publish_views(warehouse)
    for view in VIEWS:
        assert spark.table(f"{warehouse.namespace}.{view}").isEmpty()
    for spec in STAR_TABLES:
        warehouse.table(spec).append(awkward.read(spec))
    for view in VIEWS:
        catalog.queries()[view.removeprefix("v_")](spark, awkward.data_dir)
        published_df = spark.table(f"{warehouse.namespace}.{view}")
        assert_tables_equal(published_df.toArrow(), spark.table(view).toArrow())
