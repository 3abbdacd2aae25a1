"""Tests for reports, analytics and quality checks on small inputs with hand-calculated results."""

import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_rows_equal,
    make_fact_df,
    make_flow_df,
    make_df,
)
from tradewind import trade
from tradewind.analytics import bilateral, growth, logistics, spells
from tradewind.plans.releases import fact_history
from tradewind.quality.source_rows import load_audit
from tradewind.quality.stored_fact import check_fact_health
from tradewind.reports import dashboard, rollups
from tradewind.reports.overview import report_overview_query

# State XX, partner 9 and product 9 have no matching dimension rows.
TABLES = [
    (
        trade.FACT.table,
        [
            (2021, 1, "SP", 1, 5, 0),
            (2023, 1, "SP", 1, 100, 10),
            (2024, 1, "SP", 1, 30, None),
            (2024, 2, "SP", 2, 120, 40),
            (2024, 3, "MG", 2, 60, 5),
            (2024, 9, "XX", 9, 7, 0),
        ],
    ),
    (trade.STATES.table, [("SP", "Sp", "South"), ("MG", "Mg", "South")]),
    (trade.COUNTRIES.table, [(1, "Alfa", None), (2, "Beta", None)]),
    (
        trade.PRODUCTS.table,
        [{"co_ncm": code, "co_sh6": 10 * code} for code in (1, 2, 3)],
    ),
    (
        trade.HIERARCHY.table,
        [
            {"co_sh6": 10, "co_sh4": 1, "co_sh2": 1, "no_sh6_por": "Café, verde"},
            {"co_sh6": 20, "co_sh4": 1, "co_sh2": 1, "no_sh6_por": "Café, torrado"},
            {"co_sh6": 30, "co_sh4": 2, "co_sh2": 1, "no_sh6_por": "Chá"},
        ],
    ),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a function that runs a predefined query against `TABLES`."""
    data_dir = tmp_path_factory.mktemp("worked")
    for spec, rows in TABLES:
        pq.write_table(arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")
    return lambda query, **kwargs: query(spark, str(data_dir), **kwargs)


def test_kpi_totals(ask):
    kpis_df = ask(dashboard.kpi_totals_query).filter(
        "year_filter IS NULL OR year_filter = 2024"
    )
    assert_rows_equal(
        kpis_df,
        [
            (None, None, 322, 55, 267),
            (None, 2024, 217, 45, 172),
            ("SP", None, 255, 50, 205),
            ("SP", 2024, 150, 40, 110),
            ("MG", None, 60, 5, 55),
            ("MG", 2024, 60, 5, 55),
        ],
    )


def test_top_partners_and_products(ask):
    partners_df = (
        ask(dashboard.top_partners_query, k=1)
        .filter("flow = 'EXP'")
        .drop("flow", "place")
    )
    assert_rows_equal(
        partners_df, [(None, "Beta", 180), ("SP", "Alfa", 135), ("MG", "Beta", 60)]
    )
    products_df = ask(dashboard.top_products_query, first_year=2024).filter(
        "state_filter IS NULL"
    )
    assert_rows_equal(
        products_df.drop("state_filter"),
        [
            ("EXP", 1, "Café", 150),
            ("EXP", 2, "Chá", 60),
            ("EXP", 3, None, 7),
            ("IMP", 1, "Café", 40),
            ("IMP", 2, "Chá", 5),
        ],
    )


def test_state_totals_and_drilldown(ask):
    assert_rows_equal(
        ask(dashboard.state_totals_query).select(
            "geo_uf", "exports", "imports", "balance"
        ),
        [("BR-SP", 255, 50, 205), ("BR-MG", 60, 5, 55), (None, 7, 0, 7)],
    )
    assert_rows_equal(
        ask(dashboard.state_drilldown_query, state="SP", first_year=2024),
        [(2024, "Alfa", 1, 30, 0, 30), (2024, "Beta", 1, 120, 40, 80)],
    )
    assert ask(dashboard.state_drilldown_query, state="XX").isEmpty()


def test_period_comparison_uses_only_previous_calendar_year(ask):
    comparison_df = ask(dashboard.period_comparison_query).filter("state_filter = 'SP'")
    assert_rows_equal(
        comparison_df.select(
            "co_ano", "prior_exports", "export_growth", "import_growth"
        ),
        [(2021, None, None, None), (2023, None, None, None), (2024, 100, 0.5, 3.0)],
    )


def test_hierarchy_rollup(ask):
    rollup_df = ask(rollups.hierarchy_rollup_query).select(
        "sh_level", "co_sh4", "co_sh6", "exports"
    )
    assert_rows_equal(
        rollup_df,
        [
            *[
                ("sh6", 1, 10, 135),
                ("sh6", 1, 20, 120),
                ("sh6", 2, 30, 60),
                ("sh6", None, None, 7),
            ],
            *[("sh4", 1, None, 255), ("sh4", 2, None, 60), ("sh4", None, None, 7)],
            *[
                ("sh2", None, None, 315),
                ("sh2", None, None, 7),
                ("total", None, None, 322),
            ],
        ],
    )


def test_overview(ask):
    def get_export_overview(state):
        charts_df = ask(
            report_overview_query, state=state, first_year=2024, last_year=2024, k=1
        )
        return charts_df.filter("flow = 'EXP'").drop("flow")

    state_rows = [(1, "BR-SP", 150, 100), (2, "BR-MG", 60, None), (3, None, 7, None)]
    map_rows = [("map", *row) for row in state_rows]
    bar_rows = [("partner", 1, "Beta", 120, None), ("product", 1, "Café", 150, 100)]
    assert_rows_equal(
        get_export_overview("SP"), [("total", 1, None, 150, 100), *bar_rows, *map_rows]
    )
    assert_rows_equal(
        get_export_overview("XX"), [("total", 1, None, 0, None), *map_rows]
    )
    assert_rows_equal(
        get_export_overview(None).filter("chart = 'total'"),
        [("total", 1, None, 217, 100)],
    )


def test_export_spells_continue_across_unloaded_year(spark):
    exports_by_year = {2019: 1, 2021: 2, 2022: 0, 2023: 4}
    fact_df = make_fact_df(
        spark, [(year, 1, "SP", 1, value, 0) for year, value in exports_by_year.items()]
    )
    spells_df = spells.export_spells(fact_df)
    assert_rows_equal(
        spells_df.drop(*trade.LANE_KEYS),
        [(2019, 2021, 2, 3, False), (2023, 2023, 1, 4, True)],
    )
    assert_rows_equal(
        spells.spell_survival(spells_df), [(1, 1, 2, 0, 1.0), (1, 2, 1, 1, 0.0)]
    )


def test_growth_margins(spark):
    prior_rows = [
        (2023, 1, "SP", 1, 10, 0),
        (2023, 1, "SP", 2, 4, 0),
        (2023, 2, "SP", 1, 8, 0),
    ]
    current_rows = [
        (2024, 1, "SP", 1, 13, 0),
        (2024, 1, "SP", 3, 5, 0),
        (2024, 3, "SP", 1, 20, 0),
    ]
    assert_rows_equal(
        growth.growth_margins(make_fact_df(spark, prior_rows + current_rows)).select(
            "margin", "export_change"
        ),
        [
            ("continuing", 3),
            ("lost_partner", -4),
            ("new_partner", 5),
            ("lost_product", -8),
            ("new_product", 20),
        ],
    )


def test_bilateral_balance_and_intra_industry_trade(spark):
    rows = [(2020, 1, 2, 5), (2021, 1, 1, 3), (2021, 2, 1, 0), (2023, 1, 0, 4)]
    fact_df = make_fact_df(
        spark, [(year, code, "SP", 1, *values) for year, code, *values in rows]
    )
    assert_rows_equal(
        bilateral.bilateral_balance(fact_df).drop("sg_uf_ncm", "cod_pais"),
        [(2020, -3, -3, 1), (2021, -1, -4, 2), (2023, -4, -8, 1)],
    )
    assert_rows_equal(
        bilateral.intra_industry_trade(fact_df).filter("co_ano = 2021"),
        [(2021, 1, 5, 2, 1, 0.4)],
    )


def test_transport_mix_and_freight_margin(spark):
    base_row = {
        "co_ano": 2024,
        "sg_uf_ncm": "SP",
        "co_pais": 1,
        "co_via": 1,
        "kg_liquido": 2,
    }
    rows = [
        base_row | {"co_urf": 7, "vl_fob": 100, "vl_frete": 8, "vl_seguro": 2},
        base_row | {"co_urf": 8, "vl_fob": 200},
        base_row | {"co_via": 4, "vl_fob": 100},
    ]
    imports_df = make_df(spark, trade.IMPORT_FLOWS, rows)
    assert_rows_equal(
        logistics.freight_margin(imports_df), [(2024, 1, 1, 100, 8, 2, 110, 0.1)]
    )
    modes_df = logistics.transport_mix(imports_df.selectExpr("*", "'IMP' flow"))
    assert_rows_equal(
        modes_df.select(modes_df.columns[3:]),
        [(1, 300, 4, 0.75, 8), (4, 100, 2, 0.25, None)],
    )


def test_fact_history_tracks_updated_deleted_and_reinserted_key(spark):
    dates = [datetime.date(2024, month, 5) for month in range(1, 6)]
    base_row = {"file_year": 2024, "flow": "EXP", "sg_uf_ncm": "SP", "co_pais": 1}
    rows = [
        base_row
        | {"row_id": i, "release_date": dates[i], "co_ncm": code, "vl_fob": value}
        for i, (code, value) in enumerate([(1, 5), (1, 5), (1, 6), (2, 1), (1, 6)])
    ]
    history_df = fact_history(
        make_df(spark, trade.FLOW_RELEASES, rows + rows[:1])
    ).filter("co_ncm = 1")
    assert_rows_equal(
        history_df.select("vl_fob_expo", "valid_from", "valid_to"),
        [(5, dates[0], dates[2]), (6, dates[2], dates[3]), (6, dates[4], None)],
    )


def test_load_audit_reconciles_row_counts_and_amounts(spark):
    rows = [
        (2024, 1, 10),
        (2024, 1, 10),
        (2024, 2, None),
        (2023, 1, 3),
        (2024, None, 4),
    ]
    flows_df = make_flow_df(
        spark, [("EXP", 2024, year, code, "SP", 1, fob) for year, code, fob in rows]
    )
    assert_rows_equal(load_audit(flows_df), [("EXP", 2024, 5, 1, 1, 3, 20, 7, 1, 1, 2)])


def test_fact_health(spark):
    rows = [
        (2020, 1, None, 1, 1, 1),
        *[(2023, 1, "SP", 1, value, 0) for value in (1, None, -1)],
    ]
    assert_rows_equal(
        check_fact_health(make_fact_df(spark, rows)),
        [(2020, 1, 0, 0, 0, 0, 1, 0), (2023, 3, 1, 2, 1, 1, 0, 2)],
    )
