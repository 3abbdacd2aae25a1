"""Check analyses that have no SQL equivalent against brute-force reference implementations."""

from tests import brute_force
from tests.support import assert_rows_equal, make_fact_df, make_df, collect_rows
from tradewind.analytics.growth import expected_lane_exports_query
from tradewind.analytics.networks import trade_centrality_query
from tradewind.analytics.specialisation import (
    export_complexity,
    export_complexity_query,
)
from tradewind.analytics.time_series import (
    partner_level_shifts,
    partner_level_shifts_query,
)


def group_by_year(rows):
    return {
        year: [row[1:] for row in rows if row[0] == year]
        for year in {row[0] for row in rows}
    }


def test_export_complexity(spark, tables):
    known_states = {row[0] for row in collect_rows(tables.states)}
    expected = []
    for year, rows in group_by_year(collect_rows(tables.fact)).items():
        pairs = (
            ((state, product), amount)
            for product, state, _, amount, _ in rows
            if state in known_states
        )
        if exports := brute_force.positive_sums_by_key(pairs):
            scores = brute_force.complexity(exports, 20)
            expected += [(year, state, *score) for state, score in scores.items()]
    assert_rows_equal(export_complexity_query(spark, tables.data_dir), expected)


def test_states_with_identical_export_shares_specialise_in_all_products(spark, awkward):
    rows = [(2024, product, "KA", 1, f"0.{product}", 0) for product in (1, 2, 7)]
    rows += [
        (2024, product, "SP", 1, product * 33333333333333333, 0)
        for product in (1, 2, 7)
    ]
    result = export_complexity(make_fact_df(spark, rows), awkward.states)
    assert_rows_equal(result, [(2024, "KA", 3, 0.0), (2024, "SP", 3, 0.0)])


def test_expected_lane_exports(spark, tables):
    rows_by_year = group_by_year(collect_rows(tables.fact))
    base, actual = (
        brute_force.positive_sums_by_key(
            (row[:3], row[3]) for row in rows_by_year[year]
        )
        for year in (2024, 2025)
    )
    fitted = brute_force.rake(base, actual, 10)
    assert_rows_equal(
        expected_lane_exports_query(spark, tables.data_dir),
        [(*lane, base[lane], fitted[lane], actual.get(lane, 0)) for lane in base],
    )


def test_trade_centrality(spark, awkward):
    expected = []
    for year, rows in group_by_year(collect_rows(awkward.fact)).items():
        flows = []
        for _, state, partner, exports, imports in rows:
            edge = (("state", state), ("partner", str(partner)))
            flows += [(edge, exports), (edge[::-1], imports)]
        if edges := brute_force.positive_sums_by_key(flows):
            scores = brute_force.page_rank(edges, 30)
            expected += [(year, *node, score) for node, score in scores.items()]
    assert_rows_equal(trade_centrality_query(spark, awkward.data_dir), expected)


def test_partner_level_shifts(spark, awkward):
    rows = collect_rows(
        awkward.flows.select("flow", "co_pais", "co_ano", "co_mes", "vl_fob")
    )
    months = [(year, month) for year in range(2020, 2026) for month in range(1, 13)]
    sums = brute_force.sum_by_key(
        (row[:4], row[4]) for row in rows if row[2:4] in months
    )
    expected = []
    for series in {key[:2] for key in sums if key[1] is not None}:
        split, *means = brute_force.best_split(
            [sums[series + month] for month in months]
        )
        expected.append((*series, *months[split], *means))
    assert_rows_equal(partner_level_shifts_query(spark, awkward.data_dir), expected)


def test_constant_series_splits_at_earliest_candidate_month(spark):
    schema = "flow string, co_pais bigint, co_ano bigint, co_mes bigint, vl_fob decimal(18,2)"
    rows = [
        ("EXP", 1, year, month, "0.1")
        for year in (2020, 2021)
        for month in range(1, 13)
    ]
    shifts_df = partner_level_shifts(make_df(spark, schema, rows), 2020, 2021)
    assert_rows_equal(shifts_df, [("EXP", 1, 2020, 7, 0.1, 0.1)])
