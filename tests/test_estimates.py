"""Check that sketch and sample estimates are within their stated error bounds of exact results."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, make_fact_df, make_flow_df, collect_rows
from tradewind.analytics import estimates
from tradewind.operators.lookups import with_hierarchy


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_export_breadth(spark, tables):
    groups = defaultdict(list)
    for year, product, state, partner, amount, _ in collect_rows(
        tables.fact.filter("vl_fob_expo > 0")
    ):
        groups[year, state].append((amount, product, partner, (product, partner)))
    result = collect_rows(estimates.approx_export_breadth_query(spark, tables.data_dir))
    assert len(result) == len(groups)
    for year, state, exports, *counts in result:
        amounts, *codes = zip(*groups[year, state])
        assert exports == sum(amounts)
        assert counts == [approx_count(len(set(values))) for values in codes]


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    fact_df = spark.range(200_000, numPartitions=1).selectExpr(
        "2024 co_ano",
        "id div 4 co_ncm",
        "'KA' sg_uf_ncm",
        "id % 4 cod_pais",
        "1 vl_fob_expo",
    )
    (baseline,) = collect_rows(estimates.approx_export_breadth(fact_df))
    (with_duplicates,) = collect_rows(
        estimates.approx_export_breadth(fact_df.union(fact_df).repartition(5))
    )
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == (approx_count(50_000), 4, approx_count(200_000))
    )


def test_lanes_over_years(spark, tables):
    rows = collect_rows(tables.fact)
    result = collect_rows(
        estimates.approx_lanes_over_years_query(spark, tables.data_dir)
    )
    assert {year: count for year, count, *_ in result} == Counter(
        row[0] for row in rows
    )
    for year, _, *counts in result:
        lane_sets = [
            {row[1:4] for row in rows if 0 <= year - row[0] < window}
            for window in (1, 5, 10**6)
        ]
        assert counts == [approx_count(len(lanes)) for lanes in lane_sets]


def test_reload_overwrites_sketches_for_reloaded_years_only(spark, warehouse):
    rows = [(year, year, "SP", 1, 1, 1) for year in (2022, 2023, 2024)]
    estimates.store_lane_sketches(warehouse, make_fact_df(spark, rows))
    reloaded_df = make_fact_df(spark, [(2024, 2022, "SP", 1, 1, 1)] * 2)
    estimates.store_lane_sketches(warehouse, reloaded_df, [2023, 2024])
    result = estimates.estimate_distinct_lanes(
        warehouse.table(estimates.LANE_SKETCHES).read()
    )
    assert_rows_equal(result, [(2022, 1, 1, 1, 1), (2024, 2, 1, 1, 1)])


def test_value_quantiles(spark, tables):
    flows_df = with_hierarchy(tables.flows, tables.products, tables.hierarchy, "co_sh2")
    groups = defaultdict(list)
    for flow, year, chapter, value in collect_rows(
        flows_df.select("flow", "co_ano", "co_sh2", "vl_fob")
    ):
        if year is not None and value is not None:
            groups[flow, year, chapter].append(value)
    result = collect_rows(
        estimates.approx_value_quantiles_query(spark, tables.data_dir)
    )
    assert {row[:3]: row[3] for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for row in result:
        values = groups[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * len(values) + 1
            )
            at_or_below = sum(value <= estimate for value in values)
            assert at_or_below >= (quantile - 0.002) * len(values) - 1


def test_quantiles_of_extreme_values_are_exact(spark, awkward):
    values = [Decimal(text) for text in ("99999999999999.99", "9999999999999999.99")]
    values.append(-values[1])
    rows = [
        ("EXP", year, year, None, "SP", 1, value) for year, value in enumerate(values)
    ]
    flows_df = make_flow_df(spark, rows)
    result = estimates.approx_value_quantiles(
        flows_df, awkward.products, awkward.hierarchy
    )
    assert_rows_equal(
        result.select("p50", "p90", "p99"), [(value,) * 3 for value in values]
    )


def test_busiest_markets(spark, tables):
    exact_counts = Counter(
        collect_rows(tables.imports.select("co_ncm", "co_pais").dropna())
    )
    n_rows = exact_counts.total()
    result = collect_rows(
        estimates.approx_busiest_markets_query(spark, tables.data_dir)
    )
    assert {pair for pair in exact_counts if exact_counts[pair] >= 2e-4 * n_rows} <= {
        row[:2] for row in result
    }
    for product, partner, estimate, total_rows in result:
        assert total_rows == n_rows
        assert (
            exact_counts[product, partner]
            >= 1e-4 * n_rows
            >= abs(estimate - exact_counts[product, partner])
        )


def test_fact_sample_is_stratified_by_year(spark, tables):
    rows = collect_rows(tables.fact)
    result = collect_rows(estimates.sample_fact_query(spark, tables.data_dir))
    assert Counter(row[:-1] for row in result) <= Counter(rows)
    for year, n_rows in Counter(row[0] for row in rows).items():
        sampled = [row for row in result if row[0] == year]
        assert [row[-1] for row in sampled] == [n_rows / min(n_rows, 500)] * min(
            n_rows, 500
        )
        for column in (1, 3, 4):
            values = sorted(row[column] or 0 for row in rows if row[0] == year)
            for threshold in values[::50]:
                sample_cdf = sum(
                    (row[column] or 0) <= threshold for row in sampled
                ) / len(sampled)
                assert (
                    abs(
                        sample_cdf
                        - sum(value <= threshold for value in values) / n_rows
                    )
                    <= 0.15
                )
