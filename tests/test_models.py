"""Tests that the models outperform their baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_fact_df, make_df, collect_rows
from tradewind.models import (
    exit_risk,
    forecast,
    net_weight,
    new_markets,
    segments,
    succession,
)
from tradewind.models.chapters import (
    suggest_product_chapters,
    suggest_product_chapters_query,
)
from tradewind.models.unusual_flows import (
    unusual_flow_scores,
    unusual_flow_scores_query,
)
from tradewind.operators.lookups import filter_classified_products
from tradewind.trade import EXPORT_FLOWS, PRODUCTS


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    result = collect_rows(forecast.forecast_monthly_trade_query(spark, sample.data_dir))
    classified_df = filter_classified_products(
        sample.flows, sample.products, sample.hierarchy, "co_sh2"
    )
    sums = collect_rows(
        classified_df.groupBy("co_ano", "flow", "co_sh2", "co_mes").sum("vl_fob")
    )
    monthly_totals = {row[:4]: float(row[4] or 0) for row in sums}
    actual, naive = (
        np.array([monthly_totals.get((year, *row[:3]), 0) for row in result])
        for year in (2025, 2024)
    )
    predicted = np.array([row[4] for row in result])
    assert [float(row[3]) for row in result] == list(actual)
    assert ((predicted - actual) ** 2).sum() < 0.8 * ((naive - actual) ** 2).sum()


def test_forecast_covers_every_month_without_data_leakage(awkward):
    def predict(flows_df):
        result_df = forecast.forecast_monthly_trade(
            flows_df, awkward.products, awkward.hierarchy, 2025
        )
        return result_df.drop("actual_value")

    rows = collect_rows(predict(awkward.flows))
    assert set(Counter(row[:2] for row in rows).values()) == {12}
    assert all(0 <= row[3] < float("inf") for row in rows)
    assert_rows_equal(predict(awkward.flows.where("co_ano < 2025")), rows)


def test_sparse_year_contributes_to_forecast(spark):
    def make_monthly_rows(year, product, value, rows_per_month=1):
        row = {"co_ano": year, "co_ncm": product, "vl_fob": value}
        return [row | {"co_mes": month} for month in range(1, 13)] * rows_per_month

    rows = make_monthly_rows(2022, 1, 1, 100) + make_monthly_rows(2023, 1, 1, 100)
    rows += make_monthly_rows(2024, 1, 5000) + make_monthly_rows(2024, 2, 5000)
    flows_df = make_df(spark, EXPORT_FLOWS, rows).withColumn("flow", F.lit("EXP"))
    products_df = make_df(spark, "co_ncm bigint, co_sh6 bigint", [(1, 1), (2, 2)])
    hierarchy_df = products_df.toDF("co_sh6", "co_sh2")
    result_df = forecast.forecast_monthly_trade(
        flows_df, products_df, hierarchy_df, 2025
    )
    totals = dict(collect_rows(result_df.groupBy("co_sh2").sum("forecast_value")))
    assert 30_000 < totals[2] < totals[1] < 120_000


def test_exit_risk_trains_on_full_history(spark):
    rows = [(1997, product, "SP", 1, 5, 0) for product in range(10)]
    rows += [(1998, 0, "SP", 1, 5, 0), (2024, 99, "SP", 1, 5, 0)]
    (lane,) = exit_risk.predict_lane_exit_risk(
        make_fact_df(spark, rows), 2024
    ).collect()
    assert lane.risk == pytest.approx(0.9, abs=0.01)


def test_exit_risk_meets_auc_and_calibration_targets_without_data_leakage(
    spark, sample
):
    result_df = exit_risk.lane_exit_risk_query(spark, sample.data_dir)
    lanes = result_df.toPandas()
    exited_risk = lanes.risk[lanes.exited].to_numpy()
    retained_risk = lanes.risk[~lanes.exited].to_numpy()
    assert (np.sign(exited_risk[:, None] - retained_risk).mean() + 1) / 2 > 0.7
    assert lanes.risk.mean() == pytest.approx(lanes.exited.mean(), abs=0.05)
    history_only_df = exit_risk.predict_lane_exit_risk(
        sample.fact.where("co_ano <= 2024"), 2024
    )
    assert_rows_equal(
        history_only_df.drop("exited"), collect_rows(result_df.drop("exited"))
    )


@pytest.mark.parametrize(
    "history, risk", [([], 0.5), ([(2023, 1, "SP", 1, 5, 0)], 0.0)]
)
def test_exit_risk_handles_insufficient_history(spark, history, risk):
    rows = [
        (2024, 1, "SP", 1, 5, 0),
        (2024, 2, "SP", 1, None, 0),
        (2025, 1, "SP", 1, -5, 0),
    ]
    result_df = exit_risk.predict_lane_exit_risk(
        make_fact_df(spark, history + rows), 2024
    )
    assert_rows_equal(result_df, [(1, "SP", 1, 5, True, risk)])


def sales(fact_df):
    buyers_by_product = defaultdict(set)
    for product, partner in collect_rows(
        fact_df.where("vl_fob_expo > 0").select("co_ncm", "cod_pais")
    ):
        buyers_by_product[product].add(partner)
    return buyers_by_product


def test_market_suggestions_beat_popularity_baseline(spark, large_sample):
    fact_df = large_sample.fact
    train_buyers = sales(fact_df.where("co_ano <= 2020"))
    test_buyers = sales(fact_df.where("co_ano > 2020"))
    product_counts = Counter(
        partner for buyers in train_buyers.values() for partner in buyers
    )
    ranked_partners = sorted(
        product_counts, key=lambda partner: (-product_counts[partner], partner)
    )
    baseline_hits = sum(
        len(
            test_buyers[product].intersection(
                [p for p in ranked_partners if p not in buyers][:5]
            )
        )
        for product, buyers in train_buyers.items()
    )
    result = collect_rows(
        new_markets.suggest_new_markets_query(spark, large_sample.data_dir)
    )
    assert len(result) == sum(
        min(5, len(ranked_partners) - len(buyers)) for buyers in train_buyers.values()
    )
    assert (
        sum(partner in test_buyers[product] for product, _, partner, _ in result)
        > 1.1 * baseline_hits
    )


def test_market_suggestions_are_distinct_new_partners_in_descending_score_order(
    spark, awkward
):
    train_buyers = sales(awkward.fact.where("co_ano <= 2020"))
    result = sorted(
        collect_rows(new_markets.suggest_new_markets_query(spark, awkward.data_dir))
    )
    for product, buyers in train_buyers.items():
        candidates = set().union(*train_buyers.values()) - buyers
        suggestions = [row for row in result if row[0] == product]
        assert [row[1] for row in suggestions] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row[2] for row in suggestions} & candidates) == len(suggestions)
        assert suggestions == sorted(suggestions, key=lambda row: -row[3])


def test_partner_clustering_converges(spark, sample):
    segments_df = segments.partner_segments_query(spark, sample.data_dir)
    result = segments_df.toPandas().set_index("cod_pais")
    classified = filter_classified_products(
        sample.fact, sample.products, sample.hierarchy, "co_sh2"
    ).toPandas()
    sums = (
        classified.astype({"vl_fob_expo": float})
        .groupby(["cod_pais", "co_sh2"])
        .vl_fob_expo.sum()
    )
    export_matrix = sums[sums > 0].unstack(fill_value=0)
    profiles = export_matrix.div(export_matrix.sum(axis=1), axis=0)
    result = result.loc[export_matrix.index]
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert set(result.segment) == set(range(8))
    assert np.allclose(result.exports.astype(float), export_matrix.sum(axis=1))
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() < 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("partners", [0, 1, 3])
def test_clustering_handles_fewer_profiles_than_clusters(spark, awkward, partners):
    fact_df = make_fact_df(
        spark, [(2024, 11, "KA", partner, 5, 0) for partner in range(partners)]
    )
    profiles = segments.build_partner_profiles(
        fact_df, awkward.products, awkward.hierarchy
    )
    assert_rows_equal(
        segments.cluster_partners(profiles), [(n, 5, 0, 0.0) for n in range(partners)]
    )


def test_net_weight_estimates_beat_flat_rate_baseline(spark, sample):
    result_df = net_weight.estimate_net_weight_query(spark, sample.data_dir).where(
        "kg_liquido > 0"
    )
    log_rate = F.log(F.col("kg_liquido") / F.col("vl_fob"))
    train_df = sample.imports.where(
        "file_year < 2025 AND vl_fob > 0 AND kg_liquido > 0"
    )
    flat_rate = train_df.agg(F.avg(log_rate)).first()[0]
    model_error, baseline_error = result_df.agg(
        F.avg(F.abs(F.log(F.col("estimated_kg") / F.col("kg_liquido")))),
        F.avg(F.abs(log_rate - flat_rate)),
    ).first()
    assert model_error < 0.2 * baseline_error


@pytest.mark.parametrize("training", ["file_year < 2025", "false"])
def test_net_weight_is_estimated_for_every_row_without_target_column(awkward, training):
    test_df = awkward.imports.where("file_year = 2025 AND vl_fob > 0").drop(
        "kg_liquido"
    )
    result_df = net_weight.estimate_net_weight(awkward.imports.where(training), test_df)
    assert_rows_equal(result_df.drop("estimated_kg"), collect_rows(test_df))
    assert all(0 < row[-1] < float("inf") for row in collect_rows(result_df))


def test_successor_inference_matches_routes_within_heading_and_resolves_chains(spark):
    activity_by_code = {
        1: (range(2000, 2005), (10, 11)),
        2: (range(2005, 2010), (10, 11)),
        3: (range(2010, 2015), (10, 11, 12)),
        4: (range(2005, 2015), (20,)),
        5: (range(2005, 2015), (10, 11)),
        6: (range(2000, 2005), (30,)),
        7: (range(2000, 2002), (40,)),
        8: (range(2002, 2015), (40,)),
        9: ((2000, 2014), range(100, 500)),
    }
    rows = [
        (year, code, "SP", partner, 1, None)
        for code, (years, partners) in activity_by_code.items()
        for year in years
        for partner in partners
    ]
    fact_df = make_fact_df(spark, rows)
    subheadings = [(code, 2 if code == 5 else 1) for code in activity_by_code]
    products_df = make_df(spark, "co_ncm bigint, co_sh6 bigint", subheadings)
    hierarchy_df = make_df(spark, "co_sh6 bigint, co_sh4 bigint", [(1, 1), (2, 2)])
    successors_df = succession.infer_successor_codes(
        fact_df, products_df, hierarchy_df, min_confidence=0.95
    )
    assert_rows_equal(
        successors_df.select("old_ncm", "new_ncm", "route_overlap", "current_ncm"),
        [(1, 2, 1.0, 3), (2, 3, 2 / 3, 3), (7, 8, 1.0, 7)],
    )
    series_df = succession.recoded_product_series(fact_df, successors_df).where(
        "current_ncm = 3"
    )
    assert_rows_equal(
        series_df, [(3, year, 1, 2 + (year >= 2010), 0) for year in range(2000, 2015)]
    )


@pytest.mark.parametrize("still_listed", [True, False])
def test_injected_code_changes_are_detected(spark, large_sample, still_listed):
    fact_df = large_sample.fact
    products_df = large_sample.products
    active_codes = fact_df.where("co_ano BETWEEN 2018 AND 2023").groupBy("co_ncm")
    active_codes = active_codes.agg(F.count_distinct("co_ano").alias("years")).where(
        "years = 6"
    )
    recoded = [code for code, _ in sorted(collect_rows(active_codes))][::4]
    offset = 10**10
    code = F.col("co_ncm")
    remapped_code = F.when(
        code.isin(recoded) & (F.col("co_ano") > 2020), code + offset
    ).otherwise(code)
    new_products_df = products_df.where(code.isin(recoded)).withColumn(
        "co_ncm", code + offset
    )
    products_df = products_df.where(F.lit(still_listed) | ~code.isin(recoded)).union(
        new_products_df
    )
    successors_df = succession.infer_successor_codes(
        fact_df.withColumn("co_ncm", remapped_code), products_df, large_sample.hierarchy
    )
    confident_matches = collect_rows(
        successors_df.where("confidence >= 0.9").select("old_ncm", "new_ncm")
    )
    is_correct = [
        new == old + offset
        for old, new in confident_matches
        if old in recoded or new > offset
    ]
    assert np.mean(is_correct) > 0.95
    assert sum(is_correct) > (0.8 if still_listed else 0.4) * len(recoded) > 50


def test_chapter_suggestions_are_accurate_and_calibrated(spark, sample):
    result = suggest_product_chapters_query(spark, sample.data_dir).toPandas()
    labelled = result.dropna()
    accuracy = (labelled.suggested_sh2 == labelled.listed_sh2).mean()
    assert len(result) == sample.products.count() and accuracy > 0.92
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_chapter_suggestions_have_no_label_leakage(spark):
    hierarchy_df = make_df(
        spark, "co_sh6 bigint, co_sh2 bigint", [(1, 1), (2, 2), (3, 3)]
    )
    other_rows = [
        (2, 1, "Café verde", "coffee"),
        (3, 2, "Chá verde", None),
        (4, 2, None, None),
    ]

    def get_suggestions(rows):
        products_df = make_df(spark, PRODUCTS.table, rows)
        return {
            row[0]: row[2:]
            for row in collect_rows(suggest_product_chapters(products_df, hierarchy_df))
        }

    results = [
        get_suggestions([(1, label, " CAFÉ ", "verde"), *other_rows])
        for label in (1, 2, 3, None)
    ]
    assert all(result[1] == pytest.approx(results[0][1]) for result in results)
    assert results[0][1][0] == 1 and results[0][4] == (None, None)
    assert get_suggestions(other_rows[:1]) == {2: (None, None)}


def test_recoding_preserves_yearly_totals(spark, sample):
    series_df = succession.recoded_product_series_query(spark, sample.data_dir)
    totals_df = sample.fact.groupBy("co_ano").sum("vl_fob_expo", "vl_fob_impo")
    assert_rows_equal(
        series_df.groupBy("co_ano").sum("exports", "imports"), collect_rows(totals_df)
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(2)
    base_row = dict.fromkeys(EXPORT_FLOWS.columns, 1) | {"sg_uf_ncm": "SP"}
    weights = [rng.randrange(500, 2000) for _ in range(500)]
    rows = [
        base_row | {"qt_estat": kg, "kg_liquido": kg, "vl_fob": kg * 3}
        for kg in weights
    ]
    # Inject one synthetic anomaly per scored feature.
    anomalies = {
        "price": {"qt_estat": 5, "kg_liquido": 5},
        "unit_weight": {"qt_estat": 2},
        "value": {"qt_estat": 10**9, "kg_liquido": 10**9, "vl_fob": 3 * 10**9},
        "route": {"co_pais": None},
        "transport": {"co_via": 7},
        "unit": {"co_unid": 9},
        "sign": {"vl_fob": -5},
    }
    anomalous_rows = [
        rows[0] | anomaly | {"co_mes": -i}
        for i, anomaly in enumerate(anomalies.values())
    ]
    flows_df = make_df(spark, EXPORT_FLOWS, rows + anomalous_rows).withColumn(
        "flow", F.lit("EXP")
    )
    top_scores_df = (
        unusual_flow_scores(flows_df)
        .orderBy(F.desc("score"))
        .limit(len(anomalous_rows))
    )
    assert_rows_equal(
        top_scores_df.select(-F.col("co_mes"), "main_reason"), enumerate(anomalies)
    )


def test_every_row_gets_a_finite_anomaly_score(spark, awkward):
    scores = collect_rows(
        unusual_flow_scores_query(spark, awkward.data_dir).select("score")
    )
    assert len(scores) == awkward.flows.count()
    assert all(0 <= score < float("inf") for (score,) in scores)
