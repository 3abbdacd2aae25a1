"""Tests comparing the distributed operators with plain Python reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, make_df, collect_rows
from tradewind.operators import heavy_hitters
from tradewind.operators.graphs import nearest_neighbour_components, page_rank
from tradewind.operators.lookups import join_skewed_lookup
from tradewind.operators.overlap import find_nearest_neighbours, overlap_matrix
from tradewind.operators.sampling import sample_per_group


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def value_groups(chance):
    return {
        "heavy tail": [chance.lognormvariate(0, 8) for _ in range(30_001)],
        "even": [chance.random() for _ in range(20_000)],
        "two values": [1.0] * 3000 + [2.0] * 3000,
        "all equal": [5.0] * 999,
        "ties up to the middle": [0.0] * 5000 + [chance.random() for _ in range(5000)],
        "ties from the middle": [9.0] * 5000 + [chance.random() for _ in range(5001)],
        "small": [3.0, 1.0],
    }


@pytest.fixture
def values(spark, value_groups):
    rows = [(name, value) for name, group in value_groups.items() for value in group]
    return make_df(spark, "name string, value double", rows).repartition(7)


def test_skewed_lookup_distributes_hot_key_and_joins_correct_values(
    spark, settings, monkeypatch
):
    monkeypatch.setattr("tradewind.operators.joins.MAX_BROADCAST_ROWS", 1000)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "50k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = (
        skewed_df.filter("key != 1")
        .groupBy("key")
        .count()
        .withColumn("value", -F.col("key"))
    )
    joined_df = join_skewed_lookup(skewed_df, lookup_df, "key", "value").withColumn(
        "task", F.spark_partition_id()
    )
    result = collect_rows(joined_df)
    assert len(result) == 60_000
    assert all(value == (None if key == 1 else -key) for key, value, _ in result)
    assert len({partition_id for key, _, partition_id in result if key == 0}) > 1


def test_blockwise_nearest_neighbours_match_brute_force(spark, chance):
    baskets = {member: set(chance.sample(range(40), 4)) for member in range(60)} | {
        99: {-1}
    }
    expected = []
    for member, items in baskets.items():
        candidates = (other for other in baskets if other != member)
        neg_jaccard, nearest = min(
            (-len(items & baskets[c]) / len(items | baskets[c]), c) for c in candidates
        )
        expected += [(member, nearest, -neg_jaccard)] if neg_jaccard else []
    pairs = [(member, basket) for member, items in baskets.items() for basket in items]
    memberships_df = make_df(spark, "member bigint, basket bigint", pairs)
    assert_rows_equal(find_nearest_neighbours(memberships_df, block_size=7), expected)


def test_overlap_matrix_matches_brute_force(spark, settings, chance):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    keys = itertools.product(range(2), range(30), "abcdefg")
    rows = [(*key, chance.random()) for key in keys if chance.random() < 0.3]
    min_weights = defaultdict(list)
    for (*basket_a, a, weight_a), (*basket_b, b, weight_b) in itertools.product(
        rows, rows
    ):
        if basket_a == basket_b:
            min_weights[basket_a[0], a, b].append(min(weight_a, weight_b))
    df = make_df(spark, "scope int, basket int, member string, weight double", rows)
    assert_rows_equal(
        overlap_matrix(df, "scope", ["basket"], "member", "weight"),
        [(*pair, len(weights), sum(weights)) for pair, weights in min_weights.items()],
    )


@pytest.mark.parametrize("max_task_edges", [1, 100])
def test_task_local_and_join_based_page_rank_match_brute_force(spark, max_task_edges):
    graphs = {
        1: {("a", "b"): 1.0, ("a", "c"): 3.0, ("b", "a"): 2.0, ("d", "c"): 1.0},
        2: {("a", "b"): 1.0, ("b", "a"): 5.0},
    }
    rows = [
        (graph_id, *edge, weight)
        for graph_id in graphs
        for edge, weight in graphs[graph_id].items()
    ]
    scores = {
        graph_id: brute_force.page_rank(edges, 3) for graph_id, edges in graphs.items()
    }
    edges_df = make_df(
        spark, "graph int, source string, target string, weight double", rows
    )
    assert_rows_equal(
        page_rank(edges_df, "graph", 3, max_task_edges=max_task_edges),
        [
            (graph_id, *node_score)
            for graph_id in graphs
            for node_score in scores[graph_id].items()
        ],
    )


def test_connected_components_handle_long_chains(spark):
    edges = [(n, n + 1) for n in range(100)] + [
        (100, 99),
        (200, None),
        (301, 300),
        (300, 301),
    ]
    result_df = nearest_neighbour_components(
        make_df(spark, "node int, nearest int", edges)
    )
    assert_rows_equal(
        result_df, [(n, 99) for n in range(101)] + [(200, 200), (300, 300), (301, 300)]
    )


def test_duplicate_rows_are_sampled_independently(spark):
    rows = (
        [("large", None)] * 10_000
        + [("large", n) for n in range(20_000)]
        + [("small", 1)] * 3
    )
    df = make_df(spark, "name string, n int", rows)
    sample_counts = Counter(collect_rows(sample_per_group(df, ["name"], 600, seed=1)))
    assert sample_counts.pop(("small", 1, 1.0)) == 3
    assert sample_counts.total() == 600
    assert 150 < sample_counts.pop(("large", None, 50.0)) < 250
    assert set(sample_counts.values()) == {1}


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 2 AS name", "id % 1000 AS n")

    def collect_sample(input_df, seed):
        return sorted(collect_rows(sample_per_group(input_df, ["name"], 20, seed)))

    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )


def test_heavy_hitters_stay_within_error_bounds_when_sketch_is_full(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(heavy_hitters, "_ROWS_PER_MERGE", 1)
    keys = [int(chance.paretovariate(0.3)) for _ in range(90_000)]
    df = make_df(
        spark, "key bigint", [(key % 2**60,) for key in keys] + [(None,)] * 5000
    )
    result = collect_rows(
        heavy_hitters.heavy_hitters(df.repartition(3), ["key"], 0.01, 0.005)
    )
    exact_counts = Counter(keys)
    assert {key for key, count in exact_counts.items() if count >= 900} <= {
        row[0] for row in result
    }
    assert any(estimate < exact_counts[key] for key, estimate, _ in result)
    for key, estimate, total_rows in result:
        assert total_rows == 90_000
        assert max(450, exact_counts[key] - 450) <= estimate <= exact_counts[key]
