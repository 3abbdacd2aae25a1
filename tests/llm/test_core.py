"""Test the core utilities against plain Python reference results."""

import random
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tradewind.llm.core.arrays import lengths_to_offsets, pack_varints, unpack_varints
from tradewind.llm.core.components import connected_components
from tradewind.llm.core.optimise import minimise
from tradewind.llm.core.selection import bounded_sample
from tradewind.llm.core.words import tokenize_words
from tradewind.operators.joins import salted_join


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    actual_values, actual_offsets = unpack_varints(pack_varints(values, offsets))
    assert actual_values.tolist() == values.tolist()
    assert actual_offsets.tolist() == offsets.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAé漢 .\n\0", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    def tokenize(text):
        runs = groupby(text, lambda char: unicodedata.category(char)[0] in "LMN")
        return ["".join(run) for is_word, run in runs if is_word]

    expected = [tokenize(text) for text in pc.utf8_lower(pa.array(texts)).to_pylist()]
    words = tokenize_words(pa.array(texts))
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for text in expected for word in text]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 5))
    target = rng.normal(size=30)

    def objective(weights):
        residuals = matrix @ weights - target
        return residuals @ residuals, 2 * matrix.T @ residuals

    solution = minimise(objective, np.zeros(5), 100, tolerance=1e-12)
    assert np.allclose(solution, np.linalg.lstsq(matrix, target)[0], atol=1e-5)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (7, 7),
        (50, 50),
    ]
    roots = connected_components(make_df(spark, "a long, b long", edges))
    expected = [(node, 0) for node in range(1, 20)] + [
        (n, 100) for n in [*range(101, 150), 999]
    ]
    assert_rows_equal(roots.rows.select("node", "root"), expected)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3990, 0).otherwise(F.col("id"))
    )
    lookup_df = make_df(spark, "key long, name string", [(0, "hot")])
    joined_df = salted_join(df, lookup_df, "key", "id", "left")
    counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("name"))
        .collect()
    )
    assert [sum(partition[column] for partition in counts) for column in (1, 2)] == [
        4000,
        3990,
    ]
    assert max(partition[1] for partition in counts) < 1500


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 100).collect() for n in (1, 7)
    )
    assert len(first) == 100 and sorted(first) == sorted(second)
    assert bounded_sample(spark.range(50), "id", 100).count() == 50
