"""Test weighted MinHash deduplication against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, replace_words, random_text
from tests.support import assert_rows_equal
from tradewind.llm.core.words import mix64
from tradewind.llm.dedup.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tradewind.llm.dedup.weighted_minhash import weighted_samples


def brute_force_clusters(texts, smoothing=SimilarityConfig().smoothing):
    words = {doc_id: re.findall(r"\w+", text.lower()) for doc_id, text in texts.items()}
    term_freqs = {
        doc_id: Counter(zip(*(tokens[i:] for i in range(5))))
        for doc_id, tokens in words.items()
    }
    doc_freqs = Counter(
        shingle for shingles in term_freqs.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log((1 + smoothing) / (n / len(texts) + smoothing))
        for shingle, n in doc_freqs.items()
    }
    vectors = {
        doc_id: Counter({s: n * idf[s] for s, n in term_freqs[doc_id].items()})
        for doc_id in texts
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        intersection = (vectors[a] & vectors[b]).total()
        if intersection >= 0.8 * (
            vectors[a].total() + vectors[b].total() - intersection
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return [(doc_id, root, doc_id != root) for doc_id, root in clusters.items()]


def corpus_with_duplicates():
    """Build a corpus of exact duplicates and near duplicates around the similarity threshold.

    Also includes a chain of incrementally edited documents and documents that share a passage.
    """
    rng = random.Random(0)
    base = random_text(0, 300)
    passage = random_text(1, 80)
    texts = [base] * 40 + [base.upper(), " ".join(base.split()[:200])] * 2
    for i in range(50):
        texts += [replace_words(base, rng.sample(range(300), 1 + i % 5), f"c{i}x")] * (
            1 + i % 2
        )
    texts += [
        replace_words(random_text(2, 200), range(0, 20 * step, 10)) for step in range(8)
    ]
    texts += [f"{passage} {random_text(seed, 40)}" for seed in range(10, 30)] * 2
    texts += [random_text(seed) for seed in range(100, 130)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("scale", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    keys = mix64(np.arange(1, 701, dtype=np.uint64))
    weights = np.random.default_rng(0).uniform(1, 9, 700).astype(np.float32)
    left = weights * (np.arange(700) < 650)
    right = weights * scale * (np.arange(700) >= 30)
    signatures = weighted_samples(
        np.append(keys[:650], keys[30:]),
        np.append(left[:650], right[30:]),
        [650, 670],
        4000,
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.025)


@pytest.mark.parametrize("large", [False, True])
def test_clusters_match_brute_force(spark, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    texts = corpus_with_duplicates()
    expected = brute_force_clusters(texts)
    assert 55 < len({cluster_id for _, cluster_id, _ in expected}) < 100
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts.items())), expected
    )


def test_detects_duplicate_outliers_near_large_cluster(spark):
    base = random_text(0, 200)
    texts = [replace_words(base, [position], f"c{position}x") for position in range(80)]
    for outlier in range(10):
        variant = replace_words(base, range(10 + outlier, 190, 35), f"o{outlier}x")
        texts += [variant, replace_words(variant, [199])]
    texts += [random_text(seed, 9) for seed in range(1, 300)]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert [cluster_id for _, cluster_id, _ in expected[78:84]] == [
        0,
        0,
        80,
        80,
        82,
        82,
    ]
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, enumerate(texts))), expected
    )


def test_handles_edge_cases(odd_docs):
    non_duplicates = [
        (doc_id, doc_id, False)
        for doc_id in (1, 3, None, None, 4, 4, 5, 5, -(2**63), 2**63 - 1, 6)
    ]
    assert_rows_equal(
        cluster_near_duplicates(odd_docs), [*non_duplicates, (2, 1, True)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    ids = (1, 3, None, None, 4, 5, 5, -(2**63), 2**63 - 1, 6)
    assert_rows_equal(
        deduped_df.select("doc_id", "class_id"),
        [(doc_id, "class_id") for doc_id in ids],
    )


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).count() == 0
