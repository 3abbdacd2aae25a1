"""Test corpus-wide counts against `collections.Counter`, with and without tree aggregation."""

import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from tradewind.llm.core import counting
from tradewind.llm.core.arrays import list_array
from tradewind.llm.core.counting import Corpus, join_counts
from tradewind.llm.core.words import tokenize_words


def skewed_texts(seed, num_docs):
    """Generate documents, some empty, in which one word makes up about a third of all tokens."""
    rng = random.Random(seed)
    words = ["the"] * 150 + [f"w{i}" for i in range(300)]
    return [
        (doc_id, " ".join(rng.choices(words, k=doc_id % 7 * 10)))
        for doc_id in range(num_docs)
    ]


def word_counts(spark, rows, reference_rows=None):
    def extract_keys(texts):
        words = tokenize_words(texts)
        return SimpleNamespace(keys=words.hashes(), offsets=words.offsets)

    def build_result(block, ngrams, counts):
        return pa.table(
            {"doc_id": block["doc_id"], "counts": list_array(counts, ngrams.offsets)}
        )

    corpus = Corpus.of(documents(spark, rows))
    reference = Corpus.of(documents(spark, reference_rows)) if reference_rows else None
    return join_counts(
        corpus, extract_keys, build_result, "doc_id long, counts array<long>", reference
    )


@pytest.mark.parametrize("max_senders", [100, 8, 3])
@pytest.mark.parametrize("other_corpus", [False, True])
def test_counts_are_independent_of_aggregation_depth(
    spark, monkeypatch, max_senders, other_corpus
):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 800)
    monkeypatch.setattr(counting, "MAX_SENDERS", max_senders)
    rows = skewed_texts(0, 60)
    reference_rows = skewed_texts(1, 40) if other_corpus else None
    counts = Counter(
        word for _, text in reference_rows or rows for word in text.split()
    )
    expected = [
        (doc_id, [counts[word] for word in text.split()]) for doc_id, text in rows
    ]
    assert_rows_equal(word_counts(spark, rows, reference_rows), expected)


def test_group_size_is_bounded_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 800)
    monkeypatch.setattr(counting, "MAX_SENDERS", 4)
    max_group_sizes = []
    original_answers = counting._answers

    def spy_answers(sums_df, *args):
        max_group_sizes.append(
            sums_df.groupBy("part").count().agg({"count": "max"}).first()[0]
        )
        return original_answers(sums_df, *args)

    monkeypatch.setattr(counting, "_answers", spy_answers)
    word_counts(spark, skewed_texts(0, 200))
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 4
