"""Document scoring with a Stupid Backoff n-gram language model (Brants et al. 2007)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import lengths_to_offsets
from tradewind.llm.core.counting import Corpus, join_counts
from tradewind.llm.core.tables import read_table, select_id_and_text
from tradewind.llm.core.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    tokenize_words,
    window_hashes,
)
from tradewind.storage.scratch import materialize_job

_SCORE_SUMS_SCHEMA = "doc_id long, n_words long, n_unigram long, n_unknown long, n_backed_off long, logs double"


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from `training_docs`, or from all other documents.

    A word's score is the relative frequency of its longest known n-gram, multiplied by `backoff` for
    each dropped context word. The unigram score is (count + 1) / (total words + 1). Words are
    lowercased runs of letters and digits, and a text's first words use the available context.
    Without `training_docs`, a document's own n-grams are subtracted so they cannot inflate its score.

    Returns `doc_id`, `n_words`, `n_unknown` (out-of-vocabulary words), `n_backed_off` (words scored
    with reduced context), `log10_score`, and `perplexity`, which is lower for more typical text.

    Each row of `docs` is a separate document and produces one row, even with a null or duplicate id.
    A text that is null or has no words scores 0, with a null perplexity. Texts are not truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    leave_one_out = training_docs is None

    def extract_ngrams(texts: pa.ChunkedArray) -> _Grams:
        return _Grams.of(tokenize_words(texts), order)

    def score_block(block: pa.Table, ngrams: _Grams, counts: np.ndarray) -> pa.Table:
        sums = _sum_scores(ngrams, counts, backoff, leave_one_out)
        return pa.table({"doc_id": block["doc_id"], **sums})

    def compute_score_sums() -> DataFrame:
        training_corpus = (
            None if leave_one_out else Corpus.of(select_id_and_text(training_docs))
        )
        return join_counts(
            Corpus.of(select_id_and_text(docs)),
            extract_ngrams,
            score_block,
            _SCORE_SUMS_SCHEMA,
            training_corpus,
        )

    sums = materialize_job(docs.sparkSession, compute_score_sums)
    if leave_one_out:
        total_words = _sum_as_literal(sums, F.col("n_words")) - F.col("n_words")
    else:
        total_words = _sum_as_literal(
            training_docs, F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+"))
        )
    score = F.col("logs") - F.col("n_unigram") * F.log10(total_words + 1)
    return sums.select(
        "doc_id",
        "n_words",
        "n_unknown",
        "n_backed_off",
        score.alias("log10_score"),
        F.pow(10.0, F.try_divide(-score, "n_words")).alias("perplexity"),
    )


def backoff_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leave-one-out trigram score."""
    return score_documents(read_table(spark, data_dir, "documents"))


@dataclass(frozen=True)
class _Grams:
    """The hashed n-grams of a block: `keys` holds all unigrams, then all bigrams, and so on."""

    words: Words
    order: int
    keys: np.ndarray

    @classmethod
    def of(cls, words: Words, order: int) -> "_Grams":
        hashes = words.hashes()
        remaining = words.remaining()
        keys = [
            mix64(window_hashes(hashes, range(n))[remaining >= n])
            for n in range(1, order + 1)
        ]
        return cls(words, order, np.concatenate(keys))


def _sum_scores(
    ngrams: _Grams, counts: np.ndarray, backoff: float, leave_one_out: bool
) -> dict[str, np.ndarray]:
    """Sum the word log scores per text, before normalising unigrams by the total word count."""
    words = ngrams.words
    rows, remaining = words.rows(), words.remaining()
    offsets = lengths_to_offsets(
        [np.count_nonzero(remaining > n) for n in range(ngrams.order)]
    )

    def get_counts_by_start(length: int) -> np.ndarray:
        segment = slice(offsets[length - 1], offsets[length])
        valid = remaining >= length
        result = np.zeros(len(rows), np.int64)
        result[valid] = counts[segment] - (
            _count_ngrams_per_document(ngrams.keys[segment], rows[valid])
            if leave_one_out
            else 0
        )
        return result

    context_counts = get_counts_by_start(1)
    is_unknown = context_counts == 0
    frequency = context_counts + 1.0
    matched_order = np.ones(len(rows), np.int64)
    for length in range(2, ngrams.order + 1):
        ngram_counts = get_counts_by_start(length)
        match_starts = np.flatnonzero(
            (ngram_counts > 0) & (context_counts >= ngram_counts)
        )
        frequency[match_starts + length - 1] = (
            ngram_counts[match_starts] / context_counts[match_starts]
        )
        matched_order[match_starts + length - 1] = length
        context_counts = ngram_counts
    backoff_steps = (
        np.minimum(words.counts[rows] - remaining + 1, ngrams.order) - matched_order
    )

    def sum_per_text(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        return np.bincount(rows, values, len(words.counts)).astype(dtype)

    return {
        "n_words": words.counts,
        "n_unigram": sum_per_text(matched_order == 1),
        "n_unknown": sum_per_text(is_unknown),
        "n_backed_off": sum_per_text(backoff_steps > 0),
        "logs": sum_per_text(
            np.log10(frequency) + backoff_steps * math.log10(backoff), float
        ),
    }


def _count_ngrams_per_document(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    salted_keys = keys + mix64(rows.view(np.uint64) * GOLDEN_GAMMA)
    _, inverse, counts = np.unique(salted_keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _sum_as_literal(df: DataFrame, value: Column) -> Column:
    return F.lit(df.agg(F.sum(value)).first()[0] or 0).cast("long")
