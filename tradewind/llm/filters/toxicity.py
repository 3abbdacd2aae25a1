"""A toxicity classifier trained to be invariant to identity terms.

Abusive text often names the groups it targets, so a naive classifier learns to flag any mention of
them. To counter this, identity terms in the labelled sentences are swapped and the loss penalises
the squared change in log odds (counterfactual logit pairing, Garg et al. 2019).

The model is a sparse logistic regression on the frequencies of words, word stems and bigrams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import (
    find_sorted,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    split_batches,
    text_slices,
)
from tradewind.llm.core.optimise import logistic, minimise
from tradewind.llm.core.selection import bounded_sample
from tradewind.llm.core.tables import read_table, select_id_and_text, sanitize_text
from tradewind.llm.core.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    tokenize_words,
    window_hashes,
)
from tradewind.llm.filters.identity_terms import IDENTITY_TERMS, IdentitySwapper
from tradewind.operators.joins import LookupTable
from tradewind.storage.scratch import materialize, scratch_scope

_STEM_BYTES = range(3, 8)
# A feature's value is ln(1 + occurrences per _RATE_WORDS words), with text length smoothed by adding
# _PADDING_WORDS. A single occurrence therefore carries more weight in a short text than a long one.
_RATE_WORDS, _PADDING_WORDS = 300, 100
# Long texts are also scored in passages of up to this many words, so toxic passages are not diluted.
_PASSAGE_WORDS = 500
# Critical value of the G-test at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.63
_L1, _L2, _L1_ROUNDING = 0.3, 0.1, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: sorted feature hashes, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability: the maximum of its full-text and passage scores."""
        words = tokenize_words(texts)
        occurrences = _find_feature_occurrences(words, self.features)
        n_passages = words.counts // _PASSAGE_WORDS + 1
        rows = row_indices(n_passages)
        passage_starts = (
            words.offsets[rows]
            + concat_ranges(0, n_passages) * words.counts[rows] // n_passages[rows]
        )
        text_scores, passage_scores = (
            _Matrix.of(
                _build_sparse_vectors(*occurrences, offsets), len(self.features)
            ).times(self.weights)
            for offsets in (words.offsets, np.append(passage_starts, words.offsets[-1]))
        )
        max_passage_scores = np.maximum.reduceat(
            passage_scores, lengths_to_offsets(n_passages)[:-1]
        )
        return logistic(self.bias + np.maximum(text_scores, max_passage_scores))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Uses uniform samples of labelled documents and distinct counterfactual pairs, each capped at
    `max_examples`, and the `max_features` most informative features. All text processing runs in
    Spark; only the bounded feature matrix is collected. `pairing_weight` scales the pairing penalty.

    Null labels and labels with no matching document are skipped. Duplicate texts count once and are
    toxic if any of their labels is. With no training examples, every text scores 0.5.
    """
    with scratch_scope():
        valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
        sampled_labels = bounded_sample(valid_labels, "doc_id", max_examples)
        sampled_labels = LookupTable(
            sampled_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
        )
        joined = sampled_labels.join_to(select_id_and_text(docs), "doc_id")
        examples = materialize(
            joined.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        features, strengths = _select_features(examples, max_features)
        example_vectors = _collect_vectors(examples, features, "text")
        pairs = materialize(
            _build_counterfactual_pairs(examples, IdentitySwapper(identity_terms))
        )
        pairs = bounded_sample(pairs, F.struct("before", "after"), max_examples)
        pair_vectors = _collect_vectors(
            pairs.groupBy(pairs.columns).count(), features, *pairs.columns
        )
    return ToxicityModel(
        features,
        *_fit_logistic_regression(
            example_vectors, pair_vectors, strengths, pairing_weight
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its full text.

    Returns one row per input row, including null or duplicate ids. Null and empty texts get the
    bias-only score. Other columns are ignored, and empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.score(texts[chunk]) for chunk in text_slices(texts)])
        )

    return docs.select(
        "doc_id", F.arrow_udf(score_batch, "double")(sanitize_text()).alias("score")
    )


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with about 20% `held_out` from training for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and hashes for each feature type: unigrams, bigrams and stems."""
    hashes = words.hashes()
    bigram_starts = np.flatnonzero(words.remaining() > 1)
    yield np.arange(len(hashes)), hashes
    yield bigram_starts, window_hashes(hashes, (0, 1))[bigram_starts]
    for stem_length in _STEM_BYTES:
        positions = np.flatnonzero(words.ends - words.starts >= stem_length)
        yield positions, ~words.hashes(prefix=stem_length)[positions]


def _find_feature_occurrences(
    words: Words, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and feature index of every occurrence of `features`."""
    prefilter = np.zeros(1 << 18, bool)
    prefilter[features >> 46] = True
    occurrences = []
    for positions, hashes in _extract_features(words):
        candidates = np.flatnonzero(prefilter[(hashes >> 46).view(np.int64)])
        occurrences.append(
            (positions[candidates], find_sorted(features, hashes[candidates]))
        )
    positions, columns = np.hstack(occurrences)
    return positions[columns >= 0], columns[columns >= 0]


def _build_sparse_vectors(
    positions: np.ndarray, columns: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a sparse (`column`, `value`) feature vector for each word range between `offsets`."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    values = np.log1p(
        _RATE_WORDS * counts / (np.diff(offsets)[cells >> 32] + _PADDING_WORDS)
    )
    entries = [cells.astype(np.int32), values.astype(np.float32)]
    row_offsets = np.searchsorted(cells >> 32, np.arange(len(offsets)))
    return list_array(
        pa.StructArray.from_arrays(entries, ["column", "value"]), row_offsets
    )


def _select_features(examples: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by information gain as sorted hashes and absolute log odds ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=4 << 20):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            words = tokenize_words(batch["text"])
            for positions, hashes in _extract_features(words):
                rows = words.rows()[positions]
                first_indices = np.unique(
                    hashes + mix64(rows.view(np.uint64) * GOLDEN_GAMMA),
                    return_index=True,
                )[1]
                unique_hashes, inverse, n = np.unique(
                    hashes[first_indices], return_inverse=True, return_counts=True
                )
                n_toxic = np.bincount(
                    inverse[is_toxic[rows[first_indices]]], minlength=len(unique_hashes)
                )
                yield pa.record_batch(
                    {"feature": unique_hashes.view(np.int64), "n": n, "bad": n_toxic}
                )

    total, total_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    n, n_toxic = F.col("n"), F.col("bad")
    conditional_entropy = _binary_entropy(n_toxic, n) + _binary_entropy(
        total_toxic - n_toxic, total - n
    )
    gain = _binary_entropy(F.lit(total_toxic), F.lit(total)) - conditional_entropy
    prior = (total_toxic + 1) / (total + 2)
    log_odds_ratio = F.log(
        (n_toxic + prior) / (n - n_toxic + 1 - prior) * (1 - prior) / prior
    )
    top_features = (
        examples.mapInArrow(count_features, "feature long, n long, bad long")
        .groupBy("feature")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("bad"))
        .filter((n > 1) & (2 * gain > _SIGNIFICANCE_THRESHOLD))
        .orderBy(gain.desc(), "feature")
        .limit(limit)
        .select("feature", F.abs(log_odds_ratio).alias("strength"))
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(features), top_features["strength"].to_numpy()[np.argsort(features)]


def _binary_entropy(positives: Column, total: Column) -> Column:
    """Return the summed entropy, in nats, of `total` binary labels of which `positives` are 1."""
    terms = (
        F.when(k > 0, k * F.log(total / k)).otherwise(0.0)
        for k in (positives, total - positives)
    )
    return sum(terms)


def _build_counterfactual_pairs(
    examples: DataFrame, swapper: IdentitySwapper
) -> DataFrame:
    """Return sentences containing identity terms, `before` and `after` swapping those terms."""

    def swap_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pairs = [
                pair
                for text in batch["text"].to_pylist()
                for pair in swapper.pairs(text)
            ]
            if pairs:
                yield pa.record_batch(
                    list(map(pa.array, zip(*pairs))), names=["before", "after"]
                )

    return examples.mapInArrow(swap_terms, "before string, after string")


def _collect_vectors(
    sample: DataFrame, features: np.ndarray, *columns: str
) -> pa.Table:
    """Vectorise the text `columns` of a bounded sample and collect it in a deterministic order."""

    def vectorise(texts: pa.Array) -> pa.Array:
        word_chunks = (tokenize_words(texts[chunk]) for chunk in text_slices(texts))
        return pa.concat_arrays(
            [
                _build_sparse_vectors(
                    *_find_feature_occurrences(w, features), w.offsets
                )
                for w in word_chunks
            ]
        )

    vectorise_udf = F.arrow_udf(vectorise, "array<struct<column int, value float>>")
    updates = {"order": F.xxhash64(*columns)} | {
        name: vectorise_udf(name) for name in columns
    }
    return sample.withColumns(updates).toArrow().sort_by("order")


@dataclass(frozen=True)
class _Matrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray, width: int) -> "_Matrix":
        rows = pc.list_parent_indices(vectors)
        columns, values = pc.list_flatten(vectors).flatten()
        return cls(*map(np.asarray, (rows, columns, values)), len(vectors), width)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)


def _fit_logistic_regression(
    examples: pa.Table, pairs: pa.Table, strengths: np.ndarray, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise log loss plus counterfactual and elastic-net penalties.

    Each weight is regularised relative to its feature's strength (Wang and Manning 2012), which
    prevents the many weak features in a long text from dominating the prediction.
    """
    design_matrix, before, after = (
        _Matrix.of(vectors, len(strengths))
        for vectors in (examples["text"], pairs["before"], pairs["after"])
    )
    labels = np.asarray(examples["toxic"], float)
    pair_weights = pairing_weight * pairs["count"].to_numpy()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, scaled = params[0], params[1:]
        weights = scaled * strengths
        smooth_abs = np.hypot(scaled, _L1_ROUNDING)
        logits = bias + design_matrix.times(weights)
        logit_diffs = before.times(weights) - after.times(weights)
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + pair_weights @ logit_diffs**2
        )
        errors = logistic(logits) - labels
        pair_grad = 2 * pair_weights * logit_diffs
        weight_grad = design_matrix.transposed_times(errors)
        weight_grad = (
            weight_grad
            + before.transposed_times(pair_grad)
            - after.transposed_times(pair_grad)
        )
        gradient = np.append(
            errors.sum(), weight_grad * strengths + _L1 * scaled / smooth_abs
        )
        return (
            loss + _L1 * smooth_abs.sum() + _L2 * params @ params,
            gradient + 2 * _L2 * params,
        )

    solution = minimise(objective, np.zeros(len(strengths) + 1), iterations=300)
    return solution[1:] * strengths, float(solution[0])
