"""Quality filtering by weak supervision.

Cheap heuristic rules each vote "good" or "bad" on a document, or abstain. Expectation-maximisation
estimates each rule's class-conditional vote probabilities without labels (Dawid and Skene 1979).
Filtering uses the posterior probability, so a single unreliable rule cannot reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.optimise import logistic
from tradewind.llm.core.tables import read_table, sanitize_text
from tradewind.llm.filters.text_measures import text_measures
from tradewind.storage.scratch import materialize

BAD, ABSTAIN, GOOD = range(3)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function on the ratio `part / whole`: good within `good`, bad outside `tolerable`."""

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_whole: int = 10

    def vote(self, measures: Column) -> Column:
        """Return `GOOD` or `BAD`, or `ABSTAIN` for a borderline ratio or `whole` below `min_whole`."""
        ratio = F.try_divide(measures[self.part], measures[self.whole])
        return (
            F.when(measures[self.whole] < self.min_whole, ABSTAIN)
            .when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    QualityRule(
        "letters", "n_letters", "word_chars", good=(0.9, 1), tolerable=(0.75, 1)
    ),
    QualityRule(
        "capitals", "n_capitals", "n_letters", good=(0, 0.15), tolerable=(0, 0.3)
    ),
    QualityRule(
        "exclamations",
        "n_exclaimed_words",
        "n_words",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    QualityRule(
        "lettered_words",
        "n_lettered_words",
        "n_words",
        good=(0.92, 1),
        tolerable=(0.8, 1),
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3.5, 8), tolerable=(3, 10)
    ),
    QualityRule(
        "short_words",
        "n_short_words",
        "n_words",
        good=(0.12, 0.6),
        tolerable=(0.04, 0.8),
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        good=(0.02, 0.3),
        tolerable=(0.003, 0.5),
    ),
    QualityRule(
        "doubled_words",
        "n_doubled_words",
        "n_words",
        good=(0, 0.06),
        tolerable=(0, 0.2),
    ),
    QualityRule(
        "echoed_words", "n_echoed_words", "n_words", good=(0, 0.2), tolerable=(0, 0.35)
    ),
    QualityRule(
        "repeated_passages",
        "n_repeat_words",
        "n_words",
        good=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.4), min_whole=3
    ),
)

# Prior vote probabilities (bad, abstain, good) for bad and good documents, and the prior's weight
# as a pseudo-count of documents. The prior prevents label switching when the corpus is small or
# contains only one class.
_PRIOR_VOTES = np.array([[0.3, 0.15, 0.55], [0.005, 0.095, 0.9]])
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and conditional vote probabilities `votes[is_good, rule, vote]`."""

    rules: Sequence[QualityRule]
    good_share: float
    votes: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        bad = self.votes[0] * (1 - self.good_share)
        good = self.votes[1] * self.good_share
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def probability(self, measures: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes.

        Abstentions are ignored because rules abstain on any short text, not just low-quality text.
        """
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, log_ratios in zip(self.rules, np.log(self.votes[1] / self.votes[0])):
            log_ratios[ABSTAIN] = 0
            log_odds += F.lit(log_ratios.tolist())[rule.vote(measures)]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    df: DataFrame,
    measures: Column,
    rules: Sequence[QualityRule] = RULES,
    iterations: int = 100,
) -> LabelModel:
    """Fit a label model to the rules' votes on all rows of `df`.

    Spark counts the documents per vote pattern. These counts are sufficient statistics, and there
    are at most 3 ** len(rules) patterns to collect regardless of corpus size.
    """
    pattern = F.array(*(rule.vote(measures).cast("byte") for rule in rules))
    pattern_counts = (
        df.select(pattern.alias("pattern")).groupBy("pattern").count().collect()
    )
    patterns = np.array(
        [row["pattern"] for row in sorted(pattern_counts)], int
    ).reshape(-1, len(rules))
    doc_counts = np.array([row["count"] for row in sorted(pattern_counts)], float)
    one_hot = np.eye(3)[patterns]

    good_share = 0.5
    vote_probs = np.repeat(_PRIOR_VOTES[:, None], len(rules), axis=1)
    for _ in range(iterations):
        log_ratios = np.einsum(
            "prv,rv->p", one_hot, np.log(vote_probs[1] / vote_probs[0])
        )
        posterior = logistic(np.log(good_share / (1 - good_share)) + log_ratios)
        weights = np.stack([1 - posterior, posterior]) * doc_counts
        class_counts = weights.sum(axis=1) + _PRIOR_DOCUMENTS
        vote_counts = (
            np.einsum("cp,prv->crv", weights, one_hot)
            + _PRIOR_DOCUMENTS * _PRIOR_VOTES[:, None]
        )
        good_share = class_counts[1] / class_counts.sum()
        vote_probs = vote_counts / class_counts[:, None, None]
    return LabelModel(rules, float(good_share), vote_probs)


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's base measures, `base_failed`, `kept`, `quality` and `objections`.

    `base_failed` is true if a document has under 20 words, or over 30% of them are in repeated
    passages. Otherwise it is `kept` if `quality`, the probability that it is good, is at least
    `min_probability`. `objections` is a comma-separated list of the rules that voted `BAD`.

    Returns one row per input row, including null or duplicate ids. Null text is treated as empty
    and fails the length check. Texts are not truncated. Other columns are ignored, and empty input
    produces an empty result.
    """
    measures_df = materialize(
        docs.select("doc_id", text_measures(sanitize_text()).alias("measures"))
    )
    measures = F.col("measures")
    quality = fit_label_model(measures_df, measures, rules).probability(measures)
    failed_rules = (F.when(rule.vote(measures) == BAD, rule.name) for rule in rules)
    base_measures = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return measures_df.select(
        "doc_id",
        *(measures[name].alias(name) for name in base_measures),
        _fails_base_checks(measures).alias("base_failed"),
        (~_fails_base_checks(measures) & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        F.concat_ws(",", *failed_rules).alias("objections"),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their columns.

    Measures are computed twice, once to fit and once to filter, to avoid shuffling the documents.
    """
    measures = text_measures(sanitize_text())
    quality = fit_label_model(docs, measures, rules).probability(measures)
    return docs.filter(~_fails_base_checks(measures) & (quality >= min_probability))


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return score_quality(read_table(spark, data_dir, "documents"))


def _fails_base_checks(measures: Column) -> Column:
    n_words = measures["n_words"]
    return (n_words < 20) | (100 * measures["n_repeat_words"] > 30 * n_words)
