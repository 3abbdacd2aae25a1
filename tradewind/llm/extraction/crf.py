"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tradewind.llm.core.arrays import lengths_to_offsets, row_indices
from tradewind.llm.core.optimise import minimise


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled sequences concatenated into flat arrays.

    `lengths` holds the item count of each sequence. `labels` and `sizes` hold each item's label and
    feature count, and `columns` holds the features as indices into `names`.
    """

    lengths: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    names: Sequence[str]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF defined by feature `weights` for label 1 and `transitions[label, next_label]` scores."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    def decode(self, sequences: Sequence[Sequence[Sequence[str]]]) -> np.ndarray:
        """Return the concatenated Viterbi labels of all sequences. Ties resolve to label 0."""
        get_weight = self.weights.get
        scores = [
            sum([get_weight(name, 0.0) for name in item])
            for sequence in sequences
            for item in sequence
        ]
        best_scores = _unary_potentials(np.array(scores))
        steps = _positions_by_step(np.array(list(map(len, sequences)), int))
        backpointers = np.zeros(best_scores.shape, int)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels


def fit_crf(
    sequences: LabelledSequences,
    prior: Mapping[str, float],
    penalty: float = 1.0,
    iterations: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximising conditional likelihood with a Gaussian prior centred on `prior`."""
    item_indices = row_indices(sequences.sizes)
    steps = _positions_by_step(sequences.lengths)
    labels = sequences.labels.astype(int)
    next_indices = np.concatenate([np.zeros(0, int), *steps])
    last_indices = lengths_to_offsets(sequences.lengths)[1:][sequences.lengths > 0] - 1
    observed_counts = np.bincount(
        2 * labels[next_indices - 1] + labels[next_indices], minlength=4
    )
    prior_mean = np.array(
        [0.0] * 4 + [prior.get(name, 0.0) for name in sequences.names]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4].reshape(2, 2)
        scores = np.bincount(item_indices, params[4:][sequences.columns], len(labels))
        unary = _unary_potentials(scores)
        forward, backward = _forward_backward(unary, transitions, steps)
        log_partition = np.logaddexp(*(forward + backward).T)
        errors = np.exp(forward[:, 1] + backward[:, 1] - log_partition) - labels
        suffix_scores = (unary + backward - log_partition[:, None])[
            next_indices, None, :
        ]
        expected_counts = np.exp(
            forward[next_indices - 1, :, None] + transitions + suffix_scores
        ).sum(axis=0)
        feature_gradient = np.bincount(
            sequences.columns, errors[item_indices], len(sequences.names)
        )
        loss = (
            log_partition[last_indices].sum()
            - scores @ labels
            - params[:4] @ observed_counts
        )
        gradient = np.concatenate(
            [expected_counts.ravel() - observed_counts, feature_gradient]
        )
        deviation = params - prior_mean
        return (
            loss + penalty * deviation @ deviation / 2,
            gradient + penalty * deviation,
        )

    best_params = minimise(objective, prior_mean, iterations)
    fitted_weights = dict(zip(sequences.names, best_params[4:].tolist()))
    return LinearChainCRF({**prior, **fitted_weights}, best_params[:4].reshape(2, 2))


def _unary_potentials(scores: np.ndarray) -> np.ndarray:
    return np.stack([np.zeros(len(scores)), scores], axis=1)


def _positions_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat item indices at each time step after the first, across all sequences."""
    starts = lengths_to_offsets(lengths)[:-1]
    return [starts[lengths > step] + step for step in range(1, lengths.max(initial=0))]


def _forward_backward(
    unary: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward (including the item) and backward (excluding it) log scores."""
    forward = unary.copy()
    backward = np.zeros_like(unary)
    for indices in steps:
        prev_scores = forward[indices - 1]
        forward[indices] += np.logaddexp(
            prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
        )
    for indices in reversed(steps):
        next_scores = unary[indices] + backward[indices]
        transposed = transitions.T
        backward[indices - 1] = np.logaddexp(
            next_scores[:, :1] + transposed[0], next_scores[:, 1:] + transposed[1]
        )
    return forward, backward
