"""Viterbi segmentation of words into pieces, vectorized with NumPy.

Words of equal length are batched and processed one character per step. Substrings ending there are
looked up by hash in the sorted piece keys, and one `argmax` selects every word's backpointer.

For a unigram model, the best path has the highest score. BPE scores only rank merges, but the BPE
encoding is the unique path on which no two adjacent pieces would merge if encoded in isolation.
All other transitions score negative infinity, so the same search gives exact BPE.
"""

from itertools import pairwise

import numpy as np

from tradewind.llm.core.arrays import run_starts
from tradewind.llm.core.words import GOLDEN_GAMMA
from tradewind.llm.tokenization.vocabulary import NOTHING, Vocabulary, extend_hashes

_CACHE_BITS = 20


class Segmenter:
    """Segments words, using a fixed-size cache of which pieces can be adjacent."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memo = np.full(1 << _CACHE_BITS, -1, np.int64)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point of the concatenated words, or -1.

        Long words rarely share a length, so lengths are rounded up to four significant bits for
        batching. Padding follows the end of a word and cannot affect its path.
        """
        ids_by_end = np.full(len(code_points), -1, np.int32)
        lengths = np.diff(offsets)
        pad_multiple = 1 << np.maximum(np.log2(lengths).astype(int) - 3, 0)
        padded_lengths = lengths + -lengths % pad_multiple
        order = np.argsort(padded_lengths)
        for start, end in pairwise([*run_starts(padded_lengths[order]), len(order)]):
            bucket = order[start:end]
            positions = offsets[bucket] + np.arange(padded_lengths[bucket[0]])[:, None]
            piece_ids, piece_lengths = self._backpointers(
                code_points.take(positions, mode="clip")
            )
            word_indices = np.arange(len(bucket))
            ends = lengths[bucket]
            while len(word_indices):
                ids_by_end[positions[ends - 1, word_indices]] = piece_ids[
                    ends, word_indices
                ]
                ends = ends - piece_lengths[ends, word_indices]
                word_indices = word_indices[ends > 0]
                ends = ends[ends > 0]
        return ids_by_end

    def _backpointers(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path's last piece and its length per position (row) and word (column)."""
        vocabulary, (length, n_words) = self._vocabulary, code_points.shape
        best_scores = np.zeros((length + 1, n_words))
        piece_ids = np.full((length + 1, n_words), vocabulary.unknown_id, np.int32)
        piece_lengths = np.zeros((length + 1, n_words), np.int32)
        all_words = np.arange(n_words)
        # Track substrings that end at the current position and are a prefix of some piece.
        word_indices = all_words[:0]
        prefix_lengths = all_words[:0]
        hashes = np.zeros(0, np.uint64)
        for end in range(1, length + 1):
            word_indices = np.concatenate([word_indices, all_words])
            prefix_lengths = np.concatenate([prefix_lengths + 1, np.ones(n_words, int)])
            hashes = np.concatenate([hashes, np.zeros(n_words, np.uint64)])
            hashes = extend_hashes(hashes, code_points[end - 1][word_indices])
            matches = vocabulary.probe(hashes)
            is_active = matches != NOTHING
            matches[-n_words:][matches[-n_words:] < 0] = vocabulary.unknown_id

            edges = np.flatnonzero(matches >= 0)
            origins = (end - prefix_lengths[edges]) * n_words + word_indices[edges]
            if vocabulary.merges:
                is_allowed = self._stay_apart(
                    piece_ids.ravel()[origins], matches[edges]
                )
                edges = edges[is_allowed]
                origins = origins[is_allowed]
            # Order candidates longest first so that the longest piece wins ties.
            max_length = prefix_lengths[0]
            cells = word_indices[edges], max_length - prefix_lengths[edges]
            scores = np.full((n_words, max_length), -np.inf)
            ids = np.empty((n_words, max_length), np.int32)
            scores[cells] = (
                best_scores.ravel()[origins] + vocabulary.scores[matches[edges]]
            )
            ids[cells] = matches[edges]
            best_indices = scores.argmax(axis=1)
            best_scores[end], piece_ids[end] = (
                scores[all_words, best_indices],
                ids[all_words, best_indices],
            )
            piece_lengths[end] = max_length - best_indices
            word_indices = word_indices[is_active]
            prefix_lengths = prefix_lengths[is_active]
            hashes = hashes[is_active]
        return piece_ids, piece_lengths

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces."""
        pair_keys = left.astype(np.int64) << 32 | right.astype(np.int64) << 1
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(
            np.int64
        )
        cached = self._memo[slots]
        misses = np.flatnonzero(cached & ~1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_valid_pair = self._replay(
                unique_keys >> 32, unique_keys >> 1 & 0x7FFFFFFF
            )
            self._memo[slots[misses]] = cached[misses] = (unique_keys | is_valid_pair)[
                inverse
            ]
        return cached & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges; return True where no cross-boundary merge takes priority."""
        merges = self._vocabulary.merges
        unknown_id = self._vocabulary.unknown_id
        is_valid_pair = np.ones(len(left), bool)
        active_pairs = np.flatnonzero((left != unknown_id) & (right != unknown_id))
        left_step = right_step = np.zeros(len(active_pairs), int)
        while len(active_pairs):
            left_index = (left[active_pairs], left_step)
            right_index = (right[active_pairs], right_step)
            left_symbol = merges.last[left_index]
            right_symbol = merges.first[right_index]
            key = (
                merges.hashes[left_symbol] * merges.shifts[right_symbol]
                + merges.hashes[right_symbol]
            )
            merged_ids = self._vocabulary.probe(key)
            cross_priority = np.where(
                merged_ids >= 0, self._vocabulary.scores[merged_ids], -np.inf
            )
            left_priority = merges.priority[left_index]
            right_priority = merges.priority[right_index]
            # Break priority ties in favor of the leftmost merge.
            crosses_boundary = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_valid_pair[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_step = (left_step + (left_priority >= right_priority))[is_active]
            right_step = (right_step + (left_priority < right_priority))[is_active]
            active_pairs = active_pairs[is_active]
        return is_valid_pair
