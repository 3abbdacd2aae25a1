"""Load a SentencePiece model into NumPy lookup tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

from tradewind.llm.core.arrays import find_sorted
from tradewind.llm.core.words import GOLDEN_GAMMA

SPACE = "▁"
# Sentinels returned by `Vocabulary.probe` when a hash does not match a complete piece.
NOTHING, PREFIX = -2, -1
# SentencePiece's score penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_BITS = 20


@dataclass(frozen=True)
class Merges:
    """The sequence of BPE merges that builds each piece from its characters.

    Merge `step` has priority `priority[piece, step]`, or negative infinity once fully merged.
    `first[piece, step]` and `last[piece, step]` are the first and last symbols before that merge.
    A piece's key is `hashes[piece]`, and appending the piece multiplies a key by `shifts[piece]`.
    """

    priority: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    shifts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a unigram or BPE model. Memory use depends on the model, not the corpus.

    `keys` holds the sorted hashes of all pieces and prefixes, and `found` their ids or `PREFIX`.
    `surfaces` holds the bytes that each id decodes to. `byte_ids` is None without byte fallback.
    """

    model: bytes
    keys: np.ndarray
    found: np.ndarray
    scores: np.ndarray
    neighbours: np.ndarray
    merges: Merges | None
    surfaces: pa.Array
    unknown_id: int
    byte_ids: np.ndarray | None
    dummy_prefix: bool

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's piece id, `PREFIX` for a prefix-only match, or `NOTHING` if absent."""
        indices = find_sorted(self.keys, hashes)
        return np.where(indices >= 0, self.found[indices], NOTHING)

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Flag adjacent code point pairs that may occur in a piece; False means they never do."""
        return self.neighbours[_pair_slots(code_points[:-1], code_points[1:])]


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one code point. The empty string has hash 0."""
    return hashes * GOLDEN_GAMMA + code_points + 1


def load_vocabulary(path: str) -> Vocabulary:
    """Load a `.model` file. Only the driver needs the file; tasks receive the lookup tables."""
    content = Path(path).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    piece_types = model.SentencePiece
    spec = model.trainer_spec
    if (
        spec.model_type not in (spec.UNIGRAM, spec.BPE)
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models that mark the starts of words are supported"
        )
    if any(
        entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")

    piece_to_id = {
        entry.piece: i
        for i, entry in enumerate(model.pieces)
        if entry.type == piece_types.NORMAL
    }
    unknown_id = next(
        i for i, entry in enumerate(model.pieces) if entry.type == piece_types.UNKNOWN
    )
    scores = np.array([entry.score for entry in model.pieces])
    scores[unknown_id] = scores.min() - _UNKNOWN_PENALTY
    merges = None
    if spec.model_type == spec.BPE:
        merges, piece_to_id = _replay_merges(piece_to_id, scores.tolist())
    hash_to_id = {key: PREFIX for piece in piece_to_id for key in _prefix_hashes(piece)}
    hash_to_id |= {
        _prefix_hashes(piece)[-1]: piece_id for piece, piece_id in piece_to_id.items()
    }

    special_surfaces = {piece_types.UNKNOWN: spec.unk_surface, piece_types.CONTROL: ""}
    surfaces = [
        (
            bytes.fromhex(entry.piece[3:5])
            if entry.type == piece_types.BYTE
            else special_surfaces.get(entry.type, entry.piece)
            .replace(SPACE, " ")
            .encode()
        )
        for entry in model.pieces
    ]
    byte_ids = [
        i for i, entry in enumerate(model.pieces) if entry.type == piece_types.BYTE
    ]
    return Vocabulary(
        model=content,
        keys=np.array(sorted(hash_to_id), np.uint64),
        found=np.array([hash_to_id[key] for key in sorted(hash_to_id)], np.int32),
        scores=scores,
        neighbours=_build_adjacency_table(piece_to_id),
        merges=merges,
        surfaces=pa.array(surfaces, pa.large_binary()),
        unknown_id=unknown_id,
        byte_ids=(
            np.array(sorted(byte_ids, key=surfaces.__getitem__)) if byte_ids else None
        ),
        dummy_prefix=model.normalizer_spec.add_dummy_prefix,
    )


def _prefix_hashes(piece: str) -> list[int]:
    multiplier = int(GOLDEN_GAMMA)
    values = (ord(character) + 1 for character in piece)
    return list(
        accumulate(values, lambda acc, value: (acc * multiplier + value) % 2**64)
    )


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(2053) + right) & (1 << _PAIR_BITS) - 1


def _build_adjacency_table(piece_to_id: Mapping[str, int]) -> np.ndarray:
    pairs = {pair for piece in piece_to_id for pair in pairwise(map(ord, piece))}
    table = np.zeros(1 << _PAIR_BITS, bool)
    table[_pair_slots(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)] = True
    return table


def _replay_merges(
    piece_to_id: Mapping[str, int], scores: list[float]
) -> tuple[Merges, dict[str, int]]:
    """Return each piece's BPE merge sequence and the pieces reachable through merging."""
    shape = len(scores), max(map(len, piece_to_id))
    priority = np.full(shape, -np.inf, np.float32)
    first, last = np.zeros((2, *shape), np.int32)
    hashes, shifts = np.zeros((2, len(scores)), np.uint64)
    reachable = {}
    for piece, piece_id in piece_to_id.items():
        if not all(character in piece_to_id for character in piece):
            raise ValueError(f"the piece {piece!r} has a character that is no piece")
        hashes[piece_id], shifts[piece_id] = _prefix_hashes(piece)[-1], pow(
            int(GOLDEN_GAMMA), len(piece), 2**64
        )
        symbols = list(piece)
        for step in range(len(piece)):
            first[piece_id, step], last[piece_id, step] = (
                piece_to_id[symbols[0]],
                piece_to_id[symbols[-1]],
            )
            pairs = enumerate(left + right for left, right in pairwise(symbols))
            candidates = [
                (-scores[piece_to_id[merged]], pos, merged)
                for pos, merged in pairs
                if merged in piece_to_id
            ]
            if not candidates:
                break
            cost, pos, merged = min(candidates)
            priority[piece_id, step], symbols[pos : pos + 2] = -cost, [merged]
        if len(symbols) == 1:
            reachable[piece] = piece_id
    return Merges(priority, first, last, hashes, shifts), reachable
