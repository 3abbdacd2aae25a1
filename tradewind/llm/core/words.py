"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradewind.llm.core.arrays import (
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
)

# SplitMix64 constants: the increment and the two multipliers, all odd.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = values ^ values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at the given `offsets` from each position into one hash per window.

    Values past the end are treated as 0. The caller must drop windows that cross a row boundary.
    """
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return combined


@dataclass(frozen=True)
class TextBytes:
    """A batch of texts stored as a flat UTF-8 byte array, with a newline after each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "TextBytes":
        """Flatten `texts`, which must be non-null and valid UTF-8."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        return cls(*flat_bytes(pc.binary_join_element_wise(texts, empty, newline)))

    def classify(self, classify_char: Callable[[str], int]) -> np.ndarray:
        """Label each byte with the class of the character it belongs to.

        `classify_char` must return a value below 256 and is called once per distinct character.
        """
        ascii_lookup = bytes(classify_char(chr(byte)) for byte in range(0x80)) + bytes(
            0x80
        )
        classes = np.frombuffer(bytearray(self.data).translate(ascii_lookup), np.uint8)
        lead_indices = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2 + (self.data[lead_indices] >= 0xE0) + (self.data[lead_indices] >= 0xF0)
        )
        multibyte_indices = concat_ranges(lead_indices, widths)
        code_points = np.frombuffer(
            self.data[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        counts = np.bincount(code_points)
        class_lookup = np.zeros(len(counts), np.uint8)
        class_lookup[counts > 0] = [
            classify_char(chr(code)) for code in np.flatnonzero(counts)
        ]
        classes[multibyte_indices] = np.repeat(class_lookup[code_points], widths)
        return classes

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32).astype(np.int64)

    def words(self, word_mask: np.ndarray) -> "Words":
        """Return each contiguous run in `word_mask` as a word. The mask must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as word byte spans and per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return row_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix` bytes."""
        lengths = self.ends - self.starts
        if prefix:
            lengths = np.minimum(lengths, prefix)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        head_chunks = (
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(head_chunks + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = uint64_windows[self.starts[word_indices] + byte_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        tail_chunks = mix64(tail_chunks - byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes


def tokenize_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts into lowercase runs of letters, marks and digits, dropping punctuation."""
    text_bytes = TextBytes.of(pc.utf8_lower(texts))
    word_mask = text_bytes.classify(lambda char: unicodedata.category(char)[0] in "LMN")
    return text_bytes.words(word_mask.view(bool))
