"""Per-document text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import find_sorted, text_slices
from tradewind.llm.core.words import (
    GOLDEN_GAMMA,
    TextBytes,
    Words,
    mix64,
    window_hashes,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_lettered_words",
    "n_short_words",
    "n_exclaimed_words",
    "n_sentence_ends",
    "n_doubled_words",
    "n_echoed_words",
)

_WINDOW = 8
_SPACES = " \t\n\v\f\r"
_IN_WORD, _SYMBOL, _LETTER, _CAPITAL, _EXCLAMATION, _SENTENCE_END = (
    1 << bit for bit in range(6)
)


def text_measures(text: Column) -> Column:
    """Return a struct of `MEASURES` for valid, non-null text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words and `n_symbols` counts the characters `#*$%&|<>`.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words in 8-word windows that occur more than once. A word is short if
    it is two or three bytes and ends in a letter, doubled if it equals the previous word, and
    echoed if it equals any of the previous eight words.
    """

    def compute_measures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_measures(texts[chunk]) for chunk in text_slices(texts)]
        )

    return F.arrow_udf(
        compute_measures, ", ".join(f"{name} long" for name in MEASURES)
    )(text)


def _character_flags(character: str) -> int:
    return (
        _IN_WORD * (character not in _SPACES)
        | _SYMBOL * (character in "#*$%&|<>")
        | _LETTER * character.isalpha()
        | _CAPITAL * character.isupper()
        | _EXCLAMATION * (character == "!")
        | _SENTENCE_END * (character in ".?!。")
    )


def _compute_text_measures(texts: pa.Array) -> pa.Array:
    text_bytes = TextBytes.of(texts)
    byte_flags = text_bytes.classify(_character_flags)
    words = text_bytes.words(byte_flags & _IN_WORD > 0)
    char_flags = byte_flags * (text_bytes.data & 0xC0 != 0x80)
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    measures = {
        "word_chars": text_bytes.count(char_flags & _IN_WORD > 0),
        "n_symbols": text_bytes.count(char_flags & _SYMBOL > 0),
        "n_letters": text_bytes.count(char_flags & _LETTER > 0),
        "n_capitals": text_bytes.count(char_flags & _CAPITAL > 0),
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
        **_compute_word_measures(words, byte_flags),
    }
    return pa.StructArray.from_arrays([measures[name] for name in MEASURES], MEASURES)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _compute_word_measures(
    words: Words, byte_flags: np.ndarray
) -> dict[str, np.ndarray]:
    rows = words.rows()
    # Salt the hashes with the row index so that words from different texts do not match.
    hashes = words.hashes() + mix64(rows.view(np.uint64) * GOLDEN_GAMMA)
    last_flags = byte_flags[words.ends - 1]
    masks = {
        "n_repeat_words": _in_repeated_windows(hashes, words.remaining()),
        "n_lettered_words": np.bitwise_or.reduceat(byte_flags, words.starts) & _LETTER
        > 0,
        "n_short_words": np.isin(words.ends - words.starts, (2, 3))
        & (last_flags & _LETTER > 0),
        "n_exclaimed_words": last_flags & _EXCLAMATION > 0,
        "n_sentence_ends": last_flags & _SENTENCE_END > 0,
        "n_doubled_words": _matches_recent_hash(hashes, 1),
        "n_echoed_words": _matches_recent_hash(hashes, _WINDOW),
    }
    n_texts = len(words.counts)
    counts = {
        name: np.bincount(rows[mask], minlength=n_texts) for name, mask in masks.items()
    }
    return {"n_words": words.counts, **counts}


def _matches_recent_hash(hashes: np.ndarray, max_lag: int) -> np.ndarray:
    matches = np.zeros(len(hashes), bool)
    for lag in range(1, max_lag + 1):
        matches[lag:] |= hashes[lag:] == hashes[:-lag]
    return matches


def _in_repeated_windows(hashes: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(remaining >= _WINDOW)
    windows = window_hashes(hashes, range(_WINDOW))[starts]
    ordered = np.sort(windows)
    repeat_starts = starts[
        find_sorted(ordered[1:][ordered[1:] == ordered[:-1]], windows) >= 0
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
