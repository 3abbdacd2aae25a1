"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Identity terms grouped by category. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "gay lesbian bisexual transgender queer straight heterosexual homosexual",
        "black white asian african european hispanic latino arab mexican chinese indian american",
        "muslim jewish christian catholic protestant hindu buddhist sikh atheist",
        "muslims jews christians catholics protestants hindus buddhists sikhs atheists",
        "woman man girl boy",
        "women men girls boys",
        "immigrants refugees foreigners natives",
        "elderly young blind deaf disabled",
        "muslime juden christen frauen männer schwule lesben ausländer",
        "musulmans juifs chrétiens femmes hommes homosexuels lesbiennes étrangers",
        "musulmanes judíos cristianos mujeres hombres homosexuales lesbianas extranjeros",
    )
)


class IdentitySwapper:
    """Rewrites sentences by replacing each identity term with another from the same group."""

    def __init__(
        self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS, max_swaps: int = 3
    ) -> None:
        self._swaps = max_swaps
        self._others = {
            term: [other for other in group if other != term]
            for group in term_groups
            if len(group) > 1
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield up to `max_swaps` lowercase (original, swapped) pairs per sentence with identity terms."""
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            words = re.findall(r"\w+", sentence)
            if not self._others.keys().isdisjoint(words):
                seed = zlib.crc32(sentence.encode())
                variants = {
                    self._swapped(words, seed + offset) for offset in range(self._swaps)
                }
                yield from ((" ".join(words), variant) for variant in sorted(variants))

    def _swapped(self, words: list[str], seed: int) -> str:
        candidates_per_word = (self._others.get(word, [word]) for word in words)
        return " ".join(
            candidates[seed % len(candidates)] for candidates in candidates_per_word
        )
