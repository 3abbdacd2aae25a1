"""Derive the trigrams a text must contain to match a regular expression (based on Cox 2012).

Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves patterns of either case.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser

# Larger sets of alternatives are not selective enough to be worth enumerating.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: AND if `all` is true, otherwise OR."""

    all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in this query and its subqueries."""
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    return _analyze_sequence(_parser.parse(pattern, re.ASCII)).loosened().query


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (query.terms if query.all else {query} for query in queries)
    return Query(True, frozenset().union(*terms))


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    if MATCH_ALL in queries:
        return MATCH_ALL
    return next(iter(queries)) if len(queries) == 1 else Query(False, queries)


def _contains_any(strings: Iterable[bytes]) -> Query:
    return _any_of(
        Query(True, frozenset(string[i : i + 3] for i in range(len(string) - 2)))
        for string in strings
    )


@dataclass(frozen=True)
class _Matches:
    """Constraints on the strings a pattern can match.

    Every match has a prefix in `starts`, has a suffix in `ends` and satisfies `query`. If `exact`
    is true, both sets contain the complete set of matches.
    """

    starts: frozenset[bytes] = frozenset({b""})
    ends: frozenset[bytes] = frozenset({b""})
    query: Query = MATCH_ALL
    exact: bool = False

    @classmethod
    def exactly(cls, strings: Iterable[bytes]) -> "_Matches":
        strings = frozenset(strings)
        return cls(strings, strings, exact=True)

    def loosened(self) -> "_Matches":
        """Return a copy with trigrams moved into the query and affixes truncated to two bytes."""
        query = _contains_any(self.starts) if self.exact else self.query
        prefixes = {prefix[:2] for prefix in self.starts}
        suffixes = {suffix[-2:] for suffix in self.ends}
        return _Matches(frozenset(prefixes), frozenset(suffixes), query)

    def then(self, other: "_Matches") -> "_Matches":
        """Return the constraints for this pattern concatenated with `other`."""
        if (
            self.exact
            and other.exact
            and len(self.ends) * len(other.starts) <= _MAX_STRINGS
        ):
            return _Matches.exactly(
                left + right for left in self.ends for right in other.starts
            )
        first, second = self.loosened(), other.loosened()
        boundary_strings = frozenset(
            left + right for left in first.ends for right in second.starts
        )
        if len(boundary_strings) > _MAX_STRINGS:
            return _Matches(
                first.starts, second.ends, _all_of([first.query, second.query])
            )
        query = _all_of([first.query, second.query, _contains_any(boundary_strings)])
        prefixes = (
            boundary_strings if self.exact and first.ends == self.ends else first.starts
        )
        suffixes = (
            boundary_strings
            if other.exact and second.starts == other.starts
            else second.ends
        )
        return _Matches(prefixes, suffixes, query).loosened()


def _analyze_sequence(nodes: Iterable[tuple]) -> _Matches:
    parts = (_analyze_node(operator.name, argument) for operator, argument in nodes)
    return reduce(_Matches.then, parts, _Matches.exactly([b""]))


def _analyze_alternation(branches: list[_Matches]) -> _Matches:
    if all(branch.exact for branch in branches):
        return _Matches.exactly(
            string for branch in branches for string in branch.starts
        )
    branches = [branch.loosened() for branch in branches]
    return _Matches(
        frozenset().union(*(branch.starts for branch in branches)),
        frozenset().union(*(branch.ends for branch in branches)),
        _any_of(branch.query for branch in branches),
    )


def _analyze_node(operator: str, argument: object) -> _Matches:
    match operator, argument:
        case "LITERAL", code_point:
            return _Matches.exactly([chr(code_point).encode().lower()])
        case "IN", members:
            return _analyze_character_class(members)
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            return _analyze_repetition(_analyze_sequence(body), min_count, max_count)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _Matches.exactly([b""])
    return _Matches()


def _analyze_character_class(members: list[tuple]) -> _Matches:
    code_points = []
    for operator, argument in members:
        if operator.name == "LITERAL":
            code_points.append(argument)
        elif (
            operator.name == "RANGE"
            and argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE
        ):
            code_points.extend(range(argument[0], argument[1] + 1))
        else:
            return _Matches()
    strings = {chr(code_point).encode().lower() for code_point in code_points}
    return (
        _Matches.exactly(strings)
        if len(strings) <= _MAX_CHAR_CLASS_SIZE
        else _Matches()
    )


def _analyze_repetition(body: _Matches, min_count: int, max_count: int) -> _Matches:
    if min_count == 0:
        return (
            _analyze_alternation([body, _Matches.exactly([b""])])
            if max_count == 1
            else _Matches()
        )
    unrolled = reduce(_Matches.then, [body] * min(min_count, 3))
    return unrolled if min_count == max_count <= 3 else unrolled.loosened()
