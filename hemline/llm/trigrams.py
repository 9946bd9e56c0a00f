"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

Any text that matches a regex also satisfies its query, so only the candidates returned by the index
need to be searched (Cox, 2012). Trigrams are UTF-8 bytes with ASCII letters lowercased.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from re import _parser as syntax

import numpy as np

# Maximum number of exact matching strings to enumerate for a subexpression.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR query over ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    @property
    def trigrams(self) -> frozenset[bytes]:
        """All trigrams referenced by this query and its subqueries."""
        return frozenset().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(needs_all=True, terms=frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


# Result of analyzing a subexpression: the exact set of strings it matches, or a query as a fallback.
_MatchInfo = set[bytes] | TrigramQuery


def derive_query(pattern: re.Pattern) -> TrigramQuery:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _MatchInfo:
    return _analyze_concatenation(
        [_analyze_node(operator, argument, flags) for operator, argument in nodes]
    )


def _analyze_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    required, exact_set = [], {b""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            required += [_as_query(exact_set), part]
            exact_set = {b""}
        elif len(exact_set) * len(part) <= _MAX_EXACT_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
        else:
            required.append(_as_query(exact_set))
            exact_set = part
    return _all_of([*required, _as_query(exact_set)]) if required else exact_set


def _analyze_alternation(parts: Sequence[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(part, set) for part in parts)
        and len(exact_set := set().union(*parts)) <= _MAX_EXACT_STRINGS
    ):
        return exact_set
    return _any_of(map(_as_query, parts))


def _analyze_node(operator: object, argument: object, flags: int) -> _MatchInfo:
    match operator, argument:
        case syntax.LITERAL, code:
            # Unicode case folding lets even ASCII letters match characters that the index does not fold.
            if (
                flags & re.IGNORECASE
                and not flags & re.ASCII
                and (code > 127 or chr(code).lower() in "iks")
            ):
                return MATCH_ALL
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code, flags)
                    for code in range(low, high + 1)
                ]
            )
        case syntax.IN, members:
            return _analyze_alternation(
                [_analyze_node(*member, flags) for member in members]
            )
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch, flags) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, add_flags, del_flags, body):
            del_flags |= re.ASCII if add_flags & re.UNICODE else 0
            return _analyze_sequence(body, (flags | add_flags) & ~int(del_flags))
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            n_min,
            n_max,
            body,
        ):
            body_info = _analyze_sequence(body, flags)
            if (n_min, n_max) == (0, 1):
                return _analyze_alternation([body_info, {b""}])
            return _analyze_concatenation(
                [body_info] * min(n_min, 3)
                + ([] if n_min == n_max <= 3 else [MATCH_ALL])
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return {b""}
    return MATCH_ALL


class TrigramIndex:
    """Inverted index from each of the given ``trigrams`` to the sorted indices of the texts containing it."""

    def __init__(self, texts: Sequence[bytes], trigrams: frozenset[bytes]):
        self._everyone = np.arange(len(texts))
        buffer = b"\0".join([*texts, b"\0\0\0"]).lower()
        # Read four bytes at every offset and keep the first three as the trigram.
        codes = np.ndarray(len(buffer) - 3, "<u4", buffer, strides=1) & 0xFFFFFF
        offsets = np.flatnonzero(_build_membership_table(trigrams)[codes])
        text_indices = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), offsets, side="right"
        )
        self._postings = np.unique(codes[offsets].astype(np.int64) << 32 | text_indices)

    def candidates(self, term: bytes | TrigramQuery) -> np.ndarray:
        """Return the indices of the texts that contain a trigram or satisfy a query."""
        if isinstance(term, bytes):
            base_key = _encode_trigram(term) << 32
            start, end = np.searchsorted(
                self._postings, [base_key, base_key + len(self._everyone)]
            )
            return self._postings[start:end] - base_key
        if term == MATCH_ALL:
            return self._everyone
        posting_lists = sorted(map(self.candidates, term.terms), key=len)
        return reduce(np.intersect1d if term.needs_all else np.union1d, posting_lists)


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")


@lru_cache(maxsize=1)
def _build_membership_table(trigrams: frozenset[bytes]) -> np.ndarray:
    table = np.zeros(1 << 24, bool)
    table[list(map(_encode_trigram, trigrams))] = True
    return table
