"""Prefilter regular expression searches with an inverted trigram index (based on Cox, 2012).

A trigram is three consecutive bytes of UTF-8 text, with ASCII letters lowercased.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

import numpy as np

# A subpattern that matches more strings than this is treated as matching anything, which never causes false negatives.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query: an AND (if ``needs_all``) or an OR of ``terms``, which are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset[bytes | TrigramQuery]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern[str]) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required.

    The pattern must be compiled with ``re.ASCII``, because the index only case-folds ASCII letters.
    """
    if not pattern.flags & re.ASCII:
        raise ValueError(f"{pattern.pattern!r} must be compiled with re.ASCII")
    return _to_query(
        _analyze_sequence(regex_syntax.parse(pattern.pattern, pattern.flags))
    )


class TrigramIndex:
    """An inverted index over a shard of texts, mapping each vocabulary trigram to a sorted list of text indices."""

    def __init__(self, texts: Sequence[str], vocabulary: np.ndarray) -> None:
        encoded = [text.encode() for text in texts]
        # 0xFF never occurs in UTF-8, so with it as the separator no vocabulary trigram can span two texts.
        data = np.frombuffer(b"\xff".join(encoded).lower(), np.uint8).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        match_offsets = np.flatnonzero(vocabulary[codes])
        text_indices = np.searchsorted(
            np.cumsum([len(text) + 1 for text in encoded]), match_offsets, side="right"
        )
        self._entries = np.unique(
            codes[match_offsets].astype(np.int64) << 32 | text_indices
        )
        self._all = np.arange(len(texts))

    @staticmethod
    def vocabulary_of(queries: Iterable[TrigramQuery]) -> np.ndarray:
        """Return a boolean mask over all possible trigrams, marking those used by ``queries``."""
        mask = np.zeros(1 << 24, dtype=bool)
        mask[
            [
                int.from_bytes(trigram, "big")
                for query in queries
                for trigram in query.trigrams()
            ]
        ] = True
        return mask

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``, using intersections and unions of posting lists."""
        if isinstance(query, bytes):
            code = int.from_bytes(query, "big")
            start, end = np.searchsorted(self._entries, [code << 32, (code + 1) << 32])
            return self._entries[start:end] & 0xFFFFFFFF
        postings = sorted(map(self.candidates, query.terms), key=len)
        return (
            reduce(np.intersect1d if query.needs_all else np.union1d, postings)
            if postings
            else self._all
        )


# The result of analyzing a subpattern: either the exact set of strings it can match, or a trigram query.
_MatchInfo = set[bytes] | TrigramQuery


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the exact string sets of adjacent nodes, up to the size limit, so that trigrams can span nodes."""
    segments, exact_strings = [], {b""}
    for node_info in (
        _analyze_node(str(operator), argument) for operator, argument in nodes
    ):
        if isinstance(node_info, TrigramQuery):
            segments += [exact_strings, node_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_info) > _MAX_EXACT_STRINGS:
            segments.append(exact_strings)
            exact_strings = node_info
        else:
            exact_strings = {
                left + right
                for left, right in itertools.product(exact_strings, node_info)
            }
    return (
        _all_of(map(_to_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyze_node(operator: str, argument) -> _MatchInfo:
    match operator:
        case "LITERAL":
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case "RANGE" if argument[1] - argument[0] < 4:
            return _analyze_alternation(
                [
                    _analyze_node("LITERAL", code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN":
            return _analyze_alternation(
                [_analyze_node(str(kind), value) for kind, value in argument]
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN" if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _to_query(required)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
    return MATCH_ALL


def _analyze_alternation(branches: Sequence[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _any_of(map(_to_query, branches))


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in known
    )


def _all_of(terms: Iterable[bytes | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )
