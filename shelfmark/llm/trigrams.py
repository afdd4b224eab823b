"""Trigram index segments and the Boolean trigram queries that regular expressions imply.

A query is a set of alternatives, each a set of trigrams that all have to occur (ASCII
letters in lower case). An alternative without trigrams is met by any text.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser

import numpy as np

Query = frozenset[frozenset[bytes]]
ANY: Query = frozenset([frozenset()])
# More strings than this are no longer followed letter by letter.
MAX_STRINGS = 64
_SLICE = 1 << 20


def _either(queries: list[Query]) -> Query:
    terms = {t for q in queries for t in q}
    return frozenset(t for t in terms if not any(u < t for u in terms))


def _both(a: Query, b: Query) -> Query:
    return _either([frozenset(x | y for x in a for y in b)])


def _occurs(strings: set[str]) -> Query:
    """One of the strings occurs."""
    coded = [s.encode("utf-8") for s in strings]
    return _either([frozenset([frozenset(c[i:i + 3] for i in range(len(c) - 2))])
                    for c in coded])


def _fold(code: int) -> str:
    return chr(code).lower() if code < 128 else chr(code)


def _item(op, arg) -> tuple[set[str] | None, Query]:
    """The strings that a part of an expression matches, if they are few, or else the
    query that every match meets."""
    if op is ops.LITERAL:
        return {_fold(arg)}, ANY
    if op is ops.IN and all(o is ops.LITERAL for o, _ in arg) and len(arg) <= 8:
        return {_fold(code) for _, code in arg}, ANY
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}, ANY
    if op is ops.SUBPATTERN:
        return _sequence(arg[3])
    if op is ops.BRANCH:
        parts = [_sequence(part) for part in arg[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), ANY
        return None, _either([q if s is None else _occurs(s) for s, q in parts])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        least, most, part = arg
        strings, query = _sequence(part)
        if strings is not None and (least, most) == (0, 1):
            return strings | {""}, ANY
        if least:
            return None, query if strings is None else _occurs(strings)
    return None, ANY


def _sequence(parts) -> tuple[set[str] | None, Query]:
    run, query, whole = {""}, ANY, True
    for op, arg in parts:
        strings, implied = _item(op, arg)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        query, whole = _both(_both(query, _occurs(run)), implied), False
        run = strings or {""}
    return (run, ANY) if whole else (None, _both(query, _occurs(run)))


def trigram_query(pattern: re.Pattern) -> Query:
    """What every text that holds a match of ``pattern`` has to contain."""
    strings, query = _sequence(_parser.parse(pattern.pattern, pattern.flags))
    return query if strings is None else _occurs(strings)


class Segment:
    """An inverted index of a run of texts: for each wanted trigram, the texts that hold
    it, as one bit per text."""

    def __init__(self, wanted: list[bytes]):
        self._rows = {t: k for k, t in enumerate(wanted)}
        self._slot = np.zeros(1 << 24, dtype=np.uint16)
        for t, k in self._rows.items():
            self._slot[int.from_bytes(t, "big")] = k + 1

    def build(self, texts: list[bytes]) -> None:
        joined = np.frombuffer(b"\0\0".join(texts) + b"\0\0", dtype=np.uint8)
        ends = np.cumsum([len(t) + 2 for t in texts])
        self.postings = np.zeros((len(self._rows), len(texts)), dtype=bool)
        for at in range(0, len(joined) - 2, _SLICE):
            part = joined[at:at + _SLICE + 2].astype(np.uint32)
            slots = self._slot[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            found = np.flatnonzero(slots)
            self.postings[slots[found] - 1, np.searchsorted(ends, found + at, "right")] = True

    def search(self, query: Query) -> np.ndarray:
        """The positions of the texts that meet the query, by intersecting postings."""
        met = np.zeros(self.postings.shape[1], dtype=bool)
        for trigrams in query:
            met |= self.postings[[self._rows[t] for t in trigrams]].all(axis=0)
        return np.flatnonzero(met)
