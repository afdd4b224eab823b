"""Exact nearest entries of a small table, found with a geometric near-neighbour access tree.

A node has a few split points. Every other entry belongs to the nearest of them, and for
each pair of a split point and such a group the node stores the smallest and largest
distance between the two. By the triangle inequality a query's distances to the split
points rule out whole groups. Only groups that are strictly too far are left out: the
bounds are rounded in favour of a visit, and what is compared in the end are whole numbers.
"""

from __future__ import annotations

import numpy as np

SPLIT_POINTS = 12
LEAF_ENTRIES = 24
# Sums of squares are exact in double precision up to 2^53, so for parts of up to 128
# components of up to this size. Larger components are computed with Python's integers.
_EXACT_SIZE = 1 << 21
_SLACK = 1e-9


def _large(values: np.ndarray) -> bool:
    return values.size > 0 and int(np.abs(values).max()) >= _EXACT_SIZE


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows and entries, a column for each entry."""
    if not _large(rows) and not _large(entries) and rows.shape[1] <= 128:
        a, b = rows.astype(np.float64), entries.astype(np.float64)
        return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    a, b = rows.astype(object), entries.astype(object)
    return np.stack([((a - entry) ** 2).sum(axis=1) for entry in b], axis=1)


class EntryTree:
    """A tree over ``entries`` (a whole-number matrix); results are row numbers of it."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.points, self.groups, self.large = numbers, [], _large(entries)
        self.matrix = entries[numbers]
        if len(numbers) <= LEAF_ENTRIES:
            return
        chosen = self._spread(entries[numbers])
        others = np.setdiff1d(np.arange(len(numbers)), chosen)
        between = np.sqrt(squared_distances(entries[numbers[others]], entries[numbers[chosen]])
                          .astype(np.float64))
        self.points, self.matrix = numbers[chosen], entries[numbers[chosen]]
        nearest = between.argmin(axis=1)
        for point in np.unique(nearest):
            members = nearest == point
            self.groups.append((int(point), between[members].min(axis=0), between[members].max(axis=0),
                                EntryTree(entries, numbers[others[members]])))

    @staticmethod
    def _spread(rows: np.ndarray) -> np.ndarray:
        """Split points far from each other: each next one is the farthest from the others."""
        chosen = [0]
        gap = squared_distances(rows, rows[:1])[:, 0]
        while len(chosen) < SPLIT_POINTS and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(rows, rows[chosen[-1:]])[:, 0])
        return np.array(chosen)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest entry, ties to the lower number, and the exact
        squared distance."""
        found = np.full(len(rows), np.iinfo(np.int64).max)
        square = np.full(len(rows), np.inf, dtype=object if _large(rows) or self.large else np.float64)
        self._visit(rows, np.arange(len(rows)), found, square)
        return found, square

    def _visit(self, rows, which, found, square) -> None:
        squares = squared_distances(rows[which], self.matrix)
        least = squares.min(axis=1)
        number = np.where(squares == least[:, None], self.points, np.iinfo(np.int64).max).min(axis=1)
        better = (least < square[which]) | ((least == square[which]) & (number < found[which]))
        square[which[better]], found[which[better]] = least[better], number[better]
        if not self.groups:
            return
        away = np.sqrt(squares.astype(np.float64))
        closest = away.argmin(axis=1)
        # the group around the closest split point first: it shortens the distance to beat
        for first in (True, False):
            for point, low, high, group in self.groups:
                mine = (closest == point) == first
                best = np.sqrt(square[which].astype(np.float64))[:, None]
                gap = np.maximum(low - away, away - high)
                mine &= (gap <= best + _SLACK * (away + best + high)).all(axis=1)
                if mine.any():
                    group._visit(rows, which[mine], found, square)
