"""A compressed set of positions that answers "where is the k-th?".

Like a Roaring bitmap, the set keeps the positions of every 65,536 places in
a container of the kind that takes least room: a sorted array, a bitmap, or
runs.  Running totals of the containers' sizes lead a query to its container,
which finds the position itself.
"""

from __future__ import annotations

import numpy as np

#: Places that a container covers, and the most positions that it keeps as an array.
SPAN, ARRAY_MOST = 1 << 16, 4096


class ArrayContainer:
    """Sorted positions, two bytes each."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.places[ranks].astype(np.int64)


class BitmapContainer:
    """A bit for every place, with the number of set bits before each group of 64."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[places] = True
        self.groups = np.packbits(bits).reshape(-1, 8)
        self.before = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(1)))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        group = np.searchsorted(self.before, ranks, "right") - 1
        seen = np.cumsum(np.unpackbits(self.groups[group], axis=1), axis=1)
        return group * 64 + np.argmax(seen > (ranks - self.before[group])[:, None], axis=1)


class RunContainer:
    """First place of every run of neighbours, with the number of positions before it."""

    def __init__(self, places: np.ndarray):
        first = np.flatnonzero(np.append(True, np.diff(places) != 1))
        self.start, self.before = places[first].astype(np.uint16), first

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.start[run] + (ranks - self.before[run])


def container(places: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted places below SPAN."""
    runs = 1 + int(np.count_nonzero(np.diff(places) != 1))
    if 4 * runs < min(2 * len(places), SPAN // 8):
        return RunContainer(places)
    return ArrayContainer(places) if len(places) <= ARRAY_MOST else BitmapContainer(places)


class BoundarySet:
    """Distinct positions, given in ascending order."""

    def __init__(self, positions: np.ndarray):
        high = positions // SPAN
        first = np.flatnonzero(np.append(True, high[1:] != high[:-1])) if len(positions) else np.zeros(0, np.int64)
        self.base = high[first] * SPAN
        self.before = np.append(first, len(positions))
        self.parts = [container(positions[a:z] - base)
                      for a, z, base in zip(self.before[:-1], self.before[1:], self.base)]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Position of each rank, counted from 0."""
        which = np.searchsorted(self.before, ranks, "right") - 1
        out = np.zeros(len(ranks), np.int64)
        for i in np.unique(which):
            own = which == i
            out[own] = self.base[i] + self.parts[i].select(ranks[own] - self.before[i])
        return out
