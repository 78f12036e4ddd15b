"""A full-text index over sequences of small integers: Burrows-Wheeler transform, wavelet matrix and
sampled suffix positions, all in numpy arrays and searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        changed = np.diff(pair[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(changed)))
        if changed.all() or width >= n:
            return order
        width *= 2


class WaveletMatrix:
    """Answers how often a symbol occurs before a position, with one counted bit row per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits))))
            self.zeros.append(len(symbols) - int(bits.sum()))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        start = np.zeros_like(positions)
        for level, ones, zeros in zip(reversed(range(self.levels)), self.ones, self.zeros):
            bit = (symbols >> level) & 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            positions = np.where(bit, zeros + ones[positions], positions - ones[positions])
        return positions - start

    def symbol(self, positions: np.ndarray) -> np.ndarray:
        """The symbols at the given positions."""
        found = np.zeros_like(positions)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[positions + 1] - ones[positions]
            found = 2 * found + bit
            positions = np.where(bit, zeros + ones[positions], positions - ones[positions])
        return found


class FMIndex:
    """Finds all places of patterns in ``symbols`` (integers from 1; the end is marked by a 0)."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(symbols)
        self.last = WaveletMatrix(symbols[order - 1])
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        # Position of every ``sample``-th suffix; the others are reached by stepping back to one.
        self.sampled = np.where(order % sample == 0, order, -1)

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search. ``patterns`` has a row each, padded with 0 at the left.

        Returns the range of suffixes that start with each pattern, empty if low >= high.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.sampled), np.int64)
        active = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[active, column]
            active, symbols = active[symbols > 0], symbols[symbols > 0]
            known = symbols < len(self.first) - 1
            high[active[~known]] = low[active[~known]] = 0
            active, symbols = active[known], symbols[known]
            low[active] = self.first[symbols] + self.last.rank(symbols, low[active])
            high[active] = self.first[symbols] + self.last.rank(symbols, high[active])
            active = active[low[active] < high[active]]
            if not len(active):
                break
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their row in sorted order."""
        found = np.full(len(rows), -1, np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            here = self.sampled[rows]
            done = here >= 0
            found[waiting[done]] = here[done] + steps
            waiting, rows = waiting[~done], rows[~done]
            symbols = self.last.symbol(rows)
            rows = self.first[symbols] + self.last.rank(symbols, rows)
            steps += 1
        return found
