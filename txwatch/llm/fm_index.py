"""An FM-index over a sequence of numbers: finds every occurrence of many phrases at once.

The sequence's suffixes are sorted, and the symbols before them (the Burrows-Wheeler transform) are
kept as a wavelet matrix, one bit array per binary digit. A phrase is looked up from its last symbol
to its first; each step narrows the range of suffixes that start with what has been read, by two rank
queries. Places in the sequence are known for a sample of suffixes, and the others are reached from
them by steps of the same kind.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class FMIndex:
    """Index of ``symbols``, whole numbers from 1 to ``top``; 0 ends a run, and no phrase crosses it."""

    def __init__(self, symbols: np.ndarray, top: int):
        symbols = np.append(np.asarray(symbols, dtype=np.int64), 0)
        ends = symbols == 0
        n_ends = int(ends.sum())
        # Every run end is a symbol of its own, so no comparison goes on past it.
        order = np.where(ends, np.cumsum(ends) - 1, symbols + n_ends - 1)
        suffixes = _suffix_array(order)
        before = symbols[suffixes - 1]
        self.counts = np.searchsorted(np.sort(symbols), np.arange(top + 2))
        self.bits = []
        level = before
        for digit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (level >> digit & 1).astype(bool)
            self.bits.append((digit, np.append(0, np.cumsum(ones, dtype=np.int32)), int((~ones).sum())))
            level = np.concatenate([level[~ones], level[ones]])
        self.before = before
        begins = np.append(True, ends[:-1])
        sampled = begins | (np.arange(len(symbols)) % SAMPLE_EVERY == 0)
        self.known = np.where(sampled[suffixes], suffixes, -1)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands among the first ``end`` preceding symbols."""
        low, high = np.zeros_like(end), end
        for digit, ones, zeros in self.bits:
            one = (symbol >> digit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, padded behind) the range of sorted suffixes that begin with it."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.where(lengths > 0, len(self.before), 0)
        for place in range(phrases.shape[1] - 1, -1, -1):
            active = np.flatnonzero((place < lengths) & (low < high))
            symbol = phrases[active, place].astype(np.int64)
            low[active] = self.counts[symbol] + self.rank(symbol, low[active])
            high[active] = self.counts[symbol] + self.rank(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The place in the sequence at which each of these sorted suffixes begins."""
        suffixes = np.array(suffixes, dtype=np.int64)
        steps = np.zeros_like(suffixes)
        walking = np.flatnonzero(self.known[suffixes] < 0)
        while len(walking):
            at = suffixes[walking]
            symbol = self.before[at]
            suffixes[walking] = self.counts[symbol] + self.rank(symbol, at)
            steps[walking] += 1
            walking = walking[self.known[suffixes[walking]] < 0]
        return self.known[suffixes] + steps


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    ranks = np.unique(symbols, return_inverse=True)[1]
    width = 1
    while True:
        following = np.append(ranks[width:], np.full(min(width, len(ranks)), -1)) + 1
        key = ranks * (len(ranks) + 1) + following
        order = np.argsort(key, kind="stable")
        rises = np.append(0, np.cumsum(np.diff(key[order]) > 0))
        ranks = np.empty_like(ranks)
        ranks[order] = rises
        if rises[-1] == len(ranks) - 1:
            return order
        width *= 2
