"""An FM-index over sequences of word numbers, built and searched in numpy."""

from __future__ import annotations

import numpy as np

#: Every so many positions of a sequence, its suffix position is kept.
SAMPLED = 8


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    n, reach = len(tokens), 1
    while True:
        behind = np.zeros(n, dtype=np.int64)
        behind[: max(n - reach, 0)] = rank[reach:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        if steps.all():
            return order
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        reach *= 2


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, a level for each bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            counts = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each end."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit & 1).astype(bool)
            starts, ends = (np.where(high, zeros + ones[x], x - ones[x]) for x in (starts, ends))
        return ends - starts


class FMIndex:
    """Finds every occurrence of a phrase inside any of a set of runs of words.

    ``tokens`` holds the runs end to end, each closed by a 0; words are
    numbered from 1 to ``size``. No phrase holds a 0, so none crosses runs.
    """

    def __init__(self, tokens: np.ndarray, size: int):
        closed = tokens == 0
        runs = int(closed.sum())
        distinct = tokens + runs
        distinct[closed] = np.arange(runs)
        self.suffixes = suffix_order(distinct)
        self.last = tokens[self.suffixes - 1]
        self.ranks = WaveletMatrix(self.last, int(size).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=size + 1))])
        starts = np.concatenate([[0], np.flatnonzero(closed)[:-1] + 1])
        within = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens))))
        sampled = (within % SAMPLED == 0)[self.suffixes]
        self.samples, self.sampled = self.suffixes[sampled], sampled
        self.sample_rank = np.cumsum(sampled) - 1
        del self.suffixes

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and position of each occurrence of the phrases, which are rows of equal length."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        alive = np.arange(len(phrases))
        for words in phrases.T[::-1]:
            word = words[alive]
            low, high = (self.before[word] + self.ranks.rank(word, x) for x in (low, high))
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        sizes = high - low
        which = np.repeat(alive, sizes)
        first = np.cumsum(sizes) - sizes
        return which, self.locate(np.repeat(low - first, sizes) + np.arange(len(which)))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, stepping back to the nearest sampled one."""
        found = np.zeros(len(rows), dtype=np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            here = self.sampled[rows]
            found[open_[here]] = self.samples[self.sample_rank[rows[here]]] + steps
            open_, rows = open_[~here], rows[~here]
            word = self.last[rows]
            rows = self.before[word] + self.ranks.rank(word, rows)
            steps += 1
        return found
