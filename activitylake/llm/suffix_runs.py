"""Sorted runs of suffixes: front coding, and a merge that never compares a known prefix again."""

from __future__ import annotations

from collections.abc import Iterator

END = b""


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on the first ``known`` bytes."""
    most, at, step = min(len(a), len(b)), known, 16
    while at < most and a[at : at + step] == b[at : at + step]:
        at += step
    at = min(at, most)
    while at < most and a[at] == b[at]:
        at += 1
    return at


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Length shared with the one before and the rest, for each of the sorted suffixes."""
    shared, rest, before = [], [], END
    for suffix in suffixes:
        n = common_prefix(before, suffix)
        shared.append(n)
        rest.append(suffix[n:])
        before = suffix
    return shared, rest


class LoserTree:
    """Merges front-coded runs; iterating gives (shared with the one before, suffix, run, place in the run).

    Each inner node keeps the run that lost there and how much its head shares
    with the winner. Against the next winner the longer share is the smaller
    suffix; only equal shares need a look at the bytes behind them.
    """

    def __init__(self, runs: list[tuple[list[int], list[bytes]]]):
        self.runs = runs
        self.size = 1 << max(1, (len(runs) - 1).bit_length())
        self.heads: list[bytes | None] = [END] * len(runs) + [None] * (self.size - len(runs))
        self.shares, self.places = [0] * self.size, [-1] * self.size
        for run in range(len(runs)):
            self._advance(run)
        self.losers = [0] * self.size
        self.winner = self._build(1)

    def _advance(self, run: int) -> None:
        """Take the run's next suffix, which shares its front-coded length with the one just given out."""
        shared, rest = self.runs[run]
        self.places[run] = place = self.places[run] + 1
        if place < len(rest):
            self.shares[run] = shared[place]
            self.heads[run] = self.heads[run][: shared[place]] + rest[place]
        else:
            self.heads[run] = None

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        winner, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share becomes the one with the winner."""
        x, y = self.heads[a], self.heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        shares = self.shares
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        n = common_prefix(x, y, shares[a])
        winner, loser = (b, a) if len(y) == n < len(x) or (n < len(x) and n < len(y) and y[n] < x[n]) else (a, b)
        shares[loser] = n
        return winner, loser

    def __iter__(self) -> Iterator[tuple[int, bytes, int, int]]:
        losers, play = self.losers, self._play
        while (head := self.heads[run := self.winner]) is not None:
            yield self.shares[run], head, run, self.places[run]
            self._advance(run)
            winner, node = run, (run + self.size) >> 1
            while node:
                winner, losers[node] = play(winner, losers[node])
                node >>= 1
            self.winner = winner
