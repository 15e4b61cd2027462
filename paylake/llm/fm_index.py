"""A full-text index over a sequence of word numbers: count and locate phrases without reading the sequence.

Ranks over the Burrows-Wheeler transform come from a wavelet matrix, and positions from a sampled suffix array.
All searches run for many phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared prefix."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        pair = rank * (len(rank) + 1) + following
        order = np.argsort(pair, kind="stable")
        new = np.zeros_like(rank)
        new[1:] = pair[order][1:] != pair[order][:-1]
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == len(rank) - 1:
            return order
        width *= 2


class FMIndex:
    """``symbols`` are numbers from 1; 0 is used for the end."""

    SAMPLING = 8

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        symbols = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.sampled = order % self.SAMPLING == 0
        self.samples = np.where(self.sampled, order, 0)
        self.levels = []
        rest = self.last
        for shift in range(int(largest).bit_length() - 1, -1, -1):
            bit = (rest >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, len(rest) - ones[-1]))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])

    def _rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``end`` of the transform."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) that start with each phrase. Rows are phrases, right-aligned, padded with 0."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            alive = alive[low[alive] < high[alive]]
            step = alive[column[alive] > 0]
            symbol = column[step]
            low[step] = self.before[symbol] + self._rank(symbol, low[step])
            high[step] = self.before[symbol] + self._rank(symbol, high[step])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix, by walking back to the nearest sampled one."""
        places = np.zeros(len(rows), dtype=np.int64)
        rows, walking, steps = rows.copy(), np.arange(len(rows)), 0
        while len(walking):
            done = self.sampled[rows]
            places[walking[done]] = self.samples[rows[done]] + steps
            rows, walking = rows[~done], walking[~done]
            symbol = self.last[rows]
            rows = self.before[symbol] + self._rank(symbol, rows)
            steps += 1
        return places
