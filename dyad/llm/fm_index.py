"""An FM-index over a text of integer symbols, searched for many phrases at once.

The text consists of stretches of symbols 1, 2, ... that each end with a 0.
Its suffixes are sorted, and the symbols before them form the transformed
text, held in a wavelet matrix that counts any symbol up to any row.  A phrase
is matched from its last symbol to its first; each step narrows the rows whose
suffixes begin with what has been read.  Text positions are known for sampled
rows and reached from others by stepping backwards.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The start of every suffix, in order.

    Every 0 differs from every other and sorts by position, so comparing
    never runs past the end of a stretch.
    """
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    reach = 1
    while True:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:]
        keys = rank * (len(text) + int(text.max(initial=0)) + 1) + following
        order = np.argsort(keys)
        keys = keys[order]
        new = np.concatenate(([False], keys[1:] != keys[:-1])).cumsum()
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        reach *= 2


class WaveletMatrix:
    """Counts of each symbol in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = max(1, int(largest).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits))))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the row beside it."""
        start, end = np.zeros_like(rows), rows
        for level, ones, zeros in zip(reversed(range(self.levels)), self.ones, self.zeros):
            right = (symbols >> level) & 1 == 1
            start = np.where(right, zeros + ones[start], start - ones[start])
            end = np.where(right, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    def __init__(self, text: np.ndarray, largest: int, sample_every: int = 8):
        """Index ``text``, whose symbols are at most ``largest`` and whose last
        one is 0."""
        order = sort_suffixes(text)
        self.before = text[order - 1]
        self.ranks = WaveletMatrix(self.before, largest)
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        # Starts of stretches are sampled, too, so that stepping back never crosses a 0.
        sampled = (order % sample_every == 0) | (self.before == 0)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first row and the row after the last one for each phrase.

        ``phrases`` is a matrix with a phrase per row, filled up with 0 on
        the right.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for column in reversed(phrases.T):
            live = np.flatnonzero((column > 0) & (low < high))
            symbols = column[live]
            first = self.first_row[symbols]
            low[live] = first + self.ranks.rank(symbols, low[live])
            high[live] = first + self.ranks.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of the suffix in each row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(self.position[rows] < 0)):
            at = rows[open_rows]
            symbols = self.before[at]
            rows[open_rows] = self.first_row[symbols] + self.ranks.rank(symbols, at)
            steps[open_rows] += 1
        return self.position[rows] + steps
