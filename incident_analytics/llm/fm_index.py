"""FM-index: finding many phrases in a text of integer symbols at once.

Symbols are sorted by the suffix that follows them, and the symbols before
the sorted suffixes (the Burrows-Wheeler transform) are kept in a wavelet
matrix.  A phrase is found by backward search: two rank queries per symbol
narrow the range of suffixes that start with it.  Places in the text come
from sampled suffix positions, reached by stepping back symbol by symbol.
All phrases and all occurrences move together as numpy arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text):
    """Starts of all suffixes in sorted order, by doubling the length that
    the order takes into account."""
    size, length = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(size, np.int64)
        following[:max(0, size - length)] = rank[length:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank[order] = new
        if not size or new[-1] == size - 1:
            return order
        length *= 2


class FMIndex:
    """Of ``text``, an array of symbols from 1 to ``symbols - 1``."""

    def __init__(self, text, symbols: int):
        text = np.append(np.asarray(text, np.int64), 0)
        order = suffix_order(text)
        before = text[order - 1]
        self.starts = np.searchsorted(text[order], np.arange(symbols + 1))
        self.planes = []
        values = before
        for shift in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            ones = values >> shift & 1
            self.planes.append((shift, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            values = np.concatenate([values[ones == 0], values[ones == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def _rank(self, symbols, ends):
        """How often each symbol occurs before each end of the transform."""
        low, high = np.zeros_like(ends), ends
        for shift, ones in self.planes:
            bit, zeros = (symbols >> shift & 1).astype(bool), len(ones) - 1 - ones[-1]
            low = np.where(bit, zeros + ones[low], low - ones[low])
            high = np.where(bit, zeros + ones[high], high - ones[high])
        return high - low

    def _symbol(self, at):
        """The symbol of the transform at each place."""
        symbol = np.zeros_like(at)
        for shift, ones in self.planes:
            bit, zeros = ones[at + 1] > ones[at], len(ones) - 1 - ones[-1]
            symbol |= bit.astype(at.dtype) << shift
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return symbol

    def search(self, phrases):
        """The range (start, end) of sorted suffixes that begin with each row
        of ``phrases``; all rows have the same length."""
        start = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), self.starts[-1], np.int64)
        for column in phrases.T[::-1]:
            start = self.starts[column] + self._rank(column, start)
            end = self.starts[column] + self._rank(column, end)
        return start, np.maximum(start, end)

    def locate(self, rows):
        """The places in the text of sorted suffixes."""
        places, steps = np.full(len(rows), -1, np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            done = self.sampled[at]
            places[open_[done]] = self.samples[self.sample_rank[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbol = self._symbol(at)
            rows = rows.copy()
            rows[open_] = self.starts[symbol] + self._rank(symbol, at)
            steps += 1
        return places
