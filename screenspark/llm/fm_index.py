"""An FM-index: patterns of integers are found in a text of integers from its compressed transform alone.

The Burrows-Wheeler transform of the text is held as a wavelet tree in matrix form: one bit string for
each binary digit of a symbol, with a running count for every 64 bits. Patterns are searched backwards,
last symbol first, many at a time. Suffixes are sorted by their first ``depth`` symbols, which is all that
patterns of that length need.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of the text by its next ``depth`` symbols, ties by place; known lengths are put together to longer ones."""
    rank, have = text.astype(np.int64), 1
    while have < depth:
        step = min(have, depth - have)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        _, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
        have += step
    return np.argsort(rank, kind="stable")


class BitCounts:
    """A bit string that tells how many ones lie before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(counts) - counts).astype(np.int32)
        self.ones = int(counts.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """text: symbols from 0; it has to end with a 0 and patterns must not contain one."""

    def __init__(self, text: np.ndarray, depth: int):
        self.places = sorted_suffixes(text, depth).astype(np.int32)
        size = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        seq = text[self.places - 1]
        self.levels = []
        for digit in reversed(range(size.bit_length())):
            bits = (seq >> digit & 1).astype(bool)
            self.levels.append((digit, len(seq) - int(bits.sum()), BitCounts(bits)))
            seq = np.concatenate([seq[~bits], seq[bits]])
        # where each symbol's own stretch begins on the last level
        self.start = np.zeros(size, np.int64)
        begins = np.flatnonzero(np.diff(seq, prepend=-1))
        self.start[seq[begins]] = begins

    def _before(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the transform."""
        for digit, zeros, bits in self.levels:
            ones = bits.ones_before(at)
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at - self.start[symbols]

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which patterns text[start:start + length] occur twice or more, and the first place of each of these.

        A pattern is left as soon as its end part occurs once only: its match is shorter than ``length``.
        """
        live = np.arange(len(starts))
        symbols = text[starts + length - 1]
        low, high = self.first[symbols], self.first[symbols + 1]
        for back in range(length - 2, -1, -1):
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            symbols = text[starts[live] + back]
            low, high = (self.first[symbols] + self._before(symbols, at) for at in (low, high))
        more = high - low > 1
        live, low, high = live[more], low[more], high[more]
        if not len(live):
            return live, live
        # ranges of patterns of one length are equal or apart
        low, at, which = np.unique(low, return_index=True, return_inverse=True)
        edges = np.column_stack([low, high[at]]).ravel()
        return live, np.minimum.reduceat(np.append(self.places, self.places[-1]), edges)[::2][which]
