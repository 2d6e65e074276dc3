"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Byte-level BPE splits a text by a pattern before it merges bytes, and no match of that
pattern runs on past the end of a word into the white space behind it. So a text may be
cut before each run of white space, and each piece encoded on its own. Corpora repeat
pieces so often that nearly all of them come from the memo.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from screenspark.llm.words import run_keys

MEMO_PIECES = 1 << 20
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of every item, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _wide_space_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place may be white space beyond the ASCII set."""
    a, b, c = (np.where(at >= k, data[np.maximum(at - k, 0)], 0) for k in (1, 2, 3))
    two = (b == 0xC2) & ((a == 0x85) | (a == 0xA0))
    three = (c >= 0xE1) & (c <= 0xE3) & np.isin(b, [0x80, 0x81, 0x9A])
    return two | three | ((a >= 0x1C) & (a <= 0x1F))


class PieceMemo:
    """Ids of texts by ``encode``, which takes distinct pieces (bytes) and returns a list of ids for each.

    Pieces are known by a 64-bit hash. The memo starts anew at MEMO_PIECES, so a long-lived
    worker keeps a bounded amount of memory.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        new = self.encode(pieces)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        ids = np.fromiter(chain.from_iterable(new), np.int32, int(lengths.sum()))
        at = np.searchsorted(self.keys, keys)
        self.slot = np.insert(self.slot, at, len(self.starts) + np.arange(len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def ids_of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts data[offsets[i]:offsets[i + 1]], and where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        blank = _BLANK[data]
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        at = np.flatnonzero(cut)
        wide = _wide_space_before(data, at)
        cut[at[wide]] = False
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(run_keys(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MEMO_PIECES:
            self._clear()
        found = np.searchsorted(self.keys, keys)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == keys[known]
        if not known.all():
            raw, new = data.tobytes(), first[~known]
            self._learn(keys[~known], [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            found = np.searchsorted(self.keys, keys)
        slot = self.slot[found][which]
        lengths = self.lengths[slot]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return gathered(self.ids, self.starts[slot], lengths), upto[np.searchsorted(starts, offsets)]
