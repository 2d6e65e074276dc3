"""Whole Arrow batches of text to arrays of word hashes, with no Python loop over words.

A word is a run of bytes other than space and \\x09-\\x0D, which is the same thing in
UTF-8 bytes and in characters. Every word gets a 64-bit key from a rolling sum over
its bytes, so keys of all words of a slice come out of one cumulative sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
LONG_RUN = 128
_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit keys over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept between slices of the usual size."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def run_keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each run codes[start:end] of byte codes.

    Rolling sums modulo 2 ** 64 are equal for some different runs of hundreds of bytes, whatever their
    base, so the few runs longer than LONG_RUN get a digest of their bytes.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * _power(_BASE, len(codes)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power(_INVERSE, len(codes))[starts]
    keys = mixed(found + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_RUN).tolist():
        keys[i] = int.from_bytes(hashlib.blake2b(codes[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return keys


class Words:
    """The words of a slice of documents.

    data: bytes of all texts; starts, ends: each word's place there; keys: its hash;
    bounds: words of document i are bounds[i]:bounds[i + 1].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        blank = np.ones(len(data) + 1, bool)
        np.take(_SPACE, data, out=blank[:-1])
        before = np.ones(len(data) + 1, bool)
        before[1:] = blank[:-1]
        before[offsets] = True  # a text's first byte starts a word, whatever the text before it ends with
        self.starts = np.flatnonzero(~blank & before)
        after = blank[1:].copy()
        inner = offsets[(offsets > 0) & (offsets <= len(data))]
        after[inner - 1] = True
        self.ends = np.flatnonzero(~blank[:-1] & after) + 1
        self.keys = run_keys(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of strings into runs of rows of about ``limit`` bytes: first row, end row, bytes, offsets.

    A null is an empty text. A text longer than the limit makes a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def per_document(values: np.ndarray, bounds: np.ndarray, reduce: np.ufunc = np.add) -> np.ndarray:
    """reduce() over values[bounds[i]:bounds[i + 1]]; 0 for documents without values."""
    out = np.zeros(len(bounds) - 1, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = reduce.reduceat(values, bounds[full])
    return out
