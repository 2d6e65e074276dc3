"""Byte-level BPE: encode whole texts to ids by merge ranks, and decode ids to bytes.

Every match of the split pattern is merged on its own. A segment tree over its byte
positions holds the smallest (pair rank, position) of each range, so its root names the
leftmost pair of lowest rank; a merge changes three leaves (the merged pair, the pair
before it, and the swallowed position) and the nodes above them, in logarithmic time.
Trees of many distinct matches of like length are held in one array and merged in step.

Null and empty texts have no ids. Repeated rows and other columns stay as they are.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.pieces import PieceMemo, gathered
from screenspark.llm.words import column, slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CELLS = 1 << 16
DECODED_IDS = 1 << 19
_NONE = np.iinfo(np.int64).max


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class BytePairMerger:
    """Merges bytes by rank; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.width = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    pairs[a * self.width + b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)
        self.byte_id = np.array([ranks[bytes([x])] for x in range(256)], np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; _NONE where it is no token or an id is missing (-1)."""
        want = a * self.width + b
        at = np.minimum(np.searchsorted(self.pairs, want), len(self.pairs) - 1)
        return np.where((a >= 0) & (b >= 0) & (self.pairs[at] == want), self.merged[at], _NONE)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; words that are tokens need no merge."""
        out: list[list[int]] = [[self.ranks[w]] if w in self.ranks else [] for w in words]
        by_size: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            if w and not out[i]:
                by_size.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(i)
        for size, rows in by_size.items():
            step = max(1, CELLS // size)
            for k in range(0, len(rows), step):
                part = rows[k:k + step]
                for i, ids in zip(part, self._merge([words[i] for i in part], size)):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], size: int) -> list[list[int]]:
        """size: a power of two that no word is longer than."""
        n, bits = len(words), size.bit_length()
        raw = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(n, size)
        length = np.fromiter(map(len, words), np.int64, n)
        place = np.arange(size)
        # one column more at the end stands for "no neighbour"
        ids = np.full((n, size + 1), -1, np.int64)
        ids[:, :size] = np.where(place < length[:, None], self.byte_id[raw], -1)
        after = np.tile(np.minimum(np.arange(size + 1) + 1, size), (n, 1))
        before = np.tile(np.append(np.where(place > 0, place - 1, size), size), (n, 1))
        tree = np.full((n, 2 * size), _NONE, np.int64)
        rank = self._rank(ids[:, :size], ids[:, 1:])
        tree[:, size:] = np.where(rank < _NONE, (rank << bits) | place, _NONE)
        level = size
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level = half

        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            best = tree[live, 1]
            at = best & (size * 2 - 1)
            gone = after[live, at]
            then, prior = after[live, gone], before[live, at]
            ids[live, at] = best >> bits
            ids[live, gone] = -1
            after[live, at] = then
            before[live, then] = at
            after[live, size], before[live, size] = size, size
            self._update(tree, live, gone, np.full(len(live), _NONE), size)
            for left, right in ((at, then), (prior, at)):
                rank = self._rank(ids[live, left], ids[live, right])
                real = left < size
                value = np.where(rank < _NONE, (rank << bits) | left, _NONE)
                self._update(tree, live[real], left[real], value[real], size)
            live = live[tree[live, 1] < _NONE]
        return [row[row >= 0].tolist() for row in ids]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, value: np.ndarray, size: int) -> None:
        node = leaf + size
        tree[rows, node] = value
        while size > 1:
            node, size = node >> 1, size >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


def ranks_of_file(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A vocabulary has a fixed size, tens of thousands of lines, whatever the corpus."""
    if "://" not in path:
        path = "file://" + os.path.abspath(path)
    return read_ranks([row.value for row in spark.read.text(path).collect()])


def added_tokens_of_file(spark: SparkSession, path: str) -> dict[str, int]:
    """Literals that have an id of their own, such as an end-of-text mark, from a tokenizer's JSON file."""
    if "://" not in path:
        path = "file://" + os.path.abspath(path)
    added = json.loads(spark.read.text(path, wholetext=True).head().value)["added_tokens"]
    for t in added:
        if t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]):
            raise ValueError(f"added token {t['content']!r}: matching by white space or whole words is not supported")
    return {t["content"]: t["id"] for t in added}


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids",
           split: str = SPLIT) -> DataFrame:
    """Replace text_col by ids_col, the ids of the whole text (array<int>)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = docs.drop(text_col, ids_col).withColumn(ids_col, F.array(F.lit(0))).schema
    kept = [f.name for f in schema if f.name != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, pattern = BytePairMerger(shared.value), regex.compile(split)

        def ids_of_pieces(pieces: list[bytes]) -> list[list[int]]:
            parts = [[m.encode() for m in pattern.findall(p.decode())] for p in pieces]
            distinct = list(dict.fromkeys(m for p in parts for m in p))
            ids = dict(zip(distinct, merger.encode(distinct)))
            return [[i for m in p for i in ids[m]] for p in parts]

        memo = PieceMemo(ids_of_pieces)
        for batch in batches:
            for first, end, data, offsets in slices(column(batch, text_col)):
                ids, bounds = memo.ids_of(data, offsets)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [column(rows, c) for c in kept]
                    + [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
                    [*kept, ids_col])

    return docs.drop(ids_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add bytes_col: the bytes that ids_col stands for (empty for null). An id without a token fails."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = encoded.drop(bytes_col).withColumn(bytes_col, F.lit(b"")).schema
    kept = [f.name for f in schema if f.name != bytes_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            sizes = column(batch, ids_col).value_lengths().fill_null(0).to_numpy()
            upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            first = 0
            while first < len(batch):
                end = max(first + 1, int(np.searchsorted(upto, upto[first] + DECODED_IDS, "right")) - 1)
                rows = batch.slice(first, end - first)
                ids = column(rows, ids_col).flatten().to_numpy()
                if len(ids) and not lengths[ids].all():
                    raise ValueError("an id has no token in the ranks")
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[upto[first:end + 1] - upto[first]]
                data = gathered(table, starts[ids], lengths[ids])
                decoded = pa.Array.from_buffers(pa.large_binary(), end - first, [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [column(rows, c) for c in kept] + [decoded.cast(pa.binary())], [*kept, bytes_col])
                first = end

    return encoded.drop(bytes_col).mapInArrow(run, schema)


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, and SHA-256 of the ids and of the decoded bytes."""
    ranks = ranks_of_file(spark, ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
