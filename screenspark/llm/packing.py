"""Pack documents into training sequences of equal attention cost.

The cost of a piece of n tokens is ``n + quadratic * n * n``: a linear part for all layers
that work per token, and a part for attention inside the piece. Pieces go in descending
order to the cheapest sequence that has room for them. As many sequences are open as the
tokens fill, so when no sequence has room, a piece is cut at the largest gap.

Packing works on blocks of BLOCK_TOKENS tokens of one partition: no text is shuffled, memory
is bounded, and each block leaves less than one sequence of padding. A task that runs again
packs alike as long as it gets its rows in the same order, as from a stored table; store
documents that come out of a shuffle before packing them.

Literals of added tokens get the id of that token; texts around them are encoded on their own.
Every document ends with the id ``end``. A null text is an empty one: it has that id alone.
Repeated rows are packed once each. An empty table gives no pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.bpe import SPLIT, added_tokens_of_file, ranks_of_file, tokenizer_file
from screenspark.llm.pieces import PieceMemo, gathered
from screenspark.llm.words import column, slices

SEQUENCE = 1024
QUADRATIC = 1 / 1024
BLOCK_TOKENS = 1 << 22


def assign(lengths: np.ndarray, sequence: int = SEQUENCE, quadratic: float = QUADRATIC) -> np.ndarray:
    """Pieces as rows (document, start, length, sequence, offset) for documents of these lengths."""
    waiting = []
    for doc, n in enumerate(lengths.tolist()):
        waiting += [(-min(sequence, n - at), doc, at) for at in range(0, n, sequence)]
    heapq.heapify(waiting)
    count = -(-int(lengths.sum()) // sequence)
    # sequences by the room they have left, the cheapest first
    room: list[list[tuple[float, int]]] = [[] for _ in range(sequence + 1)]
    room[sequence] = [(0.0, i) for i in range(count)]
    cheapest = np.full(sequence + 1, np.inf)
    cheapest[sequence] = 0.0 if count else np.inf
    out = []
    while waiting:
        size, doc, at = heapq.heappop(waiting)
        size = -size
        left = size + int(cheapest[size:].argmin())
        if cheapest[left] == np.inf:
            left = int(np.flatnonzero(cheapest < np.inf)[-1])
            heapq.heappush(waiting, (left - size, doc, at + left))
            size = left
        cost, seq = heapq.heappop(room[left])
        cheapest[left] = room[left][0][0] if room[left] else np.inf
        out.append((doc, at, size, seq, sequence - left))
        if left > size:
            cost += size + quadratic * size * size
            heapq.heappush(room[left - size], (cost, seq))
            cheapest[left - size] = room[left - size][0][0]
    return np.array(out, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", end: int = 0,
         sequence: int = SEQUENCE, quadratic: float = QUADRATIC, split: str = SPLIT,
         added_tokens: dict[str, int] | None = None) -> DataFrame:
    """One row per piece: the document's other columns, and start, length, doc_tokens, sequence_id, offset, ids.

    ids: the piece's ids as little-endian 32-bit integers. Columns of docs with one of these names are replaced.
    """
    added = {"start": F.lit(0).cast("long"), "length": F.lit(0).cast("long"), "doc_tokens": F.lit(0).cast("long"),
             "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "ids": F.lit(b"")}
    names = list(added)
    kept = [c for c in docs.columns if c not in added and c != text_col]
    schema = docs.select(*kept, *[v.alias(k) for k, v in added.items()]).schema
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=shared.value,
                                  special_tokens=added_tokens or {})
        memo = PieceMemo(lambda pieces: [coder.encode(p.decode(), allowed_special="all") for p in pieces])
        task, done = TaskContext.get().partitionId() << 33, 0
        rows: list[pa.RecordBatch] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal done
            if not rows:
                return
            flat, each = np.concatenate(ids), np.concatenate(lengths)
            doc, start, size, seq, offset = assign(each, sequence, quadratic).T
            first = np.cumsum(each) - each
            table = pa.Table.from_batches(rows).combine_chunks()
            for k in range(0, len(doc), 4096):
                part = slice(k, k + 4096)
                data = gathered(flat, first[doc[part]] + start[part], size[part]).astype("<i4")
                upto = np.concatenate([[0], np.cumsum(size[part])]).astype(np.int32) * 4
                blob = pa.Array.from_buffers(pa.binary(), len(upto) - 1, [None, pa.py_buffer(upto), pa.py_buffer(data)])
                values = (start, size, each[doc], task + done + seq, offset)
                taken = table.take(pa.array(doc[part]))
                yield pa.RecordBatch.from_arrays(
                    [taken[c].combine_chunks() if len(taken[c].chunks) != 1 else taken[c].chunk(0) for c in kept]
                    + [pa.array(v[part]) for v in values] + [blob], [*kept, *names])
            done += int(seq.max()) + 1
            rows.clear(), ids.clear(), lengths.clear()

        for batch in batches:
            for a, b, data, offsets in slices(column(batch, text_col)):
                found, bounds = memo.ids_of(data, offsets)
                rows.append(batch.slice(a, b - a).select(kept) if kept else batch.slice(a, b - a))
                ids.append(np.insert(found, bounds[1:], end))
                lengths.append(np.diff(bounds) + 1)
                if sum(map(len, ids)) >= BLOCK_TOKENS:
                    yield from packed()
        yield from packed()

    return docs.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None,
                     added_path: str | None = None) -> DataFrame:
    """Pack every document into sequences of 1024 tokens; each piece with the CRC-32 of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = pack(docs, ranks_of_file(spark, ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")),
                  added_tokens=added_tokens_of_file(spark, added_path or tokenizer_file("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
