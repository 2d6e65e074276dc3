"""Removes passages that stand earlier in the corpus already, inside and between documents.

A window is WINDOW consecutive words of one document. Every word goes that lies in a window whose words
also start earlier: in a document with a smaller id, or further up in the same one.

Equal windows have to meet, without an index of the whole corpus and without comparing every document
with every index. So each window is known by an anchor, the run of ANCHOR words in it with the smallest
hash: equal windows have equal anchors, and neighbouring windows mostly share theirs, which makes them one
passage. Passages whose anchor occurs once hold nothing repeated and stay where they are. The others are
dealt out to shards by anchor. Each shard has an FM-index of its distinct passages; all its passages are
streamed against it, and a window that matches at full length in an earlier place is reported.

An anchor of more than SHARED passages could fill a shard. Its windows go singly: they are grouped by their
words, with the earliest of each group found before anything is shuffled.

A null text has no words. Rows repeated with their id are one document, and each comes out; rows without an
id are kept whole. No rows give no rows. Other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.fm_index import FMIndex
from screenspark.llm.pieces import gathered
from screenspark.llm.words import Words, column, mixed, slices
from screenspark.operators.models import small_side
from screenspark.session import cut_lineage

WINDOW = 20
ANCHOR = 5
#: Passages of one anchor that may go to one shard, and about how many a shard holds.
SHARED = 150_000
SHARD = 100_000
_BITS = np.uint64(32)


def passages(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: their first word, the number of windows, and the anchor's key."""
    count = len(words.keys) - window + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = min(ANCHOR, window)
    key = words.keys[:len(words.keys) - size + 1].copy()
    for i in range(1, size):
        key = mixed(key) + words.keys[i:i + len(key)]
    key = mixed(key)
    # the hash in the upper half and the place in the lower one: a minimum is the leftmost smallest
    least = (key >> _BITS << _BITS) | np.arange(len(key), dtype=np.uint64)
    have, want = 1, window - size + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & np.uint64((1 << 32) - 1)).astype(np.int64)
    inside = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count] - np.arange(count) >= window
    start = np.flatnonzero(inside)
    first = np.flatnonzero(np.diff(anchor[start], prepend=-1))
    return start[first], np.diff(np.append(first, len(start))), key[anchor[start[first]]]


def joined(words: Words, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of runs of words, each word with one space behind it, and where each run's bytes end."""
    which = gathered(np.arange(len(words.keys)), starts, lengths)
    sizes = words.ends[which] - words.starts[which] + 1
    data = gathered(np.append(words.data, 32).astype(np.uint8), words.starts[which], sizes)
    ends = np.cumsum(sizes)
    data[ends - 1] = 32
    return data, np.append(0, ends)[np.cumsum(lengths)]


def strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of bytes as a column of strings, without the space at the end of each."""
    offsets = np.append(0, ends).astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.utf8_rtrim(texts, " ").cast(pa.string())


def anchored(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(_id, start, windows, anchor) of every passage of docs (_id, _text); start counts words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = column(batch, "_id")
            for first, _, data, offsets in slices(column(batch, "_text")):
                words = Words(data, offsets, lower=False)
                start, windows, anchor = passages(words, window)
                doc = np.searchsorted(words.bounds, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first + doc)), pa.array((start - words.bounds[doc]).astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64))],
                    ["_id", "start", "windows", "anchor"])

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"_id {kind}, start int, windows int, anchor long")


def with_words(docs: DataFrame, found: DataFrame, window: int = WINDOW) -> DataFrame:
    """found (_id, start, windows, anchor) with the words of each passage, joined by one space."""
    lists = found.groupBy("_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("found"))
    schema = found.select("_id", "start", "windows", "anchor", F.lit("").alias("words")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(column(batch, "_text")):
                words = Words(data, offsets, lower=False)
                rows = batch.slice(first, end - first)
                each = column(rows, "found")
                doc = np.repeat(np.arange(len(rows)), each.value_lengths().to_numpy())
                start, windows, anchor = each.flatten().flatten()
                texts = strings(*joined(words, words.bounds[doc] + start.to_numpy(), windows.to_numpy() + window - 1))
                yield pa.RecordBatch.from_arrays(
                    [column(rows, "_id").take(pa.array(doc)), start, windows, anchor, texts], schema.names)

    return docs.join(lists, "_id").select("_id", "_text", "found").mapInArrow(run, schema)


def searched(shard: pa.Table, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a shard's passages that start earlier, too: row of the passage, and window in it.

    shard: (_id, start, windows, anchor, words), ordered by id and start.
    """
    ids, start, windows = (shard.column(c).to_numpy() for c in ("_id", "start", "windows"))
    names = shard.column("words").combine_chunks().dictionary_encode()
    which = names.indices.to_numpy()
    _, first = np.unique(which, return_index=True)  # of equal passages the earliest is in the index
    split = pc.split_pattern(names.dictionary, " ")
    symbols = split.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    lengths = split.value_lengths().to_numpy().astype(np.int64)
    # a 0 behind every passage keeps matches inside
    text = np.insert(symbols, np.cumsum(lengths), 0)
    begins = np.cumsum(lengths + 1) - lengths - 1
    counts = lengths - window + 1
    at = gathered(np.arange(len(text)), begins, counts)
    repeated, place = FMIndex(text, window).repeated(text, at, window)
    own = np.repeat(np.arange(len(first)), counts)[repeated]
    other = np.searchsorted(begins, place, "right") - 1
    inner, far = at[repeated] - begins[own], place - begins[other]

    def earlier(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (ids[a] < ids[b]) | ((ids[a] == ids[b]) & (start[a] + i < start[b] + j))
    new = earlier(first[other], far, first[own], inner)
    rows = np.flatnonzero(earlier(first[which], 0, np.arange(len(which)), 0))
    return (np.concatenate([first[own[new]], np.repeat(rows, windows[rows])]),
            np.concatenate([inner[new], gathered(np.arange(windows.max()), np.zeros(len(rows), int), windows[rows])]))


def repeats(docs: DataFrame, window: int = WINDOW, shared: int = SHARED, shard: int = SHARD) -> DataFrame:
    """(_id, start, length) of word runs in docs (_id, _text) that stand earlier, too; they may overlap. No id is null."""
    found = anchored(docs, window)
    counts = cut_lineage(found.groupBy("anchor").count().where("count > 1"))
    total = counts.where(F.col("count") <= shared).agg(F.sum("count")).first()[0] or 0
    found = found.join(counts, "anchor")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pa.Table.from_batches(held).sort_by([("_id", "ascending"), ("start", "ascending")])
        row, inner = searched(rows, window)
        order = np.lexsort((inner, row))
        row, inner = row[order], inner[order]
        # neighbouring windows make one run
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(inner, prepend=-2) != 1))
        count = np.diff(np.append(first, len(row)))
        at = rows.column("start").to_numpy()[row[first]] + inner[first]
        out = pa.Table.from_arrays([rows.column("_id").take(pa.array(row[first])), pa.array(at.astype(np.int32)),
                                    pa.array((count + window - 1).astype(np.int32))], ["_id", "start", "length"])
        yield from out.combine_chunks().to_batches()

    kind = docs.schema["_id"].dataType.simpleString()
    dealt = with_words(docs, found.where(F.col("count") <= shared), window).repartition(total // shard + 1, "anchor")
    runs = dealt.mapInArrow(run, f"_id {kind}, start int, length int")
    if not counts.where(F.col("count") > shared).head(1):
        return runs
    single = found.where(F.col("count") > shared).select(
        "_id", F.explode(F.sequence("start", F.col("start") + F.col("windows") - 1)).alias("start"),
        F.lit(1).alias("windows"), "anchor")
    place = F.struct("_id", "start")
    each = cut_lineage(with_words(docs, single, window).select(place.alias("place"), F.unhex(F.sha2("words", 256)).alias("words")))
    earliest = small_side(cut_lineage(each.groupBy("words").agg(F.min("place").alias("earliest"), F.count("*").alias("n"))
                                      .where("n > 1").drop("n")), limit=100_000)
    return runs.unionByName(each.join(earliest, "words").where("place > earliest").select(
        "place._id", "place.start", F.lit(window).alias("length")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """docs with the kept words of each text, joined by one space, and n_words and n_removed."""
    rest = docs.drop("n_words", "n_removed").withColumnsRenamed({id_col: "_id", text_col: "_text"})
    known = rest.where("_id IS NOT NULL")
    # both joins with the texts read them in the same form, so that they are shuffled once
    spans = repeats(known.select("_id", "_text"), window).groupBy("_id").agg(
        F.collect_list(F.struct("start", "length")).alias("_spans"))
    found = known.join(spans, "_id", "left")
    found = found.unionByName(rest.where("_id IS NULL"), allowMissingColumns=True)
    schema = rest.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(column(batch, "_text")):
                words = Words(data, offsets, lower=False)
                rows = batch.slice(first, end - first)
                each = column(rows, "_spans")
                doc = np.repeat(np.arange(len(rows)), each.value_lengths().fill_null(0).to_numpy())
                start, length = (x.to_numpy() for x in each.flatten().flatten())
                edge = np.zeros(len(words.keys) + 1, np.int64)
                np.add.at(edge, words.bounds[doc] + start, 1)
                np.add.at(edge, words.bounds[doc] + start + length, -1)
                kept = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                upto = np.searchsorted(kept, words.bounds)
                data, ends = joined(words, kept, np.ones(len(kept), np.int64))
                count = np.diff(words.bounds)
                new = {"_text": strings(data, np.append(0, ends)[upto[1:]]), "n_words": pa.array(count),
                       "n_removed": pa.array(count - np.diff(upto))}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else column(rows, c) for c in schema.names],
                                                 schema.names)

    return found.mapInArrow(run, schema).withColumnsRenamed({"_id": id_col, "_text": text_col})


def trimmed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from all documents: word counts and a digest of what is left of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
