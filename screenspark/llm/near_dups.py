"""Near-duplicate texts: all pairs whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. Each of TREES prefix tries sorts the texts by DEPTH
minhashes of its own; texts below one trie node are candidates. The matched prefix starts at
full depth and is shortened until all trees together find a pair at the threshold with the
wanted recall. Nodes link their texts to the smallest id only, so links grow with the texts,
not their pairs. Each connected group of candidates is then verified exactly, in tiles of
TILE texts for large groups: every pair of texts is compared once, and only counts and one
link per text leave a tile.

Equal texts (the same words) are compared once, by the one with the smallest id. A text of under
five words is one shingle; null, empty and blank texts are equal to each other. Repeated rows
come out repeated. Ids must tell documents apart; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.pieces import gathered
from screenspark.llm.words import Words, column, mixed, per_document, slices
from screenspark.session import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 32, 8
RECALL = 0.995
TILE = 512

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 64, (4, SHINGLE_WORDS), dtype=np.uint64) | np.uint64(1)
_HASHES = _random.integers(1, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
_SALTS = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_LEVELS = _random.integers(1, 1 << 64, DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix with which the trees find a pair at the threshold with this recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of each text, where each text's begin and end, and two keys of each whole text."""
    words = Words(data, offsets, lower=False)
    count = np.diff(words.bounds)
    place = np.arange(len(words.keys)) - np.repeat(words.bounds[:-1], count)
    whole = np.stack([per_document(mixed(mixed(words.keys + salt) ^ (place.astype(np.uint64) * factor)), words.bounds)
                      for salt, factor in _FACTORS[:2, :2]], axis=1)
    padded = np.append(words.keys, np.zeros(SHINGLE_WORDS, np.uint64))
    windows = np.zeros(len(words.keys), np.uint64)
    for k, factor in enumerate(_FACTORS[2]):
        windows += padded[k:k + len(windows)] * factor
    size = np.where(count > 0, np.maximum(1, count - SHINGLE_WORDS + 1), 0)
    bounds = np.concatenate([[0], np.cumsum(size)])
    found = gathered(mixed(windows), words.bounds[:-1], size)
    short = (count > 0) & (count < SHINGLE_WORDS)
    found[bounds[:-1][short]] = whole[short, 0]
    return found, bounds, whole


def trie_nodes(found: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """The node at this depth of each tree, for each text that has shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(_HASHES), len(starts)), np.uint32)
    for k, (factor, salt) in enumerate(zip(_HASHES, _SALTS)):
        least[k] = np.minimum.reduceat((values ^ salt) * factor, starts)
    levels = least.reshape(TREES, DEPTH, -1)[:, :depth].astype(np.uint64)
    return mixed((levels * _LEVELS[None, :depth, None]).sum(axis=1)).view(np.int64).T


def signatures(docs: DataFrame, id_col: str, text_col: str, depth: int) -> DataFrame:
    """Per document: id, two keys of its word sequence, and its nodes (null without words)."""
    schema = docs.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("key2"),
                         F.array(F.lit(0).cast("long")).alias("nodes")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(column(batch, text_col)):
                found, bounds, whole = shingles(data, offsets)
                full = np.diff(bounds) > 0
                nodes = trie_nodes(found, bounds, depth) if full.any() else np.zeros((0, TREES), np.int64)
                upto = pa.array(np.concatenate([[0], np.cumsum(full * TREES)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [column(batch, id_col).slice(first, end - first), pa.array(whole[:, 0].view(np.int64)),
                     pa.array(whole[:, 1].view(np.int64)), pa.ListArray.from_arrays(upto, pa.array(nodes.ravel()))],
                    ["id", "key", "key2", "nodes"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def components(links: DataFrame) -> DataFrame:
    """Smallest id (root) of the connected component of every id in links (a, b), a > b.

    Ids are linked to their smallest neighbour, again and again, until each is linked to its
    root alone. Every round is stored, so a lost executor costs one round at most.
    """
    links, before = cut_lineage(links.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # larger neighbours of each id, then each id itself, go to the smallest neighbour
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = up.unionByName(least.where("a > m").select("a", F.col("m").alias("b"))).distinct()
        down = up.groupBy("a").agg(F.min("b").alias("m"))
        joined = up.join(down, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(joined.unionByName(down.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each two sets of shingles have this Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[which]
    owner, which = owner[keep], number[which[keep]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(which, [first, first + 4096])
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - first)), np.float32)
        has[owner[a:b], which[a:b] - first] = 1
        common += has @ has.T
    return common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6


def verified(members: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare the texts of each tile (group, low, high): rows (id, tile, text) to (id, links, root)."""
    schema = members.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"), "parts").schema

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        tile = np.array([r[1] for r in rows])
        near = similar([r[2] for r in rows], threshold)
        np.fill_diagonal(near, False)
        if len(set(tile.tolist())) > 1:  # pairs inside one tile are compared where that tile meets itself
            near &= tile[:, None] != tile[None, :]
        label, last = np.arange(len(rows)), None
        while last is None or (label != last).any():
            last = label
            label = np.minimum(label, np.where(near, label[None, :], len(rows)).min(axis=1))
        ids = [r[0] for r in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(near.sum(axis=1).astype(np.int64)), pa.array([ids[i] for i in label.tolist()]),
             pa.array([r[3] for r in rows], pa.int32())], ["id", "links", "root", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            keys = list(zip(*(column(batch, c).to_pylist() for c in ("group", "low", "high", "id", "tile", "parts"))))
            for first, _, data, offsets in slices(column(batch, "text")):
                found, bounds, _ = shingles(data, offsets)
                for i in range(len(bounds) - 1):
                    group, low, high, doc, tile, parts = keys[first + i]
                    if (group, low, high) != current:
                        if rows:
                            yield compared(rows)
                        current, rows = (group, low, high), []
                    rows.append((doc, tile, np.unique(found[bounds[i]:bounds[i + 1]]), parts))
        if rows:
            yield compared(rows)

    tiles = members.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return tiles.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """Per document: id_col, class_id (smallest id among texts linked directly or through others), and
    links (how many different texts are similar to its own)."""
    signed = cut_lineage(signatures(docs, id_col, text_col, prefix_length(threshold, recall)))
    texts = signed.groupBy("key", "key2").agg(F.min("id").alias("rep"))
    firsts = signed.join(texts.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    nodes = firsts.select("id", F.posexplode("nodes").alias("tree", "node"))
    crowded = nodes.groupBy("tree", "node").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = nodes.join(crowded, ["tree", "node"]).where("id > b").select(F.col("id").alias("a"), "b")
    groups = components(links)
    groups = groups.unionByName(groups.select(F.col("root").alias("id"), "root").distinct())

    parts = F.ceil(F.col("n") / TILE).cast("int")
    sized = groups.join(groups.groupBy("root").agg(F.count("*").alias("n")), "root").select(
        "id", F.col("root").alias("group"), parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("tile"))
    tiled = sized.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "group", "parts", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    checked = cut_lineage(verified(tiled.join(whole.join(sized.select("id"), "id", "left_semi").dropDuplicates(["id"]), "id"),
                                   threshold))
    single = checked.where("parts = 1").select("id", "root")
    across = checked.where("parts > 1 AND id > root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    roots = single.unionByName(components(across)) if across.head(1) else single
    counted = checked.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left").withColumnRenamed("id", "rep")
    return (signed.select("id", "key", "key2").join(texts, ["key", "key2"]).join(counted, "rep", "left")
            .select(F.col("id").alias(id_col), F.coalesce("root", "rep").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
