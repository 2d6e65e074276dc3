"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A document's features are its words, pairs of neighbouring words, and the same over word
shapes: runs of letters, capitals and digits become one sign each, other signs stay, and a
word that equals the one before it has a shape of its own. Each feature is hashed to one of
2 ** BITS weights; its value is its share of the document's features. The score is the
sigmoid of a sparse dot product.

Null and empty texts have no features and get the score of the bias alone. Labels other than
0 and 1 and labels without a document are not learnt from. With no label at all, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.words import Words, column, mixed, run_keys, slices

BITS = 20
#: The most labelled documents learnt from, those first in a hash order. More change the weights little.
TRAIN_DOCS = 8000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-3
SCALE = 8.0

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 97, 65, 48, 97


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all features of a slice of texts, and where each text's features begin and end."""
    words = Words(data, offsets, lower=False)
    if not len(words.keys):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _CLASS[data]
    changed = np.ones(len(data), bool)
    changed[1:] = kind[1:] != kind[:-1]
    changed[words.starts] = True
    upto = np.concatenate([[0], np.cumsum(changed)])
    shapes = run_keys(kind[changed], upto[words.starts], upto[words.ends])
    keys = words.keys
    first = np.zeros(len(keys), bool)
    first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    before = np.where(first, np.uint64(1), np.roll(keys, 1))
    shape_before = np.where(first, np.uint64(1), np.roll(shapes, 1))
    shapes = np.where(keys == before, np.uint64(2), shapes)
    three = np.uint64(3)
    all_keys = np.stack([keys, mixed(before * three + keys), mixed(shapes + np.uint64(5)),
                         mixed(shape_before * three + shapes + np.uint64(7))], axis=1)
    return (all_keys >> np.uint64(64 - BITS)).astype(np.int64).ravel(), 4 * words.bounds


def trained(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights and bias after EPOCHS passes over (weight numbers, values, label)."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        rest = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0.0, rest / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, x, label in rows:
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    w = weights(np.arange(len(z)))
    return w[:-1].astype(np.float32), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", limit: int = TRAIN_DOCS) -> tuple[np.ndarray, float]:
    """Learn from at most ``limit`` labelled documents, in one task; only the weights reach the driver."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(id_col, F.col(label_col).cast("int").alias("_label"), F.xxhash64(id_col).alias("_order"))
              .orderBy("_order", id_col, "_label").limit(limit))
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(id_col, text_col, "_label", "_order")

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_order", id_col, "_label"])
        examples, labels = [], frame["_label"].tolist()
        for first, _, data, offsets in slices(pa.array(frame[text_col], pa.string())):
            at, bounds = features(data, offsets)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                own, count = np.unique(at[a:b], return_counts=True)
                x = np.append(SCALE * count / max(1, b - a), 1.0)
                examples.append((np.append(own, 1 << BITS), x, labels[first + i]))
        weights, bias = trained(examples)
        return pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    model = rows.groupBy().applyInPandas(learn, "weights binary, bias double").head()
    if model is None:
        return np.zeros(1 << BITS, np.float32), 0.0
    return np.frombuffer(model.weights, np.float32), model.bias


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """Add score_col, from 0 (poor) to 1 (good), computed from the whole text and nothing else."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 bytes * 2 ** BITS
    kept = [c for c in docs.columns if c != score_col]
    schema = docs.select(*kept, F.lit(0.0).alias(score_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            found = [np.zeros(0)]
            for _, _, data, offsets in slices(column(batch, text_col)):
                at, bounds = features(data, offsets)
                upto = np.concatenate([[0.0], np.cumsum(weights[at], dtype=np.float64)])
                found.append((upto[bounds[1:]] - upto[bounds[:-1]]) * SCALE / np.maximum(1, np.diff(bounds)))
            margin = np.clip(np.concatenate(found) + bias, -30, 30)
            yield pa.RecordBatch.from_arrays([column(batch, c) for c in kept] + [pa.array(1 / (1 + np.exp(-margin)))],
                                             [*kept, score_col])

    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id", folds: int = 3) -> Column:
    """Whether a document belongs to the fold that is never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 1


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; documents of the held-out fold give an honest accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
