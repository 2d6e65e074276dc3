"""Short codes for vectors: each vector is cut into parts, and a part is named by the nearest entry of its codebook.

The nearest entry is found by Orchard's search. Each entry has the list of all entries, nearest first.
A part starts at the list of the entry it had before and walks down it. An entry that is nearer to the
part becomes the new one, and the walk goes on in that entry's list. The walk ends at an entry more than
twice as far from the list's owner as the part is, since all further ones are farther from the part, too.
Entries measured once are marked and not measured again. All parts of a batch walk in step, a few
entries at a time.

Vectors and entries are integers (see ``vectors``), so distances are exact; ties go to the lower index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.vectors import integer_vectors, matrix, stored
from screenspark.operators.models import small_side
from screenspark.session import new_run_folder

SCALE = 1024
SIZE = 64
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Entries of a list that are measured at once.
STRIDE = 8


class Codebook:
    """The entries of one part (a row each), with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries) ** 2).sum(2)
        self.near = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.near, 1)
        # a list may end within a stride: what follows is the owner itself, infinitely far
        self.near = np.pad(self.near, ((0, 0), (0, STRIDE)), mode="edge")
        self.gaps = np.pad(self.gaps, ((0, 0), (0, STRIDE)), constant_values=np.inf)

    def search(self, parts: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; start: an entry to begin with."""
        best = start.astype(np.int64)
        away = ((parts - self.entries[best]) ** 2).sum(1)
        seen = np.zeros((len(parts), len(self.entries)), bool)
        at = np.zeros(len(parts), np.int64)
        live = np.arange(len(parts))
        while len(live):
            window = at[live, None] + np.arange(STRIDE)
            owner = best[live, None]
            reach = self.gaps[owner, window] <= 4 * away[live, None]
            names = self.near[owner, window]
            row, col = np.nonzero(reach & ~seen[live[:, None], names])
            who, name = live[row], names[row, col]
            seen[who, name] = True
            found = np.full(window.shape, np.inf)
            found[row, col] = ((parts[who] - self.entries[name]) ** 2).sum(1)
            least = found.min(1)
            # the lowest index among those that are equally near
            index = np.where(found == least[:, None], names, len(self.entries)).min(1)
            better = (least < away[live]) | ((least == away[live]) & (index < best[live]))
            jump = live[better]
            best[jump], away[jump], at[jump] = index[better], least[better], 0
            stay = ~better
            at[live[stay]] += STRIDE
            live = live[better | reach[:, -1]]
        return best, away


def assign(state: DataFrame, books: np.ndarray) -> DataFrame:
    """state (id, x, codes, away, ...) with each part's nearest entry in codes, and the summed squared distance in away."""
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in books]
        for batch in batches:
            x = matrix(batch.column("x"), books.shape[0] * books.shape[2]).reshape(len(batch), len(books), -1)
            codes = matrix(batch.column("codes"), len(books)).astype(np.int32)
            total = np.zeros(len(batch))
            for p, book in enumerate(codebooks):
                codes[:, p], away = book.search(x[:, p], codes[:, p])
                total += away
            ends = pa.array(np.arange(len(batch) + 1) * len(books), pa.int32())
            new = {"codes": pa.ListArray.from_arrays(ends, pa.array(codes.ravel())),
                   "away": pa.array(total.astype(np.int64))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names)

    return state.mapInArrow(run, state.schema)


def moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry at the floored mean of its parts. A row for each entry is read."""
    parts, _, width = books.shape
    each = state.select(F.posexplode("codes").alias("part", "entry"), "x")
    sums = each.groupBy("part", "entry").agg(F.count("*").alias("n"), F.array(*[
        F.sum(F.get("x", F.col("part") * width + i)) for i in range(width)]).alias("sums")).collect()
    new = books.copy()
    for row in sums:
        new[row.part, row.entry] = [s // row.n for s in row.sums]
    return new


def encoded(vectors: DataFrame, books: np.ndarray, rounds: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to vectors (id, x, ...) and code them: rows with codes and away, and the last codebooks.

    books[p, e] is entry e of part p to begin with. Each round is stored in folder. Repeated ids are
    separate vectors, and other columns stay.
    """
    state = vectors.withColumns({"codes": F.array_repeat(F.lit(0), len(books)), "away": F.lit(0).cast("long")})
    state = stored(assign(state, books), f"{folder}/0")
    for k in range(rounds):
        books = moved(state, books)
        state = stored(assign(state, books), f"{folder}/{k + 1}")
    return state, books


def decoded(state: DataFrame, books: np.ndarray) -> DataFrame:
    """state with the vector that its codes stand for, as ``restored``."""
    table = F.array(*[F.array(*[F.array(*[F.lit(int(c)) for c in e]) for e in book]) for book in books])
    return state.withColumn("restored", F.flatten(F.zip_with(table, "codes", lambda book, code: F.get(book, code))))


def encoded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code all usable embeddings: each one's code and error, the error of its label, and a digest of the codebooks.

    The first entries are the parts of the vectors with the smallest ids. With fewer vectors than
    entries, codebooks are that much smaller; no vectors give no rows.
    """
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), SCALE, SIZE).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("x"), "label")
    first = np.array([r.x for r in vectors.orderBy("id", "x").limit(ENTRIES).collect()], float)
    books = (first if len(first) else np.zeros((1, SIZE))).reshape(-1, PARTS, SIZE // PARTS).swapaxes(0, 1)
    state, books = encoded(vectors, books, ROUNDS, new_run_folder(spark, "vector_codes"))
    digest = hashlib.sha256(",".join(str(int(c)) for c in books.ravel()).encode()).hexdigest()
    labels = small_side(state.groupBy(F.col("label").alias("of")).agg(F.sum("away").alias("label_error")))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return state.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), F.col("away").alias("error"), "label_error",
        F.lit(digest).alias("codebooks_sha256"))
