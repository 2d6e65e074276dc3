"""K-means that measures few distances: bounds follow the centroids by the geometry of each cluster.

Every vector carries an upper bound of the distance to its own centroid and a lower bound of the
distance to any other. When centroids move, the lower bound has to be loosened. The full drift of the
fastest centroid would be safe, but far too much: a cluster's vectors lie in a sphere around its old
centroid, and for a sphere that a centroid passes sideways the distance hardly changes. For a vector x
and a centroid moving from a to b, with m halfway between them,

    |x - a| - |x - b|  <=  |a - b| * cos(angle between x - m and b - a),

so the loss for a whole sphere is settled in the plane through a, b and its centre, by the line from m
that touches the sphere. Only vectors whose bounds overlap are compared with all centroids, exactly.

Vectors are integers (see ``vectors``), and so are centroids: each is the floored mean of its vectors.
Ties go to the centroid with the smaller number; a centroid without vectors stays where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.vectors import integer_vectors, matrix, stored
from screenspark.session import new_run_folder

CENTROIDS = 16
ROUNDS = 3
SCALE = 64
SIZE = 64
#: More than the rounding error of a bound.
SLACK = 1e-6


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to the vectors of each cluster.

    radius: of a sphere around each old centroid that holds all vectors of its cluster.
    """
    drift = np.sqrt(((new - old) ** 2).sum(1))
    loss = np.zeros((len(old), len(old)))
    for j in np.flatnonzero(drift):
        away = old - (old[j] + new[j]) / 2
        far = np.sqrt((away ** 2).sum(1))
        outside = far > radius  # a sphere around the halfway point has a vector in every direction
        angle = np.arccos(np.clip(away @ (new[j] - old[j]) / np.where(outside, far * drift[j], 1), -1, 1))
        touching = np.arcsin(np.where(outside, radius / np.where(outside, far, 1), 1))
        loss[:, j] = drift[j] * np.where(outside, np.maximum(np.cos(np.maximum(angle - touching, 0)), 0), 1)
    np.fill_diagonal(loss, 0)
    return loss.max(1) + SLACK


def _scan(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each row, its distance, and the distance of the second nearest."""
    d = (x ** 2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids ** 2).sum(1)
    rows, best = np.arange(len(x)), d.argmin(1)
    own = d[rows, best]
    d[rows, best] = np.inf
    return best, np.sqrt(own), np.sqrt(d.min(1))


def assign(state: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None,
           radius: np.ndarray | None = None) -> DataFrame:
    """state (id, x, cluster, upper, lower) moved on from the centroids ``before``; the first time, all are scanned."""
    drift = None if before is None else np.sqrt(((centroids - before) ** 2).sum(1)) + SLACK
    loss = None if before is None else loosening(before, centroids, radius)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), centroids.shape[1])
            cluster, upper, lower = (batch.column(i).to_numpy().copy() for i in (2, 3, 4))
            unsure = np.arange(len(x))
            if loss is not None:
                upper += drift[cluster]
                lower -= loss[cluster]
                unsure = np.flatnonzero(upper >= lower)
                upper[unsure] = np.sqrt(((x[unsure] - centroids[cluster[unsure]]) ** 2).sum(1))
                unsure = unsure[upper[unsure] >= lower[unsure] - SLACK]
            if len(unsure):
                cluster[unsure], upper[unsure], lower[unsure] = _scan(x[unsure], centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(upper), pa.array(lower)],
                batch.schema.names)

    return state.mapInArrow(run, state.schema)


def moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floored mean of each cluster's vectors, and the largest upper bound in it. One row a cluster is read."""
    sums = state.groupBy("cluster").agg(
        F.count("*").alias("n"), F.max("upper").alias("radius"),
        F.array(*[F.sum(F.col("x")[i]) for i in range(centroids.shape[1])]).alias("sums")).collect()
    new, radius = centroids.copy(), np.zeros(len(centroids))
    for row in sums:
        new[row.cluster] = [s // row.n for s in row.sums]
        radius[row.cluster] = row.radius + SLACK
    return new, radius


def clustered(vectors: DataFrame, centroids: np.ndarray, rounds: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Run k-means on vectors (id, x): their rows (id, x, cluster, upper, lower), and the last centroids.

    ``rounds`` times all vectors are assigned and centroids moved; then vectors are assigned once more.
    Each round is stored in folder. Repeated ids are separate vectors. Needs a centroid at least.
    """
    state = vectors.select("id", "x", F.lit(0).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    state = stored(assign(state, centroids), f"{folder}/0")
    for k in range(rounds):
        new, radius = moved(state, centroids)
        state = stored(assign(state, new, centroids, radius), f"{folder}/{k + 1}")
        centroids = new
    return state, centroids


def measured(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) with the exact squared distance of each vector to its centroid."""
    own = F.array(*[F.array(*[F.lit(int(c)) for c in row]) for row in centroids])[F.col("cluster")]
    gaps = F.zip_with("x", own, lambda a, b: (a - b).cast("long") * (a - b))
    return state.select("id", "cluster", F.aggregate(gaps, F.lit(0).cast("long"), lambda s, g: s + g).alias("distance"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all usable embeddings: each one's cluster and distance, with the inertia of its cluster and of all.

    The first centroids are the vectors with the smallest hashes of their ids. Fewer vectors than
    centroids are a centroid each; no vectors give no rows.
    """
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), SCALE, SIZE).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("x"))
    chosen = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    start = np.array([r.x for r in vectors.orderBy(chosen, "x").limit(CENTROIDS).collect()], float).reshape(-1, SIZE)
    if not len(start):
        start = np.zeros((1, SIZE))
    state, centroids = clustered(vectors, start, ROUNDS, new_run_folder(spark, "clustering"))
    found = measured(state, centroids)
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(str(int(c)) for c in row).encode()).hexdigest() for row in centroids]

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.array(*[F.lit(v).cast(kind) for v in values])[F.col("cluster")]
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        of_cluster([sums.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), of_cluster(names, "string").alias("centroid_sha256"))
