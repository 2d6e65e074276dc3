"""Clusters and codes of vectors against plain loops over all distances; the vectors are made up."""

import hashlib

import numpy as np
import pytest

from screenspark.llm import clustering, vector_codes
from screenspark.llm.vectors import integer_vectors
from screenspark.session import new_run_folder


def made_up_vectors(n, size, seed):
    """Clouds of different width, with repeated rows and ties."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(0, 1, (12, size))[rng.integers(0, 12, n)] + rng.normal(0, 1, (n, size)) * rng.random((n, 1)) / 2
    rows[n // 2:n // 2 + 20] = rows[0]
    return np.round(rows, 2)


def nearest(x, centres):
    d = ((x[:, None] - centres) ** 2).sum(2)
    return d.argmin(1), d.min(1)


def plain_kmeans(x, centres, rounds):
    for _ in range(rounds):
        own, _ = nearest(x, centres)
        centres = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centres[c]
                            for c in range(len(centres))])
    return *nearest(x, centres), centres


def written(spark, tmp_path, rows, schema="vec_id long, embedding array<double>, label int"):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def test_clusters_equal_plain_kmeans(spark, tmp_path):
    x = made_up_vectors(600, clustering.SIZE, 1)
    odd = [(1000, None, 1), (1001, [0.0] * 63, 1), (1002, [float("nan")] * 64, 1), (1003, [None] * 64, 1),
           (1004, [float("inf")] * 64, None), (1005, [], 2)]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    got = clustering.clustered_embeddings(spark, written(spark, tmp_path, rows + odd)).toPandas().set_index("vec_id")
    whole = np.floor(x * clustering.SCALE).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    own, away, centres = plain_kmeans(whole, whole[order[:clustering.CENTROIDS]], clustering.ROUNDS)
    got = got.loc[range(len(x))]
    assert len(got) == len(x)
    assert (got.cluster == own).all() and (got.distance == away).all() and (got.inertia == away.sum()).all()
    for c in set(own.tolist()):
        part = got[own == c]
        assert (part.cluster_inertia == away[own == c].sum()).all()
        text = ",".join(map(str, centres[c]))
        assert (part.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()).all()


def test_loosened_bounds_hold_and_beat_the_full_drift():
    rng = np.random.default_rng(3)
    for spread in (0.1, 1, 5):
        old = rng.normal(0, 10, (6, 5))
        new = old + rng.normal(0, spread, old.shape)
        radius = rng.random(6) * 8
        loss = clustering.loosening(old, new, radius)
        way = rng.normal(0, 1, (6, 4000, 5))
        x = old[:, None] + way / np.linalg.norm(way, axis=2, keepdims=True) * radius[:, None, None]
        nearer = np.linalg.norm(x[:, :, None] - old, axis=3) - np.linalg.norm(x[:, :, None] - new, axis=3)
        nearer[np.arange(6), :, np.arange(6)] = 0
        assert (nearer.max((1, 2)) <= loss).all()
        drift = np.linalg.norm(new - old, axis=1)
        others = np.array([np.delete(drift, i).max() for i in range(6)])
        assert (loss <= others + 1e-5).all() and loss.sum() < others.sum()


@pytest.mark.parametrize("n", [0, 3])
def test_few_vectors_are_their_own_centres(spark, tmp_path, n):
    rows = [(i, [float(i)] * 64, None) for i in range(n)]
    folder = written(spark, tmp_path, rows)
    assert sorted((r.vec_id, r.distance) for r in clustering.clustered_embeddings(spark, folder).collect()) == [
        (i, 0) for i in range(n)]
    assert sorted((r.error, r.label_error) for r in vector_codes.encoded_embeddings(spark, folder).collect()) == [(0, 0)] * n


def test_codes_equal_plain_search(spark, tmp_path):
    x = made_up_vectors(900, vector_codes.SIZE, 2)
    labels = [None if i % 5 == 0 else i % 4 for i in range(len(x))]
    folder = written(spark, tmp_path, [(i, v.tolist(), la) for i, (v, la) in enumerate(zip(x, labels))]
                     + [(2000, None, 1), (2001, [float("nan")] * 64, 1)])
    got = vector_codes.encoded_embeddings(spark, folder).toPandas().sort_values("vec_id")
    whole = np.floor(x * vector_codes.SCALE).astype(np.int64)
    width = vector_codes.SIZE // vector_codes.PARTS
    codes, away, books = [], 0, []
    for p in range(vector_codes.PARTS):
        part = whole[:, p * width:(p + 1) * width]
        own, far, book = plain_kmeans(part, part[:vector_codes.ENTRIES], vector_codes.ROUNDS)
        codes.append(own)
        books.append(book)
        away = away + far
    assert got.code.tolist() == ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T.tolist()]
    assert (got.error.to_numpy() == away).all()
    sums = {}
    for la, e in zip(labels, away.tolist()):
        sums[la] = sums.get(la, 0) + e
    assert got.label_error.tolist() == [sums[la] for la in labels]
    text = ",".join(str(v) for v in np.array(books).ravel())
    assert set(got.codebooks_sha256) == {hashlib.sha256(text.encode()).hexdigest()}


def test_codes_stand_for_vectors_near_the_given_ones(spark):
    x = made_up_vectors(300, 8, 5)
    rows = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(x)], "id long, x array<double>, note string")
    vectors = integer_vectors(rows, 100, 8, "x")
    first = np.array([r.x for r in vectors.orderBy("id").limit(50).collect()], float)
    state, books = vector_codes.encoded(vectors, first.reshape(-1, 2, 4).swapaxes(0, 1), 2, new_run_folder(spark, "codes"))
    for row in vector_codes.decoded(state, books).collect():
        assert sum((a - b) ** 2 for a, b in zip(row.x, row.restored)) == row.away and row.note == "kept"
