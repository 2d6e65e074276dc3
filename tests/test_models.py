import math
import os

import numpy as np
from pyspark.ml.linalg import Vectors

from screenspark.operators import models as mo
from screenspark.plans.common import labelled_records, load_records


def test_complement_nb_hand_case(spark):
    feats = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0), (3, "a", 0.5), (3, "b", 0.5)],
                                  "record_id long, feature string, value double")
    labels = spark.createDataFrame([(1, True), (2, False), (3, False)], "record_id long, relevant boolean")
    got = {r.feature: r.coefficient for r in mo.complement_nb(feats, labels, alpha=1.0).collect()}
    # s_true = 1 + negatives' sums: a 1.5, b 2.5; s_false = 1 + positives' sums: a 2, b 1
    w = {f: -math.log(st / 4.0) + math.log(sf / 3.0)
         for f, st, sf in (("a", 1.5, 2.0), ("b", 2.5, 1.0))}
    for f in w:
        assert abs(got[f] - w[f]) < 1e-12


def test_platt_matches_newton(spark):
    rng = np.random.default_rng(1)
    f = rng.normal(size=200)
    y = (f + rng.normal(size=200) > 0.3)
    df = spark.createDataFrame([(float(a), bool(b)) for a, b in zip(f, y)], "margin double, relevant boolean")
    a, b, n = mo.platt(df)
    P, Q = y.sum(), (~y).sum()
    t = np.where(y, (P + 1) / (P + 2), 1 / (Q + 2))
    A, B = 0.0, math.log((Q + 1) / (P + 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(A * f + B))
        g = np.array([np.sum((t - p) * f), np.sum(t - p)])
        h = p * (1 - p)
        H = np.array([[np.sum(h * f * f), np.sum(h * f)], [np.sum(h * f), np.sum(h)]])
        A, B = np.array([A, B]) - np.linalg.solve(H, g)
    assert n == 200 and abs(a - A) < 1e-5 and abs(b - B) < 1e-5 and a < 0


def test_stored_vectors_are_sparse_vectors(spark):
    rows = spark.createDataFrame([(1.0, [0, 3], [0.5, 2.0]), (0.0, [], [])], "label double, idx array<int>, val array<double>")
    got = {r.label: r.features for r in mo.stored_vectors(rows, 5, "label").collect()}
    assert got == {1.0: Vectors.sparse(5, [0, 3], [0.5, 2.0]), 0.0: Vectors.sparse(5, [], [])}


def test_centroid_leaves_features_where_they_are(spark):
    feats = spark.range(9).selectExpr("id AS record_id", "'a' AS feature", "1.0D AS value")
    labels = spark.range(9).selectExpr("id AS record_id", "id % 2 = 0 AS relevant")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = mo.centroid(feats, labels)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("a", 1.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_text_scores_of_stored_models(spark):
    # made-up records and models; a term without an idf counts for nothing
    docs = spark.createDataFrame([(1, "Red stone red"), (2, "blue"), (3, None)], "record_id long, text string")
    terms = spark.createDataFrame([(7, "red", 2.0, 0.5), (7, "red stone", 1.0, -1.0), (7, "blue", None, 9.0), (8, "blue", 3.0, 0.25)],
                                  "model_id long, feature string, idf double, coefficient double")
    got = {(r.model_id, r.record_id): (r.dot, r.x2) for r in mo.stored_text_scores(docs, terms).collect()}
    red = 2 * (1 + math.log(2))
    assert got.keys() == {(7, 1), (8, 2)} and got[8, 2] == (0.25, 1)
    assert abs(got[7, 1][0] - (red * 0.5 - 1) / math.hypot(red, 1)) < 1e-12
