import math

import pytest
from pyspark.sql import functions as F

from screenspark.operators import splits as sp
from screenspark.plans import splits as plan

from helpers import assert_same, duck


def test_quota_example():
    t, v = sp.split_quotas({True: 242, False: 1933})
    assert (t[True], t[False], v[True], v[False]) == (24, 194, 24, 194)


def test_split_quotas_at_sf001(spark, sf01):
    lab = plan.labelled_records(spark, sf01)
    counts = sp.class_counts(lab)
    t, v = sp.split_quotas(counts)
    got = {(r.split, r.relevant): r["count"] for r in
           sp.stratified_split(lab).groupBy("split", "relevant").count().collect()}
    for c in counts:
        assert got.get(("test", c), 0) == t[c]
        assert got.get(("val", c), 0) == v[c]
        assert got.get(("train", c), 0) == counts[c] - t[c] - v[c]


def test_split_independent_of_partitioning(spark, sf01):
    lab = plan.labelled_records(spark, sf01)
    a = {r.record_id: r.split for r in sp.stratified_split(lab).collect()}
    b = {r.record_id: r.split for r in sp.stratified_split(lab.repartition(3).orderBy(F.rand(7))).collect()}
    assert a == b


def test_kfold_balance(spark, sf01):
    folds = plan.stratified_kfold(spark, sf01).join(plan.labelled_records(spark, sf01), "record_id")
    per = {(r.fold, r.relevant): r["count"] for r in folds.groupBy("fold", "relevant").count().collect()}
    for c in (True, False):
        sizes = [per.get((f, c), 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    totals = [sum(per.get((f, c), 0) for c in (True, False)) for f in range(5)]
    assert max(totals) - min(totals) <= 2


def test_class_distribution(spark, sf01):
    d = {r.split: r for r in plan.class_distribution(spark, sf01).collect()}
    assert set(d) == {"train", "val", "test", "all"}
    assert d["all"].rows == sum(d[s].rows for s in ("train", "val", "test"))
    assert d["all"].positives == sum(d[s].positives for s in ("train", "val", "test"))


def test_class_weights(spark, sf01):
    assert_same(plan.class_weights(spark, sf01), duck(sf01, plan.CLASS_WEIGHTS_SQL))
    df = spark.createDataFrame([(i, i < 2) for i in range(10)], "record_id long, relevant boolean")
    w = {r.relevant: r.weight for r in sp.class_weights(df).collect()}
    assert w == {True: 2.5, False: 0.625}


def test_undersample_laws(spark, sf01):
    lab = plan.labelled_records(spark, sf01)
    out = plan.undersample(spark, sf01)
    per = {r.relevant: r["count"] for r in out.groupBy("relevant").count().collect()}
    assert per[True] == per[False] == min(sp.class_counts(lab).values())
    assert out.join(lab, ["record_id", "relevant"], "left_anti").count() == 0
    one = spark.createDataFrame([(1, True), (2, True)], "record_id long, relevant boolean")
    assert sp.undersample(one).count() == 2
