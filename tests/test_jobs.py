import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from screenspark.operators import splits as sp
from screenspark.plans import jobs as plan
from screenspark.plans import sinks
from screenspark.plans.common import load_predictions, load_records

from helpers import assert_same, duck


def test_holdout_eval_laws(spark, sf01):
    got = plan.holdout_eval(spark, sf01).toPandas()
    assert len(got) == 12 and got.groupby("model_id")["mode"].nunique().eq(2).all()
    counts = got.true_positives + got.false_positives + got.true_negatives + got.false_negatives
    assert (counts == got.rows).all() and got.groupby("model_id")[["rows", "roc_auc", "wss"]].nunique().eq(1).all().all()
    assert (got.threshold.isna() == (got["mode"] == "balanced")).all()


def test_test_labels_never_move_the_threshold(spark):
    # made-up scores of one model, and of one without relevant validation records
    rows = [(m, i, i % 3 == 0 and (m == 1 or i >= 20), "val" if i < 20 else "test", i / 40, i > 20)
            for m in (1, 2) for i in range(40)]
    scored = spark.createDataFrame(
        rows, "model_id long, record_id long, relevant boolean, split string, score double, decision boolean")
    turned = scored.withColumn("relevant", F.when(F.col("split") == "test", ~F.col("relevant")).otherwise(F.col("relevant")))
    for one in (scored, turned):
        got = {(r.model_id, r.mode): r for r in plan.report_holdout(one).collect()}
        assert set(got) == {(1, "balanced"), (1, "high_recall"), (2, "balanced")}
        assert got[1, "high_recall"].threshold == 0.0 and got[1, "high_recall"].rows == 20


@pytest.mark.parametrize("kind, cut", [("cnb", 0.5), ("svm", 0.0), ("cosine", 0.1)])
def test_experiment_run_laws(spark, sf01, kind, cut):
    out = {r.mode: r for r in plan.experiment_run(spark, sf01, kind).collect()}
    docs = plan.prepared_labelled(spark, sf01)
    split = sp.stratified_split(docs.select("record_id", "relevant"), plan.SEED)
    n_val = split.filter(F.col("split") == "val").count()
    for r in out.values():
        assert r.true_positives + r.false_positives + r.true_negatives + r.false_negatives == n_val
    assert out["high_recall"].recall >= 0.95
    assert out["balanced"].threshold == cut and out["balanced"].model == kind


def test_cross_validate_laws(spark, sf01):
    got = {r.metric: r for r in plan.cross_validate(spark, sf01).collect()}
    assert set(got) == {"precision", "recall", "f1", "roc_auc"}
    for r in got.values():
        assert r.folds == 5 and r.std >= 0


def test_grid_search_has_one_best(spark, sf01):
    got = plan.grid_search(spark, sf01).toPandas()
    assert len(got) == 48 and got.best.sum() == 1
    assert list(got.sort_values("config_id").config_id) == list(range(1, 49))
    first = got[got.config_id == 1].iloc[0]
    assert (first.min_df, first.max_df, first.ngram_max, first.alpha, first.norm) == (1, 0.9, 1, 0.1, False)
    best = got[got.best].iloc[0]
    top = got[got.mean_test_f1 == got.mean_test_f1.max()].config_id.min()
    assert best.config_id == top


def test_results_sink_round_trip(spark, sf01):
    back = sinks.results_sink(spark, sf01)
    want = load_predictions(spark, sf01).select(*sinks.PREDICTION_COLUMNS).toPandas()
    assert_same(back, want, tol=0)


def test_csv_round_trip_keeps_odd_fields(spark, tmp_path):
    # made-up rows with quotes, commas and newlines in a text field
    df = spark.createDataFrame([(1, 10, 'a "quoted", comma\nand newline'), (2, 20, None), (1, 30, "x,y")],
                               "run_id long, n long, note string")
    folder = str(tmp_path / "out")
    sinks.write_run_outputs(df, folder)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("note", T.StringType()),
                           T.StructField("run_id", T.LongType())])
    back = sinks.read_run_outputs(spark, folder, "csv", schema)
    got = sorted(((r.run_id, r.n, r.note) for r in back.collect()), key=lambda t: t[1])
    assert got == [(1, 10, 'a "quoted", comma\nand newline'), (2, 20, None), (1, 30, "x,y")]


def test_rewriting_a_run_replaces_only_its_partition(spark, tmp_path):
    folder = str(tmp_path / "runs")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "run_id long, note string")
    sinks.write_run_outputs(a, folder)
    sinks.write_run_outputs(spark.createDataFrame([(2, "z")], "run_id long, note string"), folder)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("note", T.StringType()), T.StructField("run_id", T.LongType())])
    got = sorted((r.run_id, r.note) for r in sinks.read_run_outputs(spark, folder, "parquet", schema).collect())
    assert got == [(1, "x"), (2, "z")]


def test_feature_sink_keeps_featureless_records(spark, sf01):
    back = sinks.feature_sink(spark, sf01)
    per = back.groupBy("record_id").agg(F.count("feature").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert per.filter((F.col("n") == 0) & (F.col("rows") != 1)).count() == 0
    assert back.filter(F.col("label").isNull()).count() == 0


def made_up_docs(spark):
    rows = [(i, i % 3 == 0, f"w{i % 5} w{i % 4} trial of w{i % 7}" + " study" * (i % 6 == 0)) for i in range(60)]
    return spark.createDataFrame(rows, "record_id long, relevant boolean, text string")
