"""Ranking over hot and tied groups, exact ties, many runs, and inputs in awkward forms."""

import os

import pytest
from pyspark.sql import functions as F

from screenspark.functions.ordering import dealt_by_range, ranked, running_totals
from screenspark.operators import comparison, evaluation
from screenspark.plans import common, streaming
from screenspark.sources.runlog import scan_metrics


@pytest.fixture
def many_ranges(spark):
    """Keep small ranges apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_tied_group_spreads_over_many_ranges(spark, many_ranges):
    rows = spark.range(20000).select(F.lit(1).alias("g"), F.lit(0.5).alias("s"), "id")
    got = ranked(rows, ["g"], "s", "id")
    assert got.where(F.col("rank") != F.col("id") + 1).count() == 0 and got.count() == 20000
    assert dealt_by_range(rows, [F.col("g"), F.col("s").desc(), F.col("id")]).select("_piece").distinct().count() > 4


def test_running_totals_with_null_groups_and_several_groups(spark, many_ranges):
    rows = spark.createDataFrame([(g, i, 1) for g in (None, 1, 2) for i in range(50)], "g int, s int, n int")
    got = running_totals(rows, ["g"], "s", ["n"])
    assert got.count() == 150 and got.where(F.col("cum_n") != 50 - F.col("s")).count() == 0


def points(spark, rows):
    """Rows (threshold, tp, fp) of one run with 10 positives among 100 records."""
    df = spark.createDataFrame([(1, t, tp, fp, 10, 90, 100) for t, tp, fp in rows],
                               "run_id int, threshold double, tp long, fp long, P long, Q long, rows long")
    return evaluation.pr_points(df)


def test_recall_equally_far_from_the_target_takes_the_lowest_threshold(spark):
    pr = points(spark, [(0.9, 9, 1), (0.4, 10, 5), (0.2, 10, 30)])
    assert evaluation.threshold_nearest(pr).head().threshold == 0.2
    named = {r.point: r.threshold for r in evaluation.operating_points(pr).collect()}
    assert named["nearest_recall95"] == 0.2 and named["best_f1"] == 0.9


def test_equal_f1_takes_the_lowest_threshold(spark):
    # 2 * 5 / (6 + 10) and 2 * 10 / (22 + 10) are both 0.625
    pr = points(spark, [(0.9, 5, 1), (0.4, 10, 12)])
    assert {r.point: r.threshold for r in evaluation.operating_points(pr).collect()}["best_f1"] == 0.4


def test_more_runs_than_one_tile_holds(spark, monkeypatch):
    monkeypatch.setattr(comparison, "TILE_RUNS", 3)
    rows = spark.createDataFrame([(run, rec, rec % 2 == 0, (rec + run) % 3 == 0) for run in range(7) for rec in range(20)],
                                 "run_id long, record_id long, true_label boolean, predicted_label boolean")
    got = {(r.run_a, r.run_b): (r.both_right, r.b_only, r.c_only, r.both_wrong)
           for r in comparison.pair_counts(rows).collect()}
    right = {run: {rec for rec in range(20) if (rec % 2 == 0) == ((rec + run) % 3 == 0)} for run in range(7)}
    assert got == {(a, b): (len(right[a] & right[b]), len(right[a] - right[b]), len(right[b] - right[a]),
                            20 - len(right[a] | right[b])) for a in range(7) for b in range(a + 1, 7)}


def test_metrics_file_with_a_text_value_counts(spark):
    body = '{"model_name": "svm", "threshold": "n/a", "balanced": {"f1": 0.5, "note": "tuned"}, "high_recall": {"f1": NaN}}'
    files = spark.createDataFrame([("runs/a/metrics.json", 1, 1, body)], "path string, run_id long, file_id long, body string")
    row = scan_metrics(files.withColumn("modified_at", F.current_timestamp())).head()
    assert (row.b_f1, row.hr_f1, row.threshold, row.model_name) == (0.5, 0.0, 0.0, "svm")


def test_stream_reads_a_folder_of_record_files(spark, sf001, tmp_path):
    for name in ("records", "models", "model_terms"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = streaming.stream_screen_records(spark, str(tmp_path))
    assert got.count() == spark.read.parquet(str(tmp_path / "records.parquet")).select("record_id").distinct().count()


def test_filters_reach_the_scan(spark, sf01):
    plan = common.scored_predictions(spark, sf01).join(common.labelled_records(spark, sf01), "record_id")
    text = plan._jdf.queryExecution().executedPlan().toString()
    for name in ("true_label", "probability", "relevant"):
        assert f"IsNotNull({name})" in text
