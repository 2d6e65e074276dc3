import os

import pytest
from pyspark.sql import functions as F

from screenspark.operators import runlog as rl
from screenspark.plans import runlog as plan
from screenspark.plans import search
from screenspark.sources.runlog import scan_metrics

from helpers import assert_same, duck

CASES = [
    ("run_metrics_scan", plan.run_metrics_scan, plan.RUN_METRICS_SCAN_SQL),
    ("predictions_scan", plan.predictions_scan, plan.PREDICTIONS_SCAN_SQL),
    ("run_tags", plan.run_tags, plan.RUN_TAGS_SQL),
    ("run_leaderboard", plan.run_leaderboard, plan.RUN_LEADERBOARD_SQL),
    ("best_run_per_group", plan.best_run_per_group, plan.BEST_RUN_PER_GROUP_SQL),
    ("stage_tables", plan.stage_tables, plan.STAGE_TABLES_SQL),
    ("metric_pivot", plan.metric_pivot, plan.METRIC_PIVOT_SQL),
    ("baseline_uplift", plan.baseline_uplift, plan.BASELINE_UPLIFT_SQL),
    ("threshold_apply", plan.threshold_apply, plan.THRESHOLD_APPLY_SQL),
    ("cv_summary", search.cv_summary, search.CV_SUMMARY_SQL),
    ("param_effect", search.param_effect, search.PARAM_EFFECT_SQL),
    ("technique_summary", search.technique_summary, search.TECHNIQUE_SUMMARY_SQL),
    ("recall_floor_select", search.recall_floor_select, search.RECALL_FLOOR_SELECT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), duck(odd, sql))


def test_scan_odd_bodies(spark):
    # made-up metrics files: NaN and null values, a truncated body, a flat body, a params file
    good = ('{"model_name": "svm", "threshold": NaN, "balanced": {"f1": 0.5, "wss@95": null, '
            '"true_positives": 3}, "high_recall": {"recall": 1.0}}')
    rows = [(1, 10, "runs/stage1_grid/base_svm_20200101_000000/metrics.json", good),
            (2, 11, "runs/stage1_grid/base_cnb_20200101_000000/metrics.json", '{"balanced": {"f1": 0.'),
            (3, 12, "runs/stage1_grid/base_lr_20200101_000000/metrics.json", '{"f1": 0.4}'),
            (4, 10, "runs/stage1_grid/base_svm_20200101_000000/params.json", '{"C": 1}')]
    files = spark.createDataFrame(rows, "file_id long, run_id long, path string, body string") \
        .withColumn("modified_at", F.current_timestamp())
    got = scan_metrics(files).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.threshold, r.b_f1, r.b_wss, r.b_tp, r.hr_recall, r.wss_key) == (0.0, 0.5, 0.0, 3, 1.0, "wss@95")


def test_tags_of_variants(spark):
    paths = ["archive/runs/stage2_normalization/Stemming_SVM_smote_20200101_101010/metrics.json",
             "runs/stage4_features/criteria_mesh_logreg_20200101_101010/metrics.json",
             "runs/stage1_grid/base_cnb_20200101_101010/metrics.json"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.stage, r.variant, r.display_name) for r in rl.tag_runs(df).collect()}
    assert got[paths[0]] == ("stage2_normalization", "Stemming_SVM_smote", "svm + stemming + smote")
    assert got[paths[1]] == ("stage4_features", "criteria_mesh_logreg", "logreg + rules+tags")
    assert got[paths[2]] == ("stage1_grid", "base_cnb", "cnb")
