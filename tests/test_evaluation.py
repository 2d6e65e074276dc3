import math

import pytest
from pyspark.sql import functions as F

from screenspark.functions.metrics import erfc
from screenspark.operators import evaluation as ev
from screenspark.plans import evaluation as plan

from helpers import assert_same, duck

# ten scored rows with ties that separate the threshold rules and WSS formulas
LABELS = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.9, 0.8, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(7, i + 1, bool(y), s, s >= 0.5) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(
        rows, "run_id long, record_id long, true_label boolean, probability double, "
              "predicted_label boolean")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_confusion_at_half(ten):
    r = one(ev.confusion_counts(ten))
    assert (r.tp, r.fp, r.tn, r.fn) == (3, 2, 4, 1)
    assert r.precision == pytest.approx(0.6)
    assert r.recall == pytest.approx(0.75)
    assert r.f1 == pytest.approx(0.666667, abs=1e-6)
    assert r.f2 == pytest.approx(0.714286, abs=1e-6)


def test_curve_areas(ten):
    r = one(ev.curve_areas(ev.score_points(ten)))
    assert r.roc_auc == pytest.approx(0.75)
    assert r.average_precision == pytest.approx(0.584524, abs=1e-6)
    assert r.pr_auc == pytest.approx(0.625595, abs=1e-6)


@pytest.mark.parametrize("target,expected", [(0.6, (0.6, 0.3, 0.4, 0.8)),
                                             (0.95, (0.3, 0.3, 0.05, 0.05))])
def test_threshold_rules(ten, target, expected):
    pr = ev.pr_points(ev.score_points(ten))
    got = tuple(one(f(pr, target=target)).threshold for f in (
        ev.threshold_highest, ev.threshold_best_f1, ev.threshold_plateau, ev.threshold_nearest))
    assert got == pytest.approx(expected)


def test_work_saved(ten):
    pr = ev.pr_points(ev.score_points(ten))
    w = one(ev.wss_best(pr))
    assert w.wss == pytest.approx(0.30)
    assert w.threshold == pytest.approx(0.3)
    ranks, sizes = ev.rank_rows(ten), ev.group_sizes(ten)
    r = one(ev.wss_by_rank(ranks, sizes))
    assert (r.positives_needed, r.rank) == (4, 7)
    assert r.wss == pytest.approx(0.25)
    c = one(ev.screening_cutoff(ranks, sizes))
    assert c.rows_to_read == 7 and c.score == pytest.approx(0.3)
    assert c.precision == pytest.approx(0.571429, abs=1e-6)


def test_cascade(spark, ten):
    second = spark.createDataFrame([(1, 0.2), (2, 0.1), (3, 0.5)] +
                                   [(i, 0.0) for i in range(4, 11)],
                                   "record_id long, probability double")
    out = ev.cascade_rerank(ten.select("record_id", "probability", "true_label"), second)
    order = [r.record_id for r in out.orderBy("new_rank").collect()]
    assert order == [3, 1, 2, 4, 5, 6, 7, 8, 9, 10]


def test_ranking_independent_of_pieces(ten, spark):
    a = ev.ranked(ten, ["run_id"], "probability", "record_id")
    want = sorted(map(tuple, a.collect()))
    assert sorted(r["rank"] for r in a.collect()) == list(range(1, 11))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(tuple, ev.ranked(ten, ["run_id"], "probability", "record_id").collect())) == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_erfc_matches_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.e for r in df.select(erfc(F.col("x")).alias("e")).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), rel=1e-12)


def test_sweep_is_monotone(spark, sf01):
    rows = plan.threshold_sweep(spark, sf01).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append((r.i, r.recall))
    for v in by_run.values():
        assert len(v) == 100
        rec = [x for _, x in sorted(v)]
        assert all(a >= b for a, b in zip(rec, rec[1:]))


CASES = [
    ("confusion_metrics", plan.confusion_metrics, plan.CONFUSION_METRICS_SQL),
    ("class_report", plan.class_report, plan.CLASS_REPORT_SQL),
    ("roc_curve", plan.roc_curve, plan.ROC_CURVE_SQL),
    ("pr_curve", plan.pr_curve, plan.PR_CURVE_SQL),
    ("curve_areas", plan.curve_areas, plan.CURVE_AREAS_SQL),
    ("operating_points", plan.operating_points, plan.OPERATING_POINTS_SQL),
    ("threshold_highest", plan.threshold_highest, plan.THRESHOLD_HIGHEST_SQL),
    ("threshold_best_f1", plan.threshold_best_f1, plan.THRESHOLD_BEST_F1_SQL),
    ("threshold_plateau", plan.threshold_plateau, plan.THRESHOLD_PLATEAU_SQL),
    ("threshold_nearest", plan.threshold_nearest, plan.THRESHOLD_NEAREST_SQL),
    ("threshold_sweep", plan.threshold_sweep, plan.THRESHOLD_SWEEP_SQL),
    ("wss_at_decision", plan.wss_at_decision, plan.WSS_AT_DECISION_SQL),
    ("wss_best", plan.wss_best, plan.WSS_BEST_SQL),
    ("wss_by_rank", plan.wss_by_rank, plan.WSS_BY_RANK_SQL),
    ("screening_cutoff", plan.screening_cutoff, plan.SCREENING_CUTOFF_SQL),
    ("metrics_at_k", plan.metrics_at_k, plan.METRICS_AT_K_SQL),
    ("cascade_rerank", plan.cascade_rerank, plan.CASCADE_RERANK_SQL),
    ("rerank_study", plan.rerank_study, plan.RERANK_STUDY_SQL),
    ("run_evaluation", plan.run_evaluation, plan.RUN_EVALUATION_SQL),
    ("topic_screening", plan.topic_screening, plan.TOPIC_SCREENING_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01, sql))
