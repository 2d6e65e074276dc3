import os

import pytest

from screenspark.operators import comparison as cmp
from screenspark.plans import comparison as plan

from helpers import assert_same, duck

CASES = [
    ("error_categories", plan.error_categories, plan.ERROR_CATEGORIES_SQL),
    ("model_agreement", plan.model_agreement, plan.MODEL_AGREEMENT_SQL),
    ("model_disagreements", plan.model_disagreements, plan.MODEL_DISAGREEMENTS_SQL),
    ("unanimous_cases", plan.unanimous_cases, plan.UNANIMOUS_CASES_SQL),
    ("mcnemar_pairs", plan.mcnemar_pairs, plan.MCNEMAR_PAIRS_SQL),
    ("category_sink", plan.category_sink, plan.CATEGORY_SINK_SQL),
    ("model_comparison", plan.model_comparison, plan.MODEL_COMPARISON_SQL),
    ("run_report", plan.run_report, plan.RUN_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01, sql), tol=1e-7)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), duck(odd, sql), tol=1e-7)


@pytest.mark.parametrize("b,c,stat,p", [(10, 2, 4.083333, 0.043308), (3, 3, 0.166667, 0.683091),
                                        (0, 0, 0.0, 1.0)])
def test_mcnemar_cases(spark, b, c, stat, p):
    df = spark.createDataFrame([(1, 2, 0, b, c, 0)],
                               "run_a long, run_b long, both_right long, b_only long, c_only long, both_wrong long")
    r = cmp.mcnemar(df).first()
    assert abs(r.statistic - stat) < 1e-6 and abs(r.p_value - p) < 1e-6


def test_pair_counts_brute_force(spark):
    # three runs over five records, with one record run 3 did not score
    rows = [(1, 1, True, True), (1, 2, True, False), (1, 3, False, False), (1, 4, False, True),
            (2, 1, True, False), (2, 2, True, False), (2, 3, False, False), (2, 4, False, True),
            (3, 1, True, True), (3, 2, True, True), (3, 3, False, True), (2, 5, True, True),
            (1, 5, True, False)]
    df = spark.createDataFrame(rows, "run_id long, record_id long, true_label boolean, predicted_label boolean")
    got = {(r.run_a, r.run_b): (r.both_right, r.b_only, r.c_only, r.both_wrong)
           for r in cmp.pair_counts(df).collect()}
    by = {}
    for run, rec, t, p in rows:
        by.setdefault(run, {})[rec] = t == p
    want = {}
    for a in by:
        for b in by:
            if a < b:
                common = set(by[a]) & set(by[b])
                want[(a, b)] = (sum(by[a][k] and by[b][k] for k in common),
                                sum(by[a][k] and not by[b][k] for k in common),
                                sum(not by[a][k] and by[b][k] for k in common),
                                sum(not by[a][k] and not by[b][k] for k in common))
    assert got == want
