import os

import pytest

from screenspark.plans import explain as plan

from helpers import assert_same, duck

CASES = [
    ("feature_weights", plan.feature_weights, plan.FEATURE_WEIGHTS_SQL),
    ("top_features", plan.top_features, plan.TOP_FEATURES_SQL),
    ("source_share", plan.source_share, plan.SOURCE_SHARE_SQL),
    ("feature_report", plan.feature_report, plan.FEATURE_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), duck(odd, sql))
