import numpy as np
from pyspark.sql import functions as F

from screenspark.operators import splits as sp
from screenspark.operators.calibration import calibrated


def test_model_without_labels_and_one_with_equal_margins(spark):
    # made-up margins
    rows = [(1, i, None, float(i)) for i in range(5)] + [(2, i, i % 2 == 0, 3.0) for i in range(4)]
    got = {(r.model_id, r.record_id): r for r in calibrated(
        spark.createDataFrame(rows, "model_id long, record_id long, relevant boolean, margin double")).collect()}
    assert got[1, 0].probability is None and got[1, 0].calibration_error is None
    assert abs(got[2, 0].probability - 0.5) < 1e-9 and len(got) == 9


def test_split_sizes_are_whole_fractions():
    t, v = sp.split_quotas({True: 10, False: 60})
    assert sum(t.values()) == 7 and sum(v.values()) == 7
