"""Seeded stratified splits, folds, class weights and undersampling of labelled records.

Membership is decided by a seeded hash of record_id, so it never depends on
row order or partitioning. Exact per-class quotas are met by ranking each
class by that hash; the ranking is cut into ranges and summed piecewise
(``ranked``), so even a class holding most rows is spread over many tasks.
Only the per-class row counts (two numbers) reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenspark.functions.ordering import ranked

SEED = 42


def seeded_key(seed: int = SEED, col: str = "record_id") -> Column:
    return F.xxhash64(F.col(col), F.lit(seed))


def class_counts(df: DataFrame, label: str = "relevant") -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def largest_remainder(size: int, counts: dict) -> dict:
    """Share ``size`` among classes in proportion to their counts.

    Floors first; the leftover rows go to the larger fractional parts, ties
    to the larger class.
    """
    total = sum(counts.values())
    if total == 0:
        return {c: 0 for c in counts}
    exact = {c: Fraction(size * n, total) for c, n in counts.items()}
    out = {c: math.floor(e) for c, e in exact.items()}
    left = size - sum(out.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - out[c]), -counts[c]))
    for c in order[:left]:
        out[c] += 1
    return out


def split_quotas(counts: dict, test: float = 0.1, val: float = 0.1) -> tuple[dict, dict]:
    n = sum(counts.values())
    # whole fractions: 0.1 / 0.9 of 63 is 7, not a little more
    test_share, val_share = Fraction(str(test)), Fraction(str(val))
    n_test = math.ceil(test_share * n)
    n_val = math.ceil(val_share / (1 - test_share) * (n - n_test))
    t = largest_remainder(n_test, counts)
    rest = {c: counts[c] - t[c] for c in counts}
    v = largest_remainder(n_val, rest)
    return t, v


def _per_class(label: str, values: dict) -> Column:
    expr = F.lit(0)
    for c, v in values.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(v)).otherwise(expr)
    return expr


def _class_ranks(df: DataFrame, label: str, seed: int) -> DataFrame:
    keyed = df.withColumn("_h", seeded_key(seed))
    return ranked(keyed, [label], "_h", "record_id", descending=False, rank_col="_r").drop("_h")


def stratified_split(df: DataFrame, seed: int = SEED, test: float = 0.1, val: float = 0.1,
                     label: str = "relevant") -> DataFrame:
    """train / val / test per record with per-class quotas (test drawn first)."""
    t, v = split_quotas(class_counts(df, label), test, val)
    r = _class_ranks(df, label, seed)
    tq, vq = _per_class(label, t), _per_class(label, v)
    split = (F.when(F.col("_r") <= tq, "test").when(F.col("_r") <= tq + vq, "val").otherwise("train"))
    return r.withColumn("split", split).drop("_r")


def stratified_kfold(df: DataFrame, k: int = 5, seed: int = SEED, label: str = "relevant") -> DataFrame:
    """Fold 0..k-1 per record; each class deals its shuffled rows round the folds.

    The second class starts where the first one stopped, so whole folds differ
    by at most one row as well.
    """
    counts = class_counts(df, label)
    offsets, start = {}, 0
    for c in sorted(counts, key=lambda x: (x is None, x)):
        offsets[c] = start
        start = (start + counts[c]) % k
    r = _class_ranks(df, label, seed)
    fold = F.pmod(F.col("_r") - 1 + _per_class(label, offsets), F.lit(k)).cast("int")
    return r.withColumn("fold", fold).drop("_r")


def class_weights(df: DataFrame, label: str = "relevant") -> DataFrame:
    """Balanced weight N / (2 n_class) per record; the weights sum to N."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    weights = {c: n / (2 * m) for c, m in counts.items()}
    return df.withColumn("weight", _per_class(label, weights).cast("double"))


def class_distribution(split: DataFrame, label: str = "relevant") -> DataFrame:
    per = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col(label)).alias("positives"))
    every = split.agg(F.lit("all").alias("split"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col(label)).alias("positives"))
    both = per.unionByName(every)
    return both.withColumn("positive_rate",
                           F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).otherwise(0.0))


def undersample(df: DataFrame, seed: int = SEED, label: str = "relevant") -> DataFrame:
    """All minority rows and as many seeded majority rows; one class keeps everything."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df
    small = min(counts.values())
    r = _class_ranks(df, label, seed)
    return r.filter(F.col("_r") <= small).drop("_r")
