"""Record-by-record comparison of stored runs: error categories, agreement, McNemar.

Pairwise counts between runs (how many records both get right, only one gets
right, ...) are entries of Gram matrices of the record-by-run indicator
matrices. Each task multiplies its own block of records and emits one small
runs-by-runs partial matrix; Spark sums the partials. No record ever meets
its runs pairwise, and the cost grows with records times runs, not with
records times pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenspark.functions.metrics import erfc
from screenspark.session import cut_lineage

# runs on each side of a tile of the runs-by-runs matrices
TILE_RUNS = 1024
CATEGORIES = ["TP", "FP", "TN", "FN"]


def category(label="true_label", pred="predicted_label") -> Column:
    t, p = F.col(label), F.col(pred)
    return (F.when(t & p, "TP").when(~t & p, "FP").when(~t & ~p, "TN").when(t & ~p, "FN"))


def error_categories(labelled: DataFrame) -> DataFrame:
    return labelled.select("run_id", "record_id", category().alias("category"))


def common_records(labelled: DataFrame, runs: DataFrame) -> tuple[DataFrame, int]:
    """Rows of the given runs on the records every one of them scored, and the run count."""
    rows = labelled.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi")
    n_runs = runs.count()
    full = (rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") == n_runs).select("record_id"))
    return rows.join(full, "record_id", "left_semi"), n_runs


def agreement(rows: DataFrame, n_runs: int) -> DataFrame:
    """Records all runs get right, all get wrong, or disagree on."""
    correct = (F.col("true_label") == F.col("predicted_label")).cast("int")
    per = rows.groupBy("record_id").agg(F.sum(correct).alias("c"))
    return per.agg(
        F.lit(n_runs).cast("bigint").alias("runs"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("c") == n_runs).alias("all_correct"),
        F.count_if(F.col("c") == 0).alias("all_wrong"),
        F.count_if((F.col("c") > 0) & (F.col("c") < n_runs)).alias("disagree"))


def disagreements(rows: DataFrame) -> DataFrame:
    """One row per record and pair of runs whose decisions differ.

    Runs that said yes meet runs that said no on the record: only the pairs that
    are output are ever formed.
    """
    yes = rows.filter(F.col("predicted_label")).select(
        "record_id", F.col("run_id").alias("r1"), "true_label")
    no = rows.filter(~F.col("predicted_label")).select("record_id", F.col("run_id").alias("r0"))
    pairs = yes.join(no, "record_id")
    return pairs.select(
        "record_id", F.least("r1", "r0").alias("run_a"), F.greatest("r1", "r0").alias("run_b"),
        (F.col("r1") < F.col("r0")).alias("pred_a"), (F.col("r1") > F.col("r0")).alias("pred_b"),
        "true_label")


def unanimous(rows: DataFrame, titles: DataFrame, examples: int = 3) -> DataFrame:
    """Records that every run puts in the same category: count and lowest-id examples."""
    cat = rows.withColumn("category", category())
    per = (cat.groupBy("record_id").agg(F.min("category").alias("category"),
                                        F.count_distinct("category").alias("k"))
           .filter("k = 1").select("record_id", "category"))
    counts = per.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    # row_number() <= k is planned as a per-group limit before the shuffle
    w = Window.partitionBy("category").orderBy("record_id")
    first = per.withColumn("example", F.row_number().over(w)).filter(F.col("example") <= examples)
    return (first.join(counts, "category").join(titles, "record_id", "left")
            .select("category", "count", F.col("example").cast("int"), "record_id", "title"))


_GRAM_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in
                             ["a", "b", "right_right", "right_seen", "seen_seen"]])


def _gram_blocks(first_a: int, first_b: int, width: int):
    """Partial counts for runs first_a.. against runs first_b.., width of each."""
    def run(batches):
        rr, rs, ss = (np.zeros((width, width)) for _ in range(3))  # float products are exact below 2 ** 53
        for pdf in batches:
            seen_a, right_a = (_dense(pdf[c], first_a, width) for c in ("seen", "right"))
            seen_b, right_b = (_dense(pdf[c], first_b, width) for c in ("seen", "right"))
            rr += right_a.T @ right_b
            rs += right_a.T @ seen_b
            ss += seen_a.T @ seen_b
        a, b = np.nonzero(ss)
        yield pd.DataFrame({"a": a + first_a, "b": b + first_b, "right_right": rr[a, b].astype(np.int64),
                            "right_seen": rs[a, b].astype(np.int64), "seen_seen": ss[a, b].astype(np.int64)})
    return run


def _dense(lists: pd.Series, first: int, width: int) -> np.ndarray:
    """A row per record, with a 1 for each of the runs first.. that its list names."""
    out = np.zeros((len(lists), width))
    lens = lists.map(len).to_numpy()
    if lens.sum():
        runs = np.concatenate(lists.to_numpy()) - first
        inside = (runs >= 0) & (runs < width)
        out[np.repeat(np.arange(len(lists)), lens)[inside], runs[inside]] = 1
    return out


def pair_counts(rows: DataFrame) -> DataFrame:
    """For every pair of runs a < b, counts over the records both scored.

    both_right, b_only (only a right), c_only (only b right) and both_wrong.
    """
    runs = sorted(r["run_id"] for r in rows.select("run_id").distinct().collect())
    spark = rows.sparkSession
    index = spark.createDataFrame([(r, i) for i, r in enumerate(runs)], "run_id long, i int")
    correct = F.col("true_label") == F.col("predicted_label")
    per_record = (rows.join(F.broadcast(index), "run_id")
                  .groupBy("record_id")
                  .agg(F.collect_list("i").alias("seen"),
                       F.collect_list(F.when(correct, F.col("i"))).alias("right")))
    per_record = per_record.select("seen", "right")
    width = min(max(len(runs), 1), TILE_RUNS)
    starts = range(0, max(len(runs), 1), width)
    if len(starts) > 1:
        per_record = cut_lineage(per_record)
    partial = reduce(DataFrame.unionByName, [
        per_record.mapInPandas(_gram_blocks(a, b, width), _GRAM_SCHEMA) for a in starts for b in starts])
    g = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in
                                        ["right_right", "right_seen", "seen_seen"]])
    ab = g.filter(F.col("a") < F.col("b")).alias("ab")
    ba = g.select(F.col("a").alias("b"), F.col("b").alias("a"),
                  F.col("right_seen").alias("right_seen_ba")).alias("ba")
    m = ab.join(ba, ["a", "b"])
    name_a = index.select(F.col("i").alias("a"), F.col("run_id").alias("run_a"))
    name_b = index.select(F.col("i").alias("b"), F.col("run_id").alias("run_b"))
    m = m.join(F.broadcast(name_a), "a").join(F.broadcast(name_b), "b")
    both_right = F.col("right_right")
    b_only = F.col("right_seen") - both_right
    c_only = F.col("right_seen_ba") - both_right
    return m.select("run_a", "run_b", both_right.alias("both_right"), b_only.alias("b_only"),
                    c_only.alias("c_only"),
                    (F.col("seen_seen") - both_right - b_only - c_only).alias("both_wrong"))


def mcnemar(pairs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Continuity-corrected McNemar statistic, p-value, significance and winner per pair."""
    b, c = F.col("b_only"), F.col("c_only")
    stat = F.when(b + c == 0, F.lit(0.0)).otherwise(
        F.pow(F.abs(b - c) - 1, 2) / (b + c).cast("double"))
    out = pairs.withColumn("statistic", stat).withColumn(
        "p_value", F.when(b + c == 0, F.lit(1.0)).otherwise(erfc(F.sqrt(F.col("statistic") / 2))))
    sig = F.col("p_value") < alpha
    winner = F.when(sig & (b > c), F.col("run_a")).when(sig & (c > b), F.col("run_b"))
    return out.withColumn("significant", sig).withColumn("winner", winner)
