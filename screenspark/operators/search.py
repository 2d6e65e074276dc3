"""Summaries of cross-validated grid searches: one row per configuration and fold in.

Every summary is a grouped aggregation on the configuration or on a setting,
so it is one map-side-combined shuffle however many searches the table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLD_METRICS = ["test_f1", "test_recall", "test_precision", "train_f1"]
TEST_METRICS = ["test_f1", "test_recall", "test_precision"]
SETTINGS = ["search_id", "model", "normalization", "balancing", "min_df", "max_df",
            "max_features", "ngram_max"]
NAN = float("nan")


def _failed(c: str) -> Column:
    """A fold whose metric is missing or NaN: the fit failed."""
    return F.col(c).isNull() | F.isnan(c)


def config_summary(folds: DataFrame) -> DataFrame:
    """Mean and population deviation of each fold metric per configuration.

    One failed fold makes that metric NaN, so a failure is never averaged away.
    """
    folds = folds.dropDuplicates(["config_id", "fold"])
    aggs = [F.count(F.lit(1)).alias("folds")]
    aggs += [F.first(s).alias(s) for s in SETTINGS]
    for m in FOLD_METRICS:
        bad = F.max(_failed(m).cast("int")) > 0
        aggs.append(F.when(bad, F.lit(NAN)).otherwise(F.avg(m)).alias(f"mean_{m}"))
        aggs.append(F.when(bad, F.lit(NAN)).otherwise(F.stddev_pop(m)).alias(f"std_{m}"))
    aggs.append(F.min(F.col("test_recall")).alias("min_test_recall"))
    aggs.append(F.max(F.greatest(*[_failed(m).cast("int") for m in TEST_METRICS])).alias("_bad"))
    return (folds.groupBy("config_id").agg(*aggs)
            .withColumn("any_failed", F.col("_bad") > 0).drop("_bad"))


def _not_nan(c: str) -> Column:
    return ~F.isnan(c)


def ngram_effect(summary: DataFrame) -> DataFrame:
    """Distribution of configuration F1 per n-gram range and the gap between ranges."""
    ok = summary.filter(_not_nan("mean_test_f1"))
    per = ok.groupBy("search_id", "ngram_max").agg(
        F.avg("mean_test_f1").alias("mean_f1"), F.median("mean_test_f1").alias("median_f1"),
        F.min("mean_test_f1").alias("min_f1"), F.max("mean_test_f1").alias("max_f1"),
        F.stddev_pop("mean_test_f1").alias("std_f1"), F.count(F.lit(1)).alias("configs"))
    # ranges per search are few: the window holds one search's group rows
    w = Window.partitionBy("search_id")
    return per.withColumn("gap_points", (F.max("mean_f1").over(w) - F.min("mean_f1").over(w)) * 100)


def technique_summary(summary: DataFrame) -> DataFrame:
    """Mean, sample deviation and best F1 and recall per technique, balancing and model."""
    ok = summary.filter(_not_nan("mean_test_f1") & _not_nan("mean_test_recall"))
    return ok.groupBy("normalization", "balancing", "model").agg(
        F.count(F.lit(1)).alias("configs"),
        F.avg("mean_test_f1").alias("mean_f1"), F.stddev_samp("mean_test_f1").alias("std_f1"),
        F.max("mean_test_f1").alias("max_f1"),
        F.avg("mean_test_recall").alias("mean_recall"),
        F.stddev_samp("mean_test_recall").alias("std_recall"),
        F.max("mean_test_recall").alias("max_recall"))


def _pick(df: DataFrame, variant: str, *order: Column) -> DataFrame:
    w = Window.partitionBy("search_id").orderBy(*order, F.col("config_id"))
    return (df.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
            .withColumn("variant", F.lit(variant)).drop("_n"))


def recall_floor_select(summary: DataFrame, target: float = 0.95) -> DataFrame:
    """Per search: best F1 above a recall floor (else nearest recall), max recall, all folds."""
    ok = summary.filter(~F.col("any_failed"))
    qualified = F.col("mean_test_recall") >= target
    floor = _pick(ok, "floor", qualified.desc(),
                  F.when(qualified, -F.col("mean_test_f1"))
                  .otherwise(F.abs(F.col("mean_test_recall") - target)))
    max_recall = _pick(ok, "max_recall", F.col("mean_test_recall").desc())
    all_folds = _pick(ok.filter(F.col("min_test_recall") >= target), "all_folds",
                      F.col("mean_test_f1").desc())
    cols = ["search_id", "variant", "config_id", "mean_test_recall", "mean_test_f1"]
    return (floor.select(*cols).unionByName(max_recall.select(*cols))
            .unionByName(all_folds.select(*cols))
            .withColumn("qualified", F.col("mean_test_recall") >= target))
