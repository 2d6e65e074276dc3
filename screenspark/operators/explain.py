"""Explaining linear screening models: signed feature weights, top features, source shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_weights(models: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per model feature: coefficient, its size and the class it points to."""
    t = terms.dropDuplicates(["model_id", "source", "feature"])
    m = models.select("model_id", "name", "kind")
    return t.join(m, "model_id").select(
        "model_id", "name", "kind", "source", "feature", "coefficient",
        F.abs("coefficient").alias("abs_coef"),
        F.when(F.col("coefficient") > 0, "Relevant").otherwise("Irrelevant").alias("class"))


def top_features(weights: DataFrame, n: int = 30) -> DataFrame:
    """The n most positive and n most negative features per model (zero weights excluded)."""
    pos = weights.filter(F.col("coefficient") > 0).withColumn("sign", F.lit("positive"))
    neg = weights.filter(F.col("coefficient") < 0).withColumn("sign", F.lit("negative"))
    signed = pos.unionByName(neg)
    order = F.when(F.col("sign") == "positive", -F.col("coefficient")).otherwise(F.col("coefficient"))
    # row_number() <= n runs as a per-group limit before the shuffle
    w = Window.partitionBy("model_id", "sign").orderBy(order, F.col("feature"), F.col("source"))
    return (signed.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n))


def source_share(weights: DataFrame, top: DataFrame) -> DataFrame:
    """Per model, scope ('all' or 'top') and source: feature count, absolute total and share."""
    scoped = (weights.select("model_id", "source", "abs_coef", F.lit("all").alias("scope"))
              .unionByName(top.select("model_id", "source", "abs_coef", F.lit("top").alias("scope"))))
    per = scoped.groupBy("model_id", "scope", "source").agg(
        F.count(F.lit(1)).alias("features"), F.sum("abs_coef").alias("abs_total"))
    # one row per source: the window holds a model's few sources
    total = F.sum("abs_total").over(Window.partitionBy("model_id", "scope"))
    return per.withColumn("share", F.when(total != 0, F.col("abs_total") / total).otherwise(0.0))
