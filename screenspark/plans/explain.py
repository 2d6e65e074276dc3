"""Explaining the stored models (``models`` and ``model_terms``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.operators import explain as ex
from screenspark.plans.common import read_table
from screenspark.session import new_run_folder

TOP_N = 30


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.feature_weights(read_table(spark, data_dir, "models"),
                              read_table(spark, data_dir, "model_terms"))


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed weight, absolute weight and pointed-to class of every model feature."""
    return _weights(spark, data_dir)


def top_features(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The n most positive and n most negative features of each model."""
    return ex.top_features(_weights(spark, data_dir), n).select(
        "model_id", "sign", "rank", "source", "feature", "coefficient")


def source_share(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Share of absolute weight and feature count per source, over all and top features."""
    w = _weights(spark, data_dir)
    return ex.source_share(w, ex.top_features(w, n)).select(
        "model_id", "scope", "source", "features", "abs_total", "share")


def feature_report(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Top features of each model with rank and their source's share; writes both tables."""
    w = _weights(spark, data_dir)
    top = ex.top_features(w, n)
    shares = ex.source_share(w, top)
    folder = new_run_folder(spark, "feature_report")
    w.write.parquet(f"{folder}/feature_weights")
    shares.write.parquet(f"{folder}/source_share")
    all_share = spark.read.parquet(f"{folder}/source_share").filter(F.col("scope") == "all").select(
        "model_id", "source", F.col("share").alias("source_share"))
    return top.join(all_share, ["model_id", "source"], "left").select(
        "model_id", "feature", "source", "coefficient", "abs_coef", "class", "rank", "source_share")


_W = """
t AS (SELECT DISTINCT ON (model_id, source, feature) * FROM model_terms ORDER BY model_id, source, feature),
w AS (SELECT t.model_id, m.name, m.kind, t.source, t.feature, t.coefficient, abs(t.coefficient) AS abs_coef,
             CASE WHEN t.coefficient > 0 THEN 'Relevant' ELSE 'Irrelevant' END AS class
      FROM t JOIN models m USING (model_id)),
top AS (SELECT * FROM (
          SELECT *, 'positive' AS sign, CAST(row_number() OVER (PARTITION BY model_id
                 ORDER BY coefficient DESC, feature, source) AS INTEGER) AS rank FROM w WHERE coefficient > 0
          UNION ALL
          SELECT *, 'negative', CAST(row_number() OVER (PARTITION BY model_id
                 ORDER BY coefficient, feature, source) AS INTEGER) FROM w WHERE coefficient < 0)
        WHERE rank <= 30),
sc AS (SELECT model_id, 'all' AS scope, source, abs_coef FROM w
       UNION ALL SELECT model_id, 'top', source, abs_coef FROM top),
sh AS (SELECT model_id, scope, source, count(*) AS features, sum(abs_coef) AS abs_total FROM sc
       GROUP BY model_id, scope, source),
share AS (SELECT *, CASE WHEN sum(abs_total) OVER (PARTITION BY model_id, scope) <> 0
                    THEN abs_total / sum(abs_total) OVER (PARTITION BY model_id, scope) ELSE 0 END AS share
          FROM sh)"""

FEATURE_WEIGHTS_SQL = "WITH" + _W + "\nSELECT * FROM w"
TOP_FEATURES_SQL = "WITH" + _W + "\nSELECT model_id, sign, rank, source, feature, coefficient FROM top"
SOURCE_SHARE_SQL = "WITH" + _W + "\nSELECT * FROM share"
FEATURE_REPORT_SQL = "WITH" + _W + """
SELECT top.model_id, top.feature, top.source, top.coefficient, top.abs_coef, top.class, top.rank,
       s.share AS source_share
FROM top LEFT JOIN share s ON s.model_id = top.model_id AND s.source = top.source AND s.scope = 'all'"""
