"""Queries over stored grid-search results (the ``search_folds`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenspark.operators import search as so
from screenspark.plans.common import read_table

TARGET = 0.95


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.config_summary(read_table(spark, data_dir, "search_folds"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configuration: fold count, mean and population deviation of each fold metric."""
    cols = ["config_id", "search_id", "model", "folds"]
    for m in so.FOLD_METRICS:
        cols += [f"mean_{m}", f"std_{m}"]
    return _summary(spark, data_dir).select(*cols)


def param_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration F1 per n-gram range of each search, and the gap between ranges."""
    return so.ngram_effect(_summary(spark, data_dir)).select(
        "search_id", "ngram_max", "mean_f1", "median_f1", "min_f1", "max_f1", "std_f1", "configs",
        "gap_points")


def technique_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search F1 and recall per normalization, balancing mode and model."""
    return so.technique_summary(_summary(spark, data_dir))


def recall_floor_select(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """High-recall configuration choices per search: floor, max_recall and all_folds."""
    return so.recall_floor_select(_summary(spark, data_dir), target)


_SUMMARY = """
sf AS (SELECT DISTINCT ON (config_id, fold) * FROM search_folds ORDER BY config_id, fold),
s AS (SELECT config_id, first(search_id) AS search_id, first(model) AS model,
             first(normalization) AS normalization, first(balancing) AS balancing,
             first(ngram_max) AS ngram_max, count(*) AS folds,
             CASE WHEN bool_or(test_f1 IS NULL OR isnan(test_f1)) THEN 'NaN'::DOUBLE ELSE avg(test_f1) END AS mean_test_f1,
             CASE WHEN bool_or(test_f1 IS NULL OR isnan(test_f1)) THEN 'NaN'::DOUBLE ELSE stddev_pop(test_f1) END AS std_test_f1,
             CASE WHEN bool_or(test_recall IS NULL OR isnan(test_recall)) THEN 'NaN'::DOUBLE ELSE avg(test_recall) END AS mean_test_recall,
             CASE WHEN bool_or(test_recall IS NULL OR isnan(test_recall)) THEN 'NaN'::DOUBLE ELSE stddev_pop(test_recall) END AS std_test_recall,
             CASE WHEN bool_or(test_precision IS NULL OR isnan(test_precision)) THEN 'NaN'::DOUBLE ELSE avg(test_precision) END AS mean_test_precision,
             CASE WHEN bool_or(test_precision IS NULL OR isnan(test_precision)) THEN 'NaN'::DOUBLE ELSE stddev_pop(test_precision) END AS std_test_precision,
             CASE WHEN bool_or(train_f1 IS NULL OR isnan(train_f1)) THEN 'NaN'::DOUBLE ELSE avg(train_f1) END AS mean_train_f1,
             CASE WHEN bool_or(train_f1 IS NULL OR isnan(train_f1)) THEN 'NaN'::DOUBLE ELSE stddev_pop(train_f1) END AS std_train_f1,
             min(test_recall) AS min_test_recall,
             bool_or(test_f1 IS NULL OR isnan(test_f1) OR test_recall IS NULL OR isnan(test_recall)
                     OR test_precision IS NULL OR isnan(test_precision)) AS any_failed
      FROM sf GROUP BY config_id)"""

CV_SUMMARY_SQL = "WITH" + _SUMMARY + """
SELECT config_id, search_id, model, folds, mean_test_f1, std_test_f1, mean_test_recall,
       std_test_recall, mean_test_precision, std_test_precision, mean_train_f1, std_train_f1
FROM s"""

PARAM_EFFECT_SQL = "WITH" + _SUMMARY + """,
g AS (SELECT search_id, ngram_max, avg(mean_test_f1) AS mean_f1, median(mean_test_f1) AS median_f1,
             min(mean_test_f1) AS min_f1, max(mean_test_f1) AS max_f1,
             stddev_pop(mean_test_f1) AS std_f1, count(*) AS configs
      FROM s WHERE NOT isnan(mean_test_f1) GROUP BY search_id, ngram_max)
SELECT *, (max(mean_f1) OVER (PARTITION BY search_id) - min(mean_f1) OVER (PARTITION BY search_id)) * 100
          AS gap_points
FROM g"""

TECHNIQUE_SUMMARY_SQL = "WITH" + _SUMMARY + """
SELECT normalization, balancing, model, count(*) AS configs, avg(mean_test_f1) AS mean_f1,
       stddev_samp(mean_test_f1) AS std_f1, max(mean_test_f1) AS max_f1,
       avg(mean_test_recall) AS mean_recall, stddev_samp(mean_test_recall) AS std_recall,
       max(mean_test_recall) AS max_recall
FROM s WHERE NOT isnan(mean_test_f1) AND NOT isnan(mean_test_recall)
GROUP BY normalization, balancing, model"""

RECALL_FLOOR_SELECT_SQL = "WITH" + _SUMMARY + """,
ok AS (SELECT * FROM s WHERE NOT any_failed),
picks AS (
  SELECT search_id, 'floor' AS variant, config_id, mean_test_recall, mean_test_f1 FROM ok
  QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY (mean_test_recall >= 0.95) DESC,
          CASE WHEN mean_test_recall >= 0.95 THEN -mean_test_f1 ELSE abs(mean_test_recall - 0.95) END,
          config_id) = 1
  UNION ALL
  SELECT search_id, 'max_recall', config_id, mean_test_recall, mean_test_f1 FROM ok
  QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY mean_test_recall DESC, config_id) = 1
  UNION ALL
  SELECT search_id, 'all_folds', config_id, mean_test_recall, mean_test_f1 FROM ok
  WHERE min_test_recall >= 0.95
  QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY mean_test_f1 DESC, config_id) = 1)
SELECT *, mean_test_recall >= 0.95 AS qualified FROM picks"""
