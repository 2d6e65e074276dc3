"""Oversampling of the minority class on the TF-IDF features of labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.operators import sampling as sa
from screenspark.plans import features as pf
from screenspark.plans.common import labelled_records


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lab = labelled_records(spark, data_dir)
    return pf.tfidf_table(lab), lab.select("record_id", "relevant")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic minority rows from exact five-nearest minority neighbours."""
    feats, labels = _inputs(spark, data_dir)
    return sa.smote(feats, labels, blocked=False)


def smote_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic minority rows with neighbours searched within similar-row blocks only."""
    feats, labels = _inputs(spark, data_dir)
    return sa.smote(feats, labels, blocked=True)
