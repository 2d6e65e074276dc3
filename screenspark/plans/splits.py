"""Splits, folds, class weights and undersampling of the labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.operators import splits as sp
from screenspark.plans.common import load_records


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_records(spark, data_dir, F.col("relevant").isNotNull()).select("record_id", "relevant")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """Seeded 80/10/10 train, validation and test split keeping class shares."""
    return sp.stratified_split(labelled_records(spark, data_dir), seed).select("record_id", "split")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = sp.SEED) -> DataFrame:
    """k shuffled stratified folds over the labelled records."""
    return sp.stratified_kfold(labelled_records(spark, data_dir), k, seed).select("record_id", "fold")


def class_distribution(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """Rows, positives and positive rate per split and overall."""
    return sp.class_distribution(sp.stratified_split(labelled_records(spark, data_dir), seed))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight of each labelled record."""
    return sp.class_weights(labelled_records(spark, data_dir)).select("record_id", "relevant", "weight")


def undersample(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """The minority class and an equal seeded sample of the majority class."""
    return sp.undersample(labelled_records(spark, data_dir), seed).select("record_id", "relevant")


CLASS_WEIGHTS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) record_id, relevant FROM records WHERE relevant IS NOT NULL
           ORDER BY record_id)
SELECT record_id, relevant, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY relevant)) AS weight
FROM r"""
