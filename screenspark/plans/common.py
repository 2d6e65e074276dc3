"""Inputs shared by the query plans: deduplicated tables and scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.sources.tables import load_predictions, load_records, read_table

__all__ = ["load_predictions", "load_records", "read_table", "labelled_records", "labelled_predictions",
           "scored_predictions", "val_only_runs"]


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that were screened."""
    return load_records(spark, data_dir, F.col("relevant").isNotNull())


def labelled_predictions(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Stored decisions of screened records: one row per (run, record), label known."""
    known = F.col("true_label").isNotNull()
    return load_predictions(spark, data_dir, known if where is None else known & where)


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows that carry a probability, as curves and rankings need."""
    return labelled_predictions(spark, data_dir, F.col("probability").isNotNull())


def val_only_runs(predictions: DataFrame) -> DataFrame:
    """Runs all of whose rows score the validation split."""
    return (predictions.groupBy("run_id")
            .agg(F.bool_and(F.coalesce(F.col("split") == "val", F.lit(False))).alias("v"))
            .filter("v").select("run_id"))
