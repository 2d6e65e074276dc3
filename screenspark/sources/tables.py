"""Explicit schemas and readers for the screening tables.

Every table is read with a declared schema, never an inferred one, so a
missing or retyped column fails at read time instead of deep inside a job.
Only the columns a job selects reach the Parquet scan (Catalyst prunes the
rest), so declaring the full schema costs nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("pmid", T.LongType()),
    T.StructField("topic_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("relevant", T.BooleanType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("publication_date", T.StringType()),
    T.StructField("publication_types", T.ArrayType(T.StringType())),
    T.StructField("language", T.StringType()),
    T.StructField("mesh_terms", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("true_label", T.BooleanType()),
    T.StructField("predicted_label", T.BooleanType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("high_recall_pred", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

RUN_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

SEARCH_FOLDS_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("config_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("normalization", T.StringType()),
    T.StructField("balancing", T.StringType()),
    T.StructField("min_df", T.IntegerType()),
    T.StructField("max_df", T.DoubleType()),
    T.StructField("max_features", T.IntegerType()),
    T.StructField("ngram_max", T.IntegerType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("penalty", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("norm", T.BooleanType()),
    T.StructField("cos_threshold", T.DoubleType()),
    T.StructField("train_f1", T.DoubleType()),
    T.StructField("train_recall", T.DoubleType()),
    T.StructField("train_precision", T.DoubleType()),
    T.StructField("test_f1", T.DoubleType()),
    T.StructField("test_recall", T.DoubleType()),
    T.StructField("test_precision", T.DoubleType()),
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("finished_at", T.TimestampType()),
])

MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("params_json", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
])

MODEL_TERMS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("idf", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
])

TOPICS_SCHEMA = T.StructType([
    T.StructField("topic_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("target_recall", T.DoubleType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

SCHEMAS = {
    "records": RECORDS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "run_files": RUN_FILES_SCHEMA,
    "search_folds": SEARCH_FOLDS_SCHEMA,
    "models": MODELS_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "topics": TOPICS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the screening data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record_id.

    A re-sent export repeats the whole row, so any row of a key is the row.
    The shuffle this needs is hash-partitioned on record_id, which later
    per-record aggregations reuse without another exchange.
    """
    return records.dropDuplicates(["record_id"])


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (run_id, record_id); a file loaded twice repeats rows exactly."""
    return predictions.dropDuplicates(["run_id", "record_id"])


def load_records(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct records. ``where`` is applied before repeats are dropped, so it reaches the scan."""
    records = read_table(spark, data_dir, "records")
    return distinct_records(records if where is None else records.where(where))


def load_predictions(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct predictions. ``where`` is applied before repeats are dropped, so it reaches the scan."""
    predictions = read_table(spark, data_dir, "predictions")
    return distinct_predictions(predictions if where is None else predictions.where(where))
