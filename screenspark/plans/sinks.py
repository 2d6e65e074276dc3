"""Writing run outputs and feature tables, and reading them back unchanged.

Outputs are partitioned by their natural key (run, or split and source), so
a reader that filters on the key scans only its folders, and a rerun of one
run overwrites only that run's partition (dynamic partition overwrite).
Every read uses an explicit schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenspark.operators import splits as sp
from screenspark.plans import features as pf
from screenspark.plans.common import load_predictions, load_records
from screenspark.plans.jobs import SEED
from screenspark.plans.prepare import prepare_corpus
from screenspark.session import new_run_folder

PREDICTION_COLUMNS = ["run_id", "record_id", "split", "true_label", "predicted_label", "probability",
                      "high_recall_pred"]
PREDICTION_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("record_id", T.LongType()),
    T.StructField("split", T.StringType()), T.StructField("true_label", T.BooleanType()),
    T.StructField("predicted_label", T.BooleanType()), T.StructField("probability", T.DoubleType()),
    T.StructField("high_recall_pred", T.IntegerType())])
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"'}


def write_run_outputs(df: DataFrame, folder: str, key: str = "run_id") -> None:
    """Write rows partitioned by run as Parquet, plus CSV and JSON copies.

    Overwrite is dynamic: only the runs present in df are replaced.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(key).parquet(f"{folder}/parquet")
        df.write.mode("overwrite").partitionBy(key).options(**CSV_OPTIONS).csv(f"{folder}/csv")
        df.write.mode("overwrite").partitionBy(key).json(f"{folder}/json")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_run_outputs(spark: SparkSession, folder: str, fmt: str = "parquet",
                     schema: T.StructType = PREDICTION_SCHEMA) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return getattr(reader, fmt)(f"{folder}/{fmt}").select(*schema.fieldNames())


def results_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions written per run (Parquet, CSV, JSON) and read back from Parquet."""
    folder = new_run_folder(spark, "results_sink")
    preds = load_predictions(spark, data_dir).select(*PREDICTION_COLUMNS)
    write_run_outputs(preds, folder)
    return read_run_outputs(spark, folder)


FEATURE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("label", T.BooleanType()),
    T.StructField("split", T.StringType()), T.StructField("source", T.StringType())])


def feature_table(records: DataFrame) -> DataFrame:
    """Labelled records' features with label and split; featureless records keep one null row."""
    lab = records.filter(F.col("relevant").isNotNull())
    split = sp.stratified_split(lab.select("record_id", "relevant"), SEED)
    feats = pf.union_table(records)
    base = split.select("record_id", F.col("relevant").alias("label"), "split")
    with_feats = base.join(feats, "record_id", "left")
    return with_feats.select("record_id", "split", "source", "feature", "value", "label")


def feature_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus's feature table exported per split and source, read back."""
    folder = new_run_folder(spark, "feature_sink")
    table = feature_table(prepare_corpus(load_records(spark, data_dir)))
    # a featureless record has a null source; it is written as the null partition
    table.write.partitionBy("split", "source").parquet(folder)
    back = spark.read.schema(FEATURE_SCHEMA).parquet(folder)
    return back.select("record_id", "split", "source", "feature", "value", "label")
