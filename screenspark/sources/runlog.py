"""The run log: metrics files that past experiment runs left in the results folders.

A run writes ``runs/<stage>/<variant>_<yyyymmdd_hhmmss>/metrics.json`` holding
the balanced and high-recall metric sections; some runs were also copied under
``archive/``. The scan parses every body with one ``from_json`` in the scan
stage and keeps the files that hold both sections, so it runs the same on a
hundred files or a hundred million.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

SECTIONS = {"balanced": "b", "high_recall": "hr"}
METRICS = ["precision", "recall", "f1", "f2", "roc_auc"]
# the four confusion counts as the files spell them, and the column suffix of each
COUNTS = {"true_positives": "tp", "false_positives": "fp", "true_negatives": "tn",
          "false_negatives": "fn"}
# spellings of the work-saved key, in order of preference
WSS_KEYS = ["wss_at_95", "wss@95"]

# values are read as text: one that is no number must not cost the whole file
_SECTION = T.MapType(T.StringType(), T.StringType())
BODY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("threshold", T.StringType()),
    T.StructField("balanced", _SECTION),
    T.StructField("high_recall", _SECTION),
    T.StructField("_corrupt_record", T.StringType()),
])

SCAN_COLUMNS = (["path", "run_id", "model_name", "threshold", "wss_key"]
                + [f"{p}_{m}" for p in SECTIONS.values() for m in METRICS + ["wss"] + list(COUNTS.values())])


def _zero_if_missing(v: Column) -> Column:
    """Metric values that are null, missing, NaN or no number read as 0."""
    v = v.try_cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def _section_columns(section: Column, prefix: str) -> list[Column]:
    cols = [_zero_if_missing(section.getItem(m)).alias(f"{prefix}_{m}") for m in METRICS]
    wss = F.coalesce(*[section.getItem(k) for k in WSS_KEYS])
    cols.append(_zero_if_missing(wss).alias(f"{prefix}_wss"))
    cols += [_zero_if_missing(section.getItem(k)).cast("bigint").alias(f"{prefix}_{c}")
             for k, c in COUNTS.items()]
    return cols


def classify_files(run_files: DataFrame) -> DataFrame:
    """Every run file with its parsed body and why it is skipped (null when it counts)."""
    parsed = run_files.select(
        "path", "run_id", "file_id", "modified_at",
        F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE",
                                          "allowNonNumericNumbers": "true",
                                          "columnNameOfCorruptRecord": "_corrupt_record"})
        .alias("j"))
    parsed = parsed.withColumn("unparsable", F.col("j._corrupt_record").isNotNull())
    reason = (F.when(~F.col("path").endswith("/metrics.json"), F.lit("not_metrics_file"))
              .when(F.col("unparsable"), F.lit("unparsable"))
              .when(F.col("j.balanced").isNull() | F.col("j.high_recall").isNull(),
                    F.lit("missing_section")))
    return parsed.withColumn("skip_reason", reason)


def scan_metrics(run_files: DataFrame) -> DataFrame:
    """One flattened row per metrics file that holds both metric sections.

    A path listed twice keeps its most recently modified file.
    """
    files = classify_files(run_files)
    kept = files.filter(F.col("skip_reason").isNull())
    newest = F.max_by(F.struct("run_id", "j"), F.struct("modified_at", -F.col("file_id")))
    kept = kept.groupBy("path").agg(newest.alias("f")).select("path", "f.run_id", "f.j")
    bal = F.col("j.balanced")
    wss_key = F.coalesce(*[F.when(F.map_contains_key(bal, k), F.lit(k)) for k in WSS_KEYS])
    cols = [F.col("path"), F.col("run_id"), F.col("j.model_name").alias("model_name"),
            _zero_if_missing(F.col("j.threshold")).alias("threshold"), wss_key.alias("wss_key")]
    for name, prefix in SECTIONS.items():
        cols += _section_columns(F.col(f"j.{name}"), prefix)
    return kept.select(*cols)


def log_skipped(run_files: DataFrame) -> dict[str, int]:
    """Count skipped files per reason and log the counts."""
    counts = {r["skip_reason"]: r["n"] for r in
              classify_files(run_files).filter(F.col("skip_reason").isNotNull())
              .groupBy("skip_reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    for reason, n in sorted(counts.items()):
        log.info("run log scan: skipped %d files (%s)", n, reason)
    return counts
