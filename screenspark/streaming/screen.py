"""Screening newly exported records as a stream, with a stored model.

Exported record files arrive in a folder. The stream reads them with the
declared records schema, keeps the first row of every record_id (re-sent rows
are exact copies, and a late row with an old ``exported_at`` is still new to
the queue, so no watermark is used and no row is dropped for lateness), and
scores each micro-batch with the stored model. Deduplication state lives in
the checkpointed state store, so a restart neither loses nor repeats a
record; each micro-batch writes into a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.sources.tables import RECORDS_SCHEMA

QUEUE_COLUMNS = ["record_id", "topic_id", "score", "decision"]


def record_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  files_per_batch: int = 100) -> DataFrame:
    """Records files as a stream, read with the declared schema.

    What matches the pattern may be a file or a folder of files.
    """
    return (spark.readStream.schema(RECORDS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/{glob}"))


def screen_batches(stream: DataFrame, models: DataFrame, terms: DataFrame, out_folder: str,
                   checkpoint: str):
    """Start the screening query; returns the StreamingQuery.

    The scorer is the batch one, applied to every micro-batch of new records,
    so stream and batch results are the same by construction.
    """
    from screenspark.plans.models import score_records

    models = models.cache()
    terms = terms.cache()
    new_rows = stream.dropDuplicates(["record_id"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read by several branches; deduplicated once
        scored = score_records(batch, models, terms)
        out = (scored.join(batch.select("record_id", "topic_id"), "record_id")
               .select("record_id", "topic_id", "score", F.col("high_recall").alias("decision")))
        out.write.mode("overwrite").parquet(f"{out_folder}/batch={batch_id}")
        batch.unpersist()

    return (new_rows.writeStream.foreachBatch(score_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_queue(spark: SparkSession, out_folder: str) -> DataFrame:
    """The screening queue written so far: one row per record."""
    return spark.read.parquet(out_folder).select(*QUEUE_COLUMNS)
