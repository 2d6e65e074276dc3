"""Streaming query plans over the screening tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.plans.common import read_table
from screenspark.session import new_run_folder
from screenspark.streaming import screen

DEFAULT_MODEL = 102


def stream_screen_records(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                          run_folder: str | None = None) -> DataFrame:
    """Score records files as they arrive with one stored model; return the queue.

    The decision is the model's high-recall one: score at or above its
    stored threshold. Calling again with the same run_folder resumes from
    the checkpoint and only scores files not seen before.
    """
    folder = run_folder or new_run_folder(spark, "stream_screen_records")
    models = read_table(spark, data_dir, "models").filter(F.col("model_id") == model_id)
    terms = read_table(spark, data_dir, "model_terms").filter(F.col("model_id") == model_id)
    stream = screen.record_stream(spark, data_dir, glob="records*.parquet")
    query = screen.screen_batches(stream, models, terms, os.path.join(folder, "queue"),
                                  os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return screen.read_queue(spark, os.path.join(folder, "queue"))
