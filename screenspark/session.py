"""Where jobs write: a shared folder named by the session.

Jobs write their tables under ``spark.screenspark.output.dir`` when set, else
under the session's ``spark.checkpoint.dir``, else under its table warehouse
(``spark.sql.warehouse.dir``); on a cluster all three name shared storage that
every executor can reach. Each run writes into a new folder of its own
(``<root>/<job>/<timestamp>-<random>``), so a rerun never mixes its rows with
those of an earlier, possibly interrupted run, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.screenspark.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def output_root(spark: SparkSession) -> str:
    root = (spark.conf.get(OUTPUT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
            or spark.conf.get(WAREHOUSE_CONF, None))
    if not root:
        raise RuntimeError(
            f"set {OUTPUT_CONF} or {CHECKPOINT_CONF} to a shared folder for job output")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{output_root(spark)}/screenspark/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point checkpoints at the session's shared output folder unless they have a folder already."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get(CHECKPOINT_CONF, None) or f"{output_root(spark)}/screenspark/checkpoints")


def cut_lineage(df):
    """Materialize an iterative job's intermediate result in the checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
