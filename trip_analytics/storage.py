"""Where jobs put the tables they write.

Jobs that materialise a table (the curated trips, yearly tables, quarantine,
streaming sinks and checkpoints) write under the cluster's shared folder, the
one the session names in ``spark.checkpoint.dir``.  That folder is reachable
from every executor and survives the loss of any one of them, unlike a
machine-local temporary folder.  Each run takes a fresh sub-folder, so a job
never writes over a path it is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session; raises if none is set."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext (Spark Connect)
        context_dir = None
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        f"no shared folder configured: set {CHECKPOINT_DIR_KEY} to a path every executor can reach"
    )


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/trip_analytics/{label}-{uuid.uuid4().hex}"


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage, so a
    plan that reads it twice (a bounded collect, then the output) does not
    scan its source twice.  Writes a checkpoint to the session's shared
    checkpoint folder; without one it falls back to caching."""
    try:
        has_dir = df.sparkSession.sparkContext.getCheckpointDir() is not None
    except Exception:  # sessions without a SparkContext (Spark Connect)
        has_dir = False
    return df.checkpoint(eager=True) if has_dir else df.cache()
