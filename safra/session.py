"""Spark session settings the jobs are designed around, and shared locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. AQE re-plans joins and coalesces shuffle partitions
# from runtime sizes; small Arrow batches bound the memory one Python worker
# holds when pages are large (some carry 90 KB of inline script); Spark also caps
# each Arrow batch at spark.sql.execution.arrow.maxBytesPerBatch (64 MB by default).
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Page parsing is CPU-bound: let AQE keep one partition per core even when
    # a shuffle carries only a few megabytes of pages.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "safra", conf: dict | None = None) -> SparkSession:
    """A session with the settings above (plus `conf`), for jobs and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Streaming state, stream outputs and lineage cuts go there so that they
    survive the loss of any executor. It must be set by whoever runs the job.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
