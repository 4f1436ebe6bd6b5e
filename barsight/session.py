"""Spark session construction and shared-storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# splitting and join re-planning), UTC session time so wall-clock timestamps
# never shift, and Arrow for the grouped pandas stages.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "barsight",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(BASE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory) and
    makes sure the context uses it for ``DataFrame.checkpoint``.  Fails when
    neither is set: a machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one job's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/barsight-{purpose}-{uuid.uuid4().hex[:12]}"


def data_path(data_dir: str, table: str) -> str:
    """Location of one input table (a Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")
