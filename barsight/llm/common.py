"""Steps that several corpus operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.session import data_path, scratch_root

# Sides up to this many rows of a few fixed-width columns may be broadcast
# (tens of MB); larger ones join by shuffle.
MAX_BROADCAST_ROWS = 500_000
# Python gets documents in batches of so many; Spark's usual 10,000 whole texts take tens of MB, several times per task.
DOCUMENTS_AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, table))


def saved(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage and survives lost executors.  The table stays until the
    scratch folder is cleaned, because the result that reads it is lazy.
    ``rows_at_once`` limits the batches that Python functions in ``df`` get.
    """
    path, conf = scratch_root(df.sparkSession, purpose), df.sparkSession.conf
    usual = conf.get(BATCH_ROWS)
    try:
        if rows_at_once:
            conf.set(BATCH_ROWS, str(rows_at_once))
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a saved table for broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def text_of(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def for_worker[T](key: Hashable, make: Callable[[], T]) -> T:
    """An object that the tasks of one Python worker process share, such as a memo.

    It only saves work: a task in a fresh worker starts with a new one.  A worker
    outlives its job, so it holds one object and lets go of it for the next key.
    """
    # Spark keeps workers, but unpickles a task's functions and their globals anew.
    held = vars(sys).setdefault("_barsight_worker", {})
    if key not in held:
        held.clear()
        held[key] = make()
    return held[key]
