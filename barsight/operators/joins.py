"""Join and ranking helpers that stay safe as tables grow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.session import checkpoint_dir

# Row limits for sides that may be broadcast.  A ticker-sized table is bounded
# by the symbols in the listing; a benchmark series by its trading days.
MAX_BROADCAST_TICKERS = 1_000_000
MAX_BROADCAST_DAYS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a small derived side and broadcast it only if it is small.

    The frame is checkpointed to shared storage and counted; it is hinted for
    broadcast only when it has at most ``max_rows`` rows.  A larger side is
    returned unhinted and joins by shuffle.  Unlike a cached frame, which later
    plans over the same paths would pick up, a checkpoint belongs to this call
    alone, so rows added to the input tables are seen by the next one.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "row_number"
) -> DataFrame:
    """Number rows 1..n in ``order`` across the whole frame without one partition.

    The frame is range-partitioned on the sort key, numbered within each range
    partition, and each partition's offset comes from a per-partition count
    (one row per partition, so the offsets table is tiny).  The ranges come from
    a sample, so they are checkpointed before anything counts them.  ``order`` must be a
    total order (end it with a unique key) for the numbering to be stable.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def key_partitions(spark: SparkSession) -> int:
    """Partition count of the explicit shuffles by ticker (and by ticker and fold).

    ``spark.sql.shuffle.partitions``, but at least three per core.  One count for
    all of them lets Spark drop a repartition whose input is already hashed the
    same way, so bars shuffled by ticker reach a per-ticker stage unmoved.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into :func:`key_partitions` partitions.

    Grouped pandas stages are compute-heavy on little data; adaptive execution
    would otherwise coalesce their small shuffle into a handful of tasks.  An
    explicit partition count is kept as is, and the following ``groupBy`` on the
    same keys reuses this partitioning without another shuffle.
    """
    return df.repartition(key_partitions(df.sparkSession), *keys)
