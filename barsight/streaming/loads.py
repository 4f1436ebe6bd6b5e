"""Continuous loads: vendor files and fetch attempts arriving as streams.

Each job reads its inputs with ``readStream`` (declared schemas, so new files
are never inferred), keeps its progress and state in a checkpoint folder, and
writes through ``foreachBatch``.  Appends go to one ``load=`` partition per
micro-batch with overwrite semantics, so a batch replayed after a restart
replaces its own output instead of duplicating it.  Continuously updated
tables are rewritten from the streaming aggregation state on every batch.

``run_*`` functions use an ``availableNow`` trigger: they process everything
that has arrived, stop, and return the resulting table.  The same queries run
continuously with a processing-time trigger via ``start_*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barsight.functions.columns import nan_to_null, vendor_timestamp
from barsight.operators.joins import MAX_BROADCAST_TICKERS
from barsight.schemas import FETCH_ATTEMPTS, HISTORY_LOG, VENDOR_BARS
from barsight.sources import fetch_log
from barsight.sources.history_store import read_streamed, streamed_path
from barsight.sources.storage import (
    append_rows,
    has_loads,
    read_appended,
    replace_table,
    table_path,
)
from barsight.sources.vendor import latest_fetch_order, latest_per_key, parsed_bars

FILES_PER_BATCH = 64
MARKS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("_mark", T.TimestampNTZType())])
LATEST_BAR_SCHEMA = "ticker string, ts timestamp_ntz, close double, volume bigint, fetched_at timestamp_ntz"
FETCH_STATUS_SCHEMA = (
    "symbol string, run_id bigint, status string, bars bigint, attempts bigint, errors bigint, last_error string"
)


def vendor_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Vendor bar files under ``source`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(VENDOR_BARS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source)
    )


def attempts_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Fetch-attempt log files under ``source`` as a stream."""
    return (
        spark.readStream.schema(FETCH_ATTEMPTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _fixed_marks(spark: SparkSession, stored: DataFrame, marks_path: str) -> DataFrame:
    """High-water marks of the stored history as of the first start.

    Written once next to the checkpoint, so a restarted stream compares with the
    same marks, not with history that has grown in between.
    """
    if not has_loads(spark, marks_path):
        marks = stored.groupBy("ticker").agg(F.max("ts").alias("_mark"))
        append_rows(marks, marks_path, "first-start")
    return read_appended(spark, marks_path, MARKS)


def start_history_load(
    spark: SparkSession,
    source: str,
    stored: DataFrame | None,
    root: str,
    trigger: dict | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the continuous incremental load of vendor files under ``source``.

    Each micro-batch keeps its bars after the ticker's fixed mark (or of
    tickers absent from ``stored``) and appends them, with their fetch time, to
    the load log under ``root``; :func:`resolved_history_load` reduces the log
    to one row per (ticker, ts) from the latest fetch.
    """
    log_path = streamed_path(root)
    marks = None
    if stored is not None:
        marks = _fixed_marks(spark, stored, table_path(root, "history_load_marks"))
        if marks.count() <= MAX_BROADCAST_TICKERS:
            marks = F.broadcast(marks)

    def append_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = parsed_bars(batch).where(F.col("ts").isNotNull())
        if marks is not None:
            rows = rows.join(marks, "ticker", "left").where(
                F.col("_mark").isNull() | (F.col("ts") > F.col("_mark"))
            ).drop("_mark")
        latest = latest_per_key(rows, ["ticker", "ts"], latest_fetch_order())
        append_rows(latest.select(*HISTORY_LOG.fieldNames()), log_path, f"batch-{epoch_id:012d}")

    writer = (
        vendor_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", table_path(root, "_checkpoints/history_load"))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def resolved_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The appended bars: one row per (ticker, ts), values from the latest fetch."""
    return read_streamed(spark, streamed_path(root))


def latest_bar_aggregate(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each symbol's row with the greatest ts, then latest fetch."""
    rows = stream.select(
        F.col("symbol").alias("ticker"),
        vendor_timestamp("bar_date").alias("ts"),
        nan_to_null("close").alias("close"),
        "volume",
        "fetched_at",
    ).where(F.col("ts").isNotNull())
    best = F.max(F.struct("ts", "fetched_at", "close", "volume")).alias("_best")
    return rows.groupBy("ticker").agg(best).select(
        "ticker", "_best.ts", "_best.close", "_best.volume", "_best.fetched_at"
    )


def start_latest_bar(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep ``latest_bar`` under ``root`` current as vendor files arrive."""
    out = table_path(root, "stream_latest_bar")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        replace_table(batch, out)

    return (
        latest_bar_aggregate(vendor_stream(spark, source, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", table_path(root, "_checkpoints/latest_bar"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def fetch_status_aggregate(attempts: DataFrame, bars: DataFrame) -> DataFrame:
    """Streaming aggregate over attempts and bars, keyed by (symbol, run_id)."""
    events = attempts.select(
        "symbol", "run_id", "attempted_at", "error",
        F.lit(1).alias("_attempt"), F.lit(0).alias("_bar"),
    ).unionByName(
        bars.select(
            "symbol", "run_id",
            F.lit(None).cast("timestamp_ntz").alias("attempted_at"),
            F.lit(None).cast("string").alias("error"),
            F.lit(0).alias("_attempt"), F.lit(1).alias("_bar"),
        )
    )
    failed = F.when(F.col("error").isNotNull(), F.struct("attempted_at", "error"))
    return events.groupBy("symbol", "run_id").agg(
        F.sum("_attempt").cast("bigint").alias("attempts"),
        F.count("error").alias("errors"),
        F.sum("_bar").cast("bigint").alias("bars"),
        F.max(failed).alias("_last_failure"),
    )


def status_rows(aggregate: DataFrame) -> DataFrame:
    """Final status table from the aggregate: pairs with at least one attempt."""
    return aggregate.where(F.col("attempts") > 0).select(
        "symbol",
        "run_id",
        fetch_log.status_expr().alias("status"),
        "bars",
        "attempts",
        "errors",
        F.col("_last_failure").getField("error").alias("last_error"),
    )


def start_fetch_status(
    spark: SparkSession, attempts_source: str, bars_source: str, root: str, trigger: dict | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the per-symbol, per-run fetch status under ``root`` current."""
    out = table_path(root, "stream_fetch_status")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        replace_table(status_rows(batch), out)

    aggregate = fetch_status_aggregate(
        attempts_stream(spark, attempts_source, files_per_batch),
        vendor_stream(spark, bars_source, files_per_batch),
    )
    return (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", table_path(root, "_checkpoints/fetch_status"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# Runs to completion -----------------------------------------------------------------
#
# Each source is a folder that receives files over time.  These helpers run a
# query with an ``availableNow`` trigger (everything that has arrived, then
# stop) and return the table it maintains; calling them again with the same
# ``root`` resumes from the checkpoint and processes only new files.


def history_load_until_caught_up(
    spark: SparkSession, vendor_source: str, stored: DataFrame | None, root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incremental history load over the arrived vendor files; the appended bars."""
    start_history_load(spark, vendor_source, stored, root, files_per_batch=files_per_batch).awaitTermination()
    return resolved_history_load(spark, root)


def latest_bar_until_caught_up(
    spark: SparkSession, vendor_source: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Latest fetched bar per symbol over the arrived vendor files."""
    start_latest_bar(spark, vendor_source, root, files_per_batch=files_per_batch).awaitTermination()
    return spark.read.schema(LATEST_BAR_SCHEMA).parquet(table_path(root, "stream_latest_bar"))


def fetch_status_until_caught_up(
    spark: SparkSession, attempts_source: str, vendor_source: str, root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Fetch status per symbol and run over the arrived attempt and vendor files."""
    start_fetch_status(
        spark, attempts_source, vendor_source, root, files_per_batch=files_per_batch
    ).awaitTermination()
    return spark.read.schema(FETCH_STATUS_SCHEMA).parquet(table_path(root, "stream_fetch_status"))
