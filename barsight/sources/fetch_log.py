"""Fetch monitoring: what each fetch attempt of each symbol and run produced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPTURED, EMPTY, FAILED = "captured", "empty", "failed"


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per (symbol, run_id): attempts, errors, the latest error text and attempt times."""
    failed = F.when(F.col("error").isNotNull(), F.struct("attempted_at", "error"))
    return attempts.groupBy("symbol", "run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("error").alias("errors"),
        F.max(failed).getField("error").alias("last_error"),
        F.min("attempted_at").alias("first_attempt"),
        F.max("attempted_at").alias("last_attempt"),
    )


def bars_per_fetch(vendor_rows: DataFrame) -> DataFrame:
    """Vendor rows per (symbol, run_id), bad dates and repeats included.

    A partial aggregate, so a symbol fetched in every run adds one row per
    map task to the shuffle, not one per bar.
    """
    return vendor_rows.groupBy("symbol", "run_id").agg(F.count(F.lit(1)).alias("bars"))


def status_expr(bars: str = "bars", attempts: str = "attempts", errors: str = "errors"):
    return (
        F.when(F.col(bars) > 0, F.lit(CAPTURED))
        .when(F.col(errors) == F.col(attempts), F.lit(FAILED))
        .otherwise(F.lit(EMPTY))
    )


def ingest_status(attempts: DataFrame, vendor_rows: DataFrame, keep_times: bool = False) -> DataFrame:
    """One row per (symbol, run_id) of the attempts: status, bars, attempts, errors, last_error."""
    joined = attempt_summary(attempts).join(bars_per_fetch(vendor_rows), ["symbol", "run_id"], "left")
    out = joined.withColumn("bars", F.coalesce(F.col("bars"), F.lit(0)).cast("bigint")).withColumn(
        "status", status_expr()
    )
    cols = ["symbol", "run_id", "status", "bars", "attempts", "errors", "last_error"]
    if keep_times:
        cols += ["first_attempt", "last_attempt"]
    return out.select(*cols)


def run_summary(status: DataFrame) -> DataFrame:
    """Per run: symbols by status, bars, and the first and last attempt time.

    ``status`` must carry the attempt times (``ingest_status(keep_times=True)``).
    """
    def count_status(value: str) -> F.Column:
        return F.count_if(F.col("status") == value).alias(value)

    return status.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        count_status(CAPTURED),
        count_status(EMPTY),
        count_status(FAILED),
        F.sum("bars").cast("bigint").alias("bars"),
        F.min("first_attempt").alias("first_attempt"),
        F.max("last_attempt").alias("last_attempt"),
    )
