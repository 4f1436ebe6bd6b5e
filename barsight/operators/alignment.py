"""Pairing each ticker's bars with the benchmark's, and daily returns.

The benchmark series has one row per trading day, so it is a small side: it
is materialised, size-checked and broadcast, and the join on ``ts`` needs no
shuffle of the ticker bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.columns import simple_return
from barsight.operators.joins import MAX_BROADCAST_DAYS, broadcast_if_small
from barsight.operators.universe import BENCHMARK


def benchmark_aligned(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``ticker, ts, close, bench_close`` for every non-benchmark bar on a benchmark day."""
    bench = broadcast_if_small(
        inputs.where(F.col("ticker") == F.lit(benchmark)).select(
            "ts", F.col("close").alias("bench_close")
        ),
        MAX_BROADCAST_DAYS,
    )
    others = inputs.where(F.col("ticker") != F.lit(benchmark)).select("ticker", "ts", "close")
    return others.join(bench, "ts")


def aligned_returns(aligned: DataFrame) -> DataFrame:
    """Returns of ticker and benchmark between consecutive shared days.

    Adds ``ret`` and ``bench_ret``; both are NULL on a ticker's first shared day
    and whenever either previous close is 0, so the pair is dropped as a whole.
    """
    w = Window.partitionBy("ticker").orderBy("ts")
    prev = F.lag("close").over(w)
    prev_bench = F.lag("bench_close").over(w)
    valid = (prev != 0) & (prev_bench != 0)
    return aligned.select(
        "ticker",
        "ts",
        F.when(valid, simple_return(F.col("close"), prev)).alias("ret"),
        F.when(valid, simple_return(F.col("bench_close"), prev_bench)).alias("bench_ret"),
    )


def daily_returns(inputs: DataFrame) -> DataFrame:
    """``ticker, ts, close, ret``: close over the previous row's close minus 1.

    NULL on a ticker's first row and when the previous close is 0.
    """
    w = Window.partitionBy("ticker").orderBy("ts")
    return inputs.select(
        "ticker", "ts", "close", simple_return(F.col("close"), F.lag("close").over(w)).alias("ret")
    )
