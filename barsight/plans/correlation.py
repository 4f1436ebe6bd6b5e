"""How closely each eligible ticker tracks the benchmark index.

The default run of the project: pair every eligible ticker's bars with the
benchmark's on shared days and measure the relation, as a close correlation,
a return correlation, a per-year correlation and a beta.  Each result is one
partial-then-final aggregation by ticker over a broadcast join, so tickers are
processed in parallel and no per-ticker loop exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import correlation_t_stat, pearson
from barsight.operators.alignment import aligned_returns, benchmark_aligned
from barsight.operators.features import rolling_mean, with_running_totals
from barsight.operators.universe import BENCHMARK, model_input
from barsight.schemas import COEFFICIENTS
from barsight.sources import tables
from barsight.sources.warehouse import Warehouse

RANKING_SIZE = 10
CRITICAL_T = 1.96
BETA_WINDOW = 250
# A windowed variance at or below this share of the window's mean square is
# taken as zero: differences of running totals leave rounding noise of about
# 1e-14 of it where the returns do not vary at all.
FLAT_SHARE = 1e-10


def close_correlation(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``ticker, benchmark, n, correlation`` of closes over the days shared with the benchmark."""
    return (
        benchmark_aligned(inputs, benchmark)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pearson("close", "bench_close").alias("correlation"),
        )
        .select("ticker", F.lit(benchmark).alias("benchmark"), "n", "correlation")
    )


def yearly_close_correlation(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``ticker, year, n, correlation``: the close correlation within each calendar year."""
    return (
        benchmark_aligned(inputs, benchmark)
        .groupBy("ticker", F.year("ts").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            pearson("close", "bench_close").alias("correlation"),
        )
    )


def return_correlation(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``ticker, n, correlation`` of daily returns taken between shared days."""
    pairs = aligned_returns(benchmark_aligned(inputs, benchmark))
    return pairs.groupBy("ticker").agg(
        F.count("ret").alias("n"), pearson("ret", "bench_ret").alias("correlation")
    )


def index_beta(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``ticker, n, beta``: covariance of returns over the benchmark's return variance."""
    pairs = aligned_returns(benchmark_aligned(inputs, benchmark))
    return pairs.groupBy("ticker").agg(
        F.count("ret").alias("n"),
        F.try_divide(F.covar_samp("ret", "bench_ret"), F.var_samp("bench_ret")).alias("beta"),
    )


def _window_moments(inputs: DataFrame, window: int, benchmark: str) -> tuple[DataFrame, dict[str, Column]]:
    """Return pairs with running totals, and windowed moment expressions over them.

    One row per return pair (both returns present).  The moments are means over
    the ticker's last ``window`` pairs, taken as differences of running totals
    (one sorted pass per ticker, O(1) per row); each is NULL until ``window``
    pairs exist.  ``cov``, ``var_x`` and ``var_y`` are population moments, so
    ratios of them equal the ratios of the sample moments; ``varies_x`` and
    ``varies_y`` say whether a variance is above rounding noise (``FLAT_SHARE``).
    """
    pairs = aligned_returns(benchmark_aligned(inputs, benchmark)).where(
        F.col("ret").isNotNull() & F.col("bench_ret").isNotNull()
    )
    products = pairs.select(
        "ticker",
        "ts",
        "ret",
        "bench_ret",
        (F.col("ret") * F.col("bench_ret")).alias("cross"),
        (F.col("ret") * F.col("ret")).alias("square_x"),
        (F.col("bench_ret") * F.col("bench_ret")).alias("square_y"),
    )
    running = with_running_totals(products, ["ret", "bench_ret", "cross", "square_x", "square_y"])
    mean_x, mean_y = rolling_mean("ret", window), rolling_mean("bench_ret", window)
    square_x, square_y = rolling_mean("square_x", window), rolling_mean("square_y", window)
    var_x, var_y = square_x - mean_x * mean_x, square_y - mean_y * mean_y
    moments = {
        "cov": rolling_mean("cross", window) - mean_x * mean_y,
        "var_x": var_x,
        "var_y": var_y,
        "varies_x": var_x > F.lit(FLAT_SHARE) * square_x,
        "varies_y": var_y > F.lit(FLAT_SHARE) * square_y,
    }
    return running, moments


def rolling_beta(inputs: DataFrame, window: int = BETA_WINDOW, benchmark: str = BENCHMARK) -> DataFrame:
    """``ticker, ts, beta``: beta to the benchmark over each ticker's last ``window`` return pairs.

    One row per return pair.  ``beta`` is the windowed covariance over the
    benchmark's windowed variance; NULL until ``window`` pairs exist and when
    the benchmark's returns in the window do not vary.
    """
    running, m = _window_moments(inputs, window, benchmark)
    return running.select("ticker", "ts", F.when(m["varies_y"], m["cov"] / m["var_y"]).alias("beta"))


def rolling_correlation(
    inputs: DataFrame, window: int = BETA_WINDOW, benchmark: str = BENCHMARK
) -> DataFrame:
    """``ticker, ts, correlation``: return correlation over each ticker's last ``window`` pairs.

    One row per return pair.  NULL until ``window`` pairs exist and when either
    series is constant in the window; clipped to [-1, 1] against rounding.
    """
    running, m = _window_moments(inputs, window, benchmark)
    positive = m["varies_x"] & m["varies_y"]
    r = m["cov"] / F.sqrt(m["var_x"] * m["var_y"])
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return running.select("ticker", "ts", F.when(positive, clipped).alias("correlation"))


def correlation_ranking(coefficients: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The ``k`` tickers with the highest correlation, ties by ticker, numbered by ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of k rows per partition, so no full sort of the input happens.
    """
    top = (
        coefficients.where(F.col("correlation").isNotNull())
        .orderBy(F.col("correlation").desc(), F.col("ticker").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("correlation").desc(), F.col("ticker").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "ticker", "n", "correlation"
    )


def correlation_significance(correlations: DataFrame, critical: float = CRITICAL_T) -> DataFrame:
    """Adds ``t_stat`` and ``significant`` (``|t| >= critical``, or a perfect correlation)."""
    r, n = F.col("correlation"), F.col("n")
    t = correlation_t_stat(r, n)
    significant = F.coalesce(
        (F.abs(t) >= F.lit(critical)) | ((F.abs(r) == 1.0) & (n > 2)), F.lit(False)
    )
    return correlations.select(
        "ticker", "n", "correlation", t.alias("t_stat"), significant.alias("significant")
    )


# Jobs over an input folder ---------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str, by_ticker: bool = True) -> DataFrame:
    return model_input(tables.price_history(spark, data_dir), by_ticker=by_ticker)


def run_coefficient_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Correlate every eligible ticker's close with the benchmark and append the
    rows to the ``coefficients`` table; returns the appended rows."""
    rows = close_correlation(_inputs(spark, data_dir, by_ticker=False)).select(*COEFFICIENTS.fieldNames())
    return Warehouse(spark, warehouse).append("coefficients", rows)


def run_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of each eligible ticker with the benchmark."""
    return return_correlation(_inputs(spark, data_dir))


def run_yearly_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close correlation with the benchmark within each calendar year."""
    return yearly_close_correlation(_inputs(spark, data_dir, by_ticker=False))


def run_index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta of each eligible ticker to the benchmark."""
    return index_beta(_inputs(spark, data_dir))


def run_rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta of each eligible ticker to the benchmark over trailing 250-pair windows."""
    return rolling_beta(_inputs(spark, data_dir))


def run_rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of each eligible ticker with the benchmark over trailing 250-pair windows."""
    return rolling_correlation(_inputs(spark, data_dir))


def run_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tickers tracking the benchmark most closely."""
    return correlation_ranking(close_correlation(_inputs(spark, data_dir, by_ticker=False)))


def run_correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significance of each ticker's return correlation with the benchmark."""
    return correlation_significance(return_correlation(_inputs(spark, data_dir)))
