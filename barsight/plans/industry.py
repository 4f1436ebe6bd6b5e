"""Industries against the benchmark, and per-ticker return statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.operators.alignment import daily_returns
from barsight.operators.joins import MAX_BROADCAST_TICKERS, broadcast_if_small, global_row_number
from barsight.operators.universe import model_input
from barsight.plans.correlation import correlation_significance, return_correlation
from barsight.sources import listing, tables
from barsight.sources.listing import NOT_NAMED

QUANTILES = (0.05, 0.50, 0.95)
QUANTILE_ACCURACY = 10_000


def known_groups(groups: DataFrame, column: str = "industry") -> DataFrame:
    """``ticker, <column>`` for symbols with a real group (not NULL, not N/A)."""
    return groups.where(
        F.col(column).isNotNull() & (F.col(column) != F.lit(NOT_NAMED))
    ).select(F.col("symbol").alias("ticker"), column)


def group_correlation(significance: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Per group: member count, mean return correlation and significant members.

    ``groups`` maps ``symbol`` to ``column`` (an industry or a sector); it has
    one row per listed symbol, so it is broadcast when its size allows.
    """
    members = significance.where(F.col("correlation").isNotNull()).join(
        broadcast_if_small(known_groups(groups, column), MAX_BROADCAST_TICKERS), "ticker"
    )
    return members.groupBy(column).agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("correlation").alias("mean_correlation"),
        F.count_if(F.col("significant")).alias("n_significant"),
    )


def industry_correlation(significance: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry: member count, mean return correlation and significant members."""
    return group_correlation(significance, industries, "industry")


def sector_correlation(significance: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector: member count, mean return correlation and significant members."""
    return group_correlation(significance, sectors, "sector")


def group_daily_returns(inputs: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Equal-weighted daily return of each group (``column``) from its members' returns.

    Grouped on (group, ts), so one large group still spreads over its
    trading days, and the partial aggregate runs before the shuffle.
    """
    rets = daily_returns(inputs).where(F.col("ret").isNotNull())
    members = rets.join(
        broadcast_if_small(known_groups(groups, column), MAX_BROADCAST_TICKERS), "ticker"
    )
    return members.groupBy(column, "ts").agg(
        F.avg("ret").alias("mean_return"), F.count(F.lit(1)).alias("n_tickers")
    )


def industry_daily_returns(inputs: DataFrame, industries: DataFrame) -> DataFrame:
    """Equal-weighted daily return of each industry from its members' returns."""
    return group_daily_returns(inputs, industries, "industry")


def sector_daily_returns(inputs: DataFrame, sectors: DataFrame) -> DataFrame:
    """Equal-weighted daily return of each sector from its members' returns."""
    return group_daily_returns(inputs, sectors, "sector")


def price_stability(inputs: DataFrame) -> DataFrame:
    """Return volatility and coefficient of variation of close, ranked steadiest first.

    The rank is numbered over the per-ticker table with a range-partitioned
    sort, never on a single partition.
    """
    per_ticker = daily_returns(inputs).groupBy("ticker").agg(
        F.count("ret").alias("n_returns"),
        F.stddev_samp("ret").alias("return_volatility"),
        F.try_divide(F.stddev_samp("close"), F.avg("close")).alias("cv"),
    )
    ranked = global_row_number(
        per_ticker,
        [F.col("return_volatility").asc_nulls_last(), F.col("ticker").asc()],
        "stability_rank",
    )
    return ranked.select("ticker", "n_returns", "return_volatility", "cv", "stability_rank")


def approx_return_quantiles(
    inputs: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each ticker's daily returns.

    ``percentile_approx`` keeps a mergeable sketch per ticker, so the work is a
    partial aggregate and every reported value is an actual return whose rank
    error is at most ``1 / accuracy``.
    """
    rets = daily_returns(inputs).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", list(quantiles), accuracy)
    per_ticker = rets.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    names = [f"q{int(round(p * 100)):02d}" for p in quantiles]
    return per_ticker.select(
        "ticker", "n_returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def max_drawdown(inputs: DataFrame) -> DataFrame:
    """Largest fall of each ticker's close below its running peak.

    ``max_drawdown`` is the most negative ``close / running peak - 1`` (0 for a
    series that never falls), ``trough_ts`` the earliest bar where it occurs,
    with that bar's close and the peak it is measured from.  The running peak
    is a cumulative frame, evaluated incrementally in one pass per ticker.
    """
    upto = Window.partitionBy("ticker").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    running = inputs.select(
        "ticker", "ts", "close", F.max("close").over(upto).alias("peak_close")
    ).withColumn("drawdown", F.try_divide(F.col("close"), F.col("peak_close")) - F.lit(1.0))
    worst = F.min(
        F.when(
            F.col("drawdown").isNotNull(), F.struct("drawdown", "ts", "close", "peak_close")
        )
    ).alias("_worst")
    return running.groupBy("ticker").agg(worst).select(
        "ticker",
        F.col("_worst.drawdown").alias("max_drawdown"),
        F.col("_worst.peak_close").alias("peak_close"),
        F.col("_worst.ts").alias("trough_ts"),
        F.col("_worst.close").alias("trough_close"),
    )


# Jobs over an input folder ---------------------------------------------------------


def _profile_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    listed = listing.listing_refresh(tables.symbol_directory(spark, data_dir))
    return listing.profile_field(listed, tables.company_profiles(spark, data_dir), field)


def _industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile_field(spark, data_dir, "industry")


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_input(tables.price_history(spark, data_dir))


def run_industry_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean benchmark correlation and significant members per industry."""
    significance = correlation_significance(return_correlation(_inputs(spark, data_dir)))
    return industry_correlation(significance, _industries(spark, data_dir))


def run_sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean benchmark correlation and significant members per sector."""
    significance = correlation_significance(return_correlation(_inputs(spark, data_dir)))
    return sector_correlation(significance, _profile_field(spark, data_dir, "sector"))


def run_industry_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted daily return per industry."""
    return industry_daily_returns(_inputs(spark, data_dir), _industries(spark, data_dir))


def run_sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted daily return per sector."""
    return sector_daily_returns(_inputs(spark, data_dir), _profile_field(spark, data_dir, "sector"))


def run_price_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by steadiness."""
    return price_stability(_inputs(spark, data_dir))


def run_approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return percentiles per ticker."""
    return approx_return_quantiles(_inputs(spark, data_dir))


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each eligible ticker's close."""
    return max_drawdown(_inputs(spark, data_dir))
