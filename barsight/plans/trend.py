"""Linear trend forecasts: close against calendar days, one line per ticker.

A fit is a single grouped aggregation (population covariance and variance of
day offset and close), so it runs partial on the map side and needs no window
or Python stage.  Test rows are scored by a broadcast join to the fits, which
are one row per ticker (and window).  The day offset is measured from the
ticker's first training bar; since a least-squares slope does not depend on
where offsets start, the fit measures from the window start and moves the
intercept to that first bar afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import fractional_days, ts_literal
from barsight.operators.joins import MAX_BROADCAST_TICKERS, broadcast_if_small
from barsight.operators.universe import Moment, model_input
from barsight.schemas import FORECASTS
from barsight.sources import tables
from barsight.sources.warehouse import Warehouse

TRAIN_START = "2023-01-01"
TRAIN_END = "2023-10-01"
VERSION = "1.1.2"
LINEAR_MODEL = "Linear Regression"
ACCURACY_GOAL = 0.70


def _line_aggregates(x: Column, y: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_train"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("_x0"),
        F.min("ts").alias("origin"),
    ]


def _line_from_aggregates() -> list[Column]:
    # One training bar (zero variance) gives slope 0 and the bar's close.
    slope = F.coalesce(F.try_divide(F.col("_cov"), F.col("_var")), F.lit(0.0))
    intercept = F.col("_my") - slope * (F.col("_mx") - F.col("_x0"))
    return [slope.alias("slope"), intercept.alias("intercept")]


def fit_lines(
    inputs: DataFrame, train_start: Moment = TRAIN_START, train_end: Moment = TRAIN_END
) -> DataFrame:
    """``ticker, n_train, slope, intercept, origin`` over training rows in [start, end)."""
    start = ts_literal(train_start)
    train = inputs.where((F.col("ts") >= start) & (F.col("ts") < ts_literal(train_end)))
    x = fractional_days(start, F.col("ts"))
    return train.groupBy("ticker").agg(*_line_aggregates(x, F.col("close"))).select(
        "ticker", "n_train", *_line_from_aggregates(), "origin"
    )


def trend_fit(
    inputs: DataFrame, train_start: Moment = TRAIN_START, train_end: Moment = TRAIN_END
) -> DataFrame:
    """Public fit table: ``ticker, n_train, slope, intercept``."""
    return fit_lines(inputs, train_start, train_end).drop("origin")


def _predicted(slope: str = "slope", intercept: str = "intercept") -> Column:
    return F.col(intercept) + F.col(slope) * fractional_days(F.col("origin"), F.col("ts"))


def scored_test_rows(
    inputs: DataFrame,
    train_start: Moment = TRAIN_START,
    train_end: Moment = TRAIN_END,
    version: str = VERSION,
) -> DataFrame:
    """Test rows (ts >= train_end) of fitted tickers with forecast and actual close."""
    fits = broadcast_if_small(
        fit_lines(inputs, train_start, train_end).select("ticker", "slope", "intercept", "origin"),
        MAX_BROADCAST_TICKERS,
    )
    test = inputs.where(F.col("ts") >= ts_literal(train_end)).select("ticker", "ts", "close")
    return test.join(fits, "ticker").select(
        "ts",
        "ticker",
        _predicted().alias("predicted_close"),
        F.lit(version).alias("version"),
        F.lit(LINEAR_MODEL).alias("model"),
        F.col("close").alias("actual_close"),
    )


def trend_forecast(inputs: DataFrame, **window: Moment) -> DataFrame:
    """Forecast rows in the forecasts table layout."""
    return scored_test_rows(inputs, **window).select(*FORECASTS.fieldNames())


def versioned_forecasts(bars: DataFrame, windows: DataFrame) -> DataFrame:
    """Trend forecasts under every training window, with the actual close.

    ``windows`` holds ``version, train_start, train_end, test_start, test_end``.
    It does not grow with the data; it is still size-checked before broadcast.
    Bars meet windows through a range condition on the broadcast side, then
    fits (one row per ticker and version) are broadcast to the test rows.
    """
    win = broadcast_if_small(windows, 10_000)
    in_train = (F.col("ts") >= F.col("train_start")) & (F.col("ts") < F.col("train_end"))
    train = bars.select("ticker", "ts", "close").join(win, in_train)
    x = fractional_days(F.col("train_start"), F.col("ts"))
    fits = broadcast_if_small(
        train.groupBy("ticker", "version")
        .agg(*_line_aggregates(x, F.col("close")))
        .select("ticker", "version", *_line_from_aggregates(), "origin"),
        MAX_BROADCAST_TICKERS,
    )
    in_test = (F.col("ts") >= F.col("test_start")) & (F.col("ts") < F.col("test_end"))
    test = bars.select("ticker", "ts", "close").join(
        win.select("version", "test_start", "test_end"), in_test
    )
    return test.join(fits, ["ticker", "version"]).select(
        "ts",
        "ticker",
        _predicted().alias("predicted_close"),
        "version",
        F.lit(LINEAR_MODEL).alias("model"),
        F.col("close").alias("actual_close"),
    )


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Each forecast beside its actual close, with ``error = predicted - actual``."""
    return scored.select(
        "ticker",
        "ts",
        "version",
        "model",
        "predicted_close",
        "actual_close",
        (F.col("predicted_close") - F.col("actual_close")).alias("error"),
    )


KEYS = ["ticker", "version", "model"]


def forecast_mse(pairs: DataFrame) -> DataFrame:
    """``n_test`` and mean squared error per ticker, version and model."""
    return pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.col("error") * F.col("error")).alias("mse")
    )


def forecast_r2(pairs: DataFrame) -> DataFrame:
    """``1 - SSE / SST`` per ticker, version and model; NULL when SST is 0."""
    sse = F.sum(F.col("error") * F.col("error"))
    sst = F.var_pop("actual_close") * F.count(F.lit(1))
    return pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst != 0, sst))).alias("r2"),
    )


def _ape() -> Column:
    """Absolute percentage error, NULL where the actual close is 0."""
    return F.when(
        F.col("actual_close") != 0, F.abs(F.col("error")) / F.abs(F.col("actual_close"))
    )


def forecast_accuracy_scorecard(pairs: DataFrame, goal: float = ACCURACY_GOAL) -> DataFrame:
    """Accuracy ``1 - MAPE`` per ticker, version and model, and whether it meets ``goal``."""
    scored = pairs.where(F.col("actual_close") != 0)
    accuracy = F.lit(1.0) - F.avg(_ape())
    return scored.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_test"), accuracy.alias("accuracy")
    ).withColumn("meets_goal", F.col("accuracy") >= F.lit(goal))


def version_comparison(versioned: DataFrame) -> DataFrame:
    """Error and accuracy of each trend version per ticker, flagging the best one.

    The best version has the smallest MSE, ties to the smaller version string;
    the flag is a window over the small per-(ticker, version) table.
    """
    err = F.col("predicted_close") - F.col("actual_close")
    ape = F.when(F.col("actual_close") != 0, F.abs(err) / F.abs(F.col("actual_close")))
    per_version = versioned.groupBy("ticker", "version").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        (F.lit(1.0) - F.avg(ape)).alias("accuracy"),
    )
    w = Window.partitionBy("ticker").orderBy(F.col("mse").asc_nulls_last(), F.col("version").asc())
    return per_version.withColumn("best", F.row_number().over(w) == 1)


# Jobs over an input folder ---------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_input(tables.price_history(spark, data_dir))


def _versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = model_input(tables.price_history(spark, data_dir), start=None)
    return versioned_forecasts(bars, tables.train_windows(spark, data_dir))


def run_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker trend line over the fixed training window."""
    return trend_fit(_inputs(spark, data_dir))


def run_trend_forecast(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Trend forecasts of every fitted ticker, appended to the forecasts table."""
    rows = trend_forecast(_inputs(spark, data_dir))
    return Warehouse(spark, warehouse).append("forecasts", rows)


def run_trend_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Trend forecasts under every named training window, appended to the forecasts table."""
    rows = _versioned(spark, data_dir).select(*FORECASTS.fieldNames())
    return Warehouse(spark, warehouse).append("forecasts", rows)


def run_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend forecasts beside the actual closes."""
    return actual_vs_predicted(scored_test_rows(_inputs(spark, data_dir)))


def run_forecast_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set mean squared error of the trend forecast per ticker."""
    return forecast_mse(actual_vs_predicted(scored_test_rows(_inputs(spark, data_dir))))


def run_forecast_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set coefficient of determination of the trend forecast per ticker."""
    return forecast_r2(actual_vs_predicted(scored_test_rows(_inputs(spark, data_dir))))


def run_forecast_accuracy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ticker's trend forecast reaches the accuracy goal."""
    pairs = actual_vs_predicted(scored_test_rows(_inputs(spark, data_dir)))
    return forecast_accuracy_scorecard(pairs)


def run_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training window forecasts each ticker's test year better."""
    return version_comparison(_versioned(spark, data_dir))
