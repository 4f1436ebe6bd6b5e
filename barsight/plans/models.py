"""Tree-ensemble forecasts and up/down signal backtests, one model per group.

Every ticker (or ticker and fold) gets its own forest.  Spark shuffles each
group's rows to one task and runs :mod:`barsight.models.forest` on them through
``applyInPandas`` (Arrow batches in and out); groups are independent, so the
fits spread over all executors.  A group is one ticker's daily series (or one
fold of it), which is bounded by its trading days however large the table is.
Each group sorts its rows by ``ts`` and uses a fixed seed, so results do not
depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import ts_literal
from barsight.models.grouped import (
    FOREST_MODEL,
    Learner,
    forest_classifier_group,
    forest_learner,
    forest_regression_group,
)
from barsight.operators import features as feats
from barsight.operators import splits
from barsight.operators.joins import spread_groups
from barsight.operators.universe import BENCHMARK, model_input
from barsight.plans import trend
from barsight.schemas import FORECASTS, SIGNALS
from barsight.sources import tables
from barsight.sources.warehouse import Warehouse

FOREST_FEATURES = ("open", "high", "low", "volume", "day", "month", "year")
PRICE_FEATURES = ("close", "volume", "open", "high", "low")
SHORT_PERIODS = (2, 5)
THRESHOLD = 0.6
ACCURACY_GOAL = 0.70

_FORECAST_WITH_ACTUAL = (
    "ts timestamp_ntz, ticker string, predicted_close double, version string, model string, "
    "actual_close double"
)
_SIGNAL_WITH_PROB = "ts timestamp_ntz, ticker string, target int, p_up double, prediction int"


def forest_forecasts(
    inputs: DataFrame,
    train_start: str = trend.TRAIN_START,
    train_end: str = trend.TRAIN_END,
    features: Sequence[str] = FOREST_FEATURES,
    n_trees: int = 200,
    seed: int = 1,
    version: str = trend.VERSION,
) -> DataFrame:
    """Per ticker, a regression forest fitted on [train_start, train_end) predicts later closes.

    Returns the forecasts layout plus ``actual_close``.  Tickers without
    training rows yield no rows.
    """
    start, end = ts_literal(train_start), ts_literal(train_end)
    rows = inputs.select(
        "ticker",
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.dayofmonth("ts").alias("day"),
        F.month("ts").alias("month"),
        F.year("ts").alias("year"),
        ((F.col("ts") >= start) & (F.col("ts") < end)).alias("_train"),
    ).where(F.col("ts") >= start)
    return spread_groups(rows, "ticker").groupBy("ticker").applyInPandas(
        forest_regression_group(features, n_trees, seed, version), _FORECAST_WITH_ACTUAL
    )


def forecasts_with_actuals(inputs: DataFrame) -> DataFrame:
    """Linear and forest forecasts of every ticker, each with its actual close."""
    linear = trend.scored_test_rows(inputs)
    forest = forest_forecasts(inputs)
    return linear.unionByName(forest)


def forecast_model_comparison(forecasts: DataFrame) -> DataFrame:
    """Per ticker with both models: test rows, each model's MSE and the better model."""
    sq = (F.col("predicted_close") - F.col("actual_close")) ** 2
    is_linear = F.col("model") == trend.LINEAR_MODEL
    is_forest = F.col("model") == FOREST_MODEL
    per_ticker = forecasts.groupBy("ticker").agg(
        F.count_if(is_linear).alias("n_test"),
        F.avg(F.when(is_linear, sq)).alias("linear_mse"),
        F.avg(F.when(is_forest, sq)).alias("forest_mse"),
    ).where(F.col("linear_mse").isNotNull() & F.col("forest_mse").isNotNull())
    better = F.when(F.col("forest_mse") < F.col("linear_mse"), FOREST_MODEL).otherwise(trend.LINEAR_MODEL)
    return per_ticker.withColumn("better_model", better)


# Up/down classifiers ---------------------------------------------------------------


def holdout_classifier(
    labelled: DataFrame,
    features: Sequence[str] = PRICE_FEATURES,
    holdout: int = splits.HOLDOUT_ROWS,
    n_trees: int = 100,
    min_samples_split: int = 100,
    seed: int = 1,
    threshold: float | None = None,
    learner: Learner | None = None,
) -> DataFrame:
    """Per ticker, fit on all but the last ``holdout`` complete rows and label those rows.

    ``threshold=None`` gives hard labels (majority of the trees' votes by
    probability); a threshold signals a rise when ``p_up >= threshold``.
    ``learner`` replaces the default forest (see :func:`forest_learner`).
    """
    complete = feats.complete_rows(labelled).select("ticker", "ts", "target", *features)
    split = splits.tail_holdout(complete).withColumn("_test", F.col("split") == "test").drop("split")
    fit = learner or forest_learner(n_trees, min_samples_split, seed)
    return spread_groups(split, "ticker").groupBy("ticker").applyInPandas(
        forest_classifier_group(features, fit, threshold, "_test"), _SIGNAL_WITH_PROB
    )


def walk_forward(
    rows: DataFrame,
    features: Sequence[str],
    version: str,
    start: int = splits.FOLD_START,
    step: int = splits.FOLD_STEP,
    n_trees: int = 100,
    min_samples_split: int = 100,
    seed: int = 1,
    threshold: float | None = None,
    learner: Learner | None = None,
) -> DataFrame:
    """Walk-forward backtest: a fresh model per (ticker, fold), stacked test signals.

    ``rows`` are the modelling rows of each ticker (``ticker, ts, target`` and
    the features).  Each fold trains only on earlier rows, so no prediction
    uses a later row.  ``learner`` replaces the default forest (see
    :func:`forest_learner`).  Returns the signals layout.
    """
    folded = splits.fold_rows(rows.select("ticker", "ts", "target", *features), start, step)
    fit = learner or forest_learner(n_trees, min_samples_split, seed)
    signals = spread_groups(folded, "ticker", "fold").groupBy("ticker", "fold").applyInPandas(
        forest_classifier_group(features, fit, threshold, "is_test"), _SIGNAL_WITH_PROB
    )
    return signals.select("ts", "ticker", "target", "prediction", F.lit(version).alias("version"))


def complete_price_rows(inputs: DataFrame) -> DataFrame:
    return feats.complete_rows(feats.direction_labels(inputs))


def rolling_rows(inputs: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Labelled rows whose rolling features for ``periods`` and next close are all present."""
    labelled = feats.direction_labels(inputs)
    names = feats.rolling_feature_columns(periods)
    rolled = feats.rolling_features(labelled, periods)
    return feats.complete_rows(rolled, ["next_close", *names]).select("ticker", "ts", "target", *names)


def walk_forward_backtest(inputs: DataFrame, **options) -> DataFrame:
    """Version 1.1.1 for every ticker: price features, 100 trees, hard labels."""
    return walk_forward(complete_price_rows(inputs), PRICE_FEATURES, "1.1.1", **options)


def backtest_price_features(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Preset 1.1.1 on the benchmark alone."""
    return walk_forward_backtest(inputs.where(F.col("ticker") == F.lit(benchmark)))


def backtest_rolling_features(
    inputs: DataFrame, benchmark: str = BENCHMARK, start: int = splits.FOLD_START, step: int = splits.FOLD_STEP
) -> DataFrame:
    """Preset 1.1.2 on the benchmark: twelve rolling predictors, 200 trees, threshold 0.6."""
    rows = rolling_rows(inputs.where(F.col("ticker") == F.lit(benchmark)), feats.PERIODS)
    return walk_forward(
        rows, feats.rolling_feature_columns(feats.PERIODS), "1.1.2", start, step,
        n_trees=200, min_samples_split=50, threshold=THRESHOLD,
    )


def backtest_rolling_all_tickers(inputs: DataFrame, periods: Sequence[int] = SHORT_PERIODS) -> DataFrame:
    """The rolling-feature backtest for every ticker with short periods."""
    rows = rolling_rows(inputs, periods)
    return walk_forward(
        rows, feats.rolling_feature_columns(periods), "1.1.2-short",
        n_trees=200, min_samples_split=50, threshold=THRESHOLD,
    )


def next_day_signals(
    inputs: DataFrame, n_trees: int = 200, min_samples_split: int = 50, seed: int = 1, threshold: float = THRESHOLD
) -> DataFrame:
    """Whether each ticker's close will rise after its latest bar: ``ticker, ts, n_train, p_up, prediction``.

    Per ticker, a forest learns from every earlier row with all rolling
    features.  Tickers without such a row, or whose latest bar lacks a feature,
    yield nothing.
    """
    names = feats.rolling_feature_columns()
    rolled = feats.rolling_features(feats.direction_labels(inputs))
    latest = F.col("ts") == F.max("ts").over(splits.whole_ticker())
    rows = feats.complete_rows(rolled.withColumn("_latest", latest), names)
    rows = rows.select("ticker", "ts", "target", "_latest", *names).withColumn(
        "n_train", F.count_if(~F.col("_latest")).over(splits.whole_ticker())
    )
    fit = forest_classifier_group(
        names, forest_learner(n_trees, min_samples_split, seed), threshold, "_latest", carried=["n_train"]
    )
    signals = spread_groups(rows, "ticker").groupBy("ticker").applyInPandas(fit, f"{_SIGNAL_WITH_PROB}, n_train bigint")
    return signals.select("ticker", "ts", "n_train", "p_up", "prediction")


# Signal reports --------------------------------------------------------------------


def prediction_counts(signals: DataFrame) -> DataFrame:
    """Signals per ticker, version and predicted class."""
    return signals.groupBy("ticker", "version", "prediction").agg(F.count(F.lit(1)).alias("n"))


def signal_precision(signals: DataFrame) -> DataFrame:
    """Precision of the rise signals beside the base rate, per ticker and version."""
    predicted = F.col("prediction") == 1
    per = signals.groupBy("ticker", "version").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.col("target").cast("double")).alias("base_rate"),
        F.count_if(predicted).alias("n_predicted"),
        F.count_if(predicted & (F.col("target") == 1)).alias("n_correct"),
    )
    precision = F.coalesce(F.try_divide(F.col("n_correct"), F.col("n_predicted")), F.lit(0.0))
    return per.withColumn("precision", precision.cast("double"))


def signal_accuracy_scorecard(signals: DataFrame, goal: float = ACCURACY_GOAL) -> DataFrame:
    """Share of correct direction signals per ticker and version, against the goal."""
    per = signals.groupBy("ticker", "version").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
    )
    return per.withColumn("meets_goal", F.col("accuracy") >= F.lit(goal))


def signal_returns(signals: DataFrame, labelled: DataFrame) -> DataFrame:
    """What following each signal would have earned, beside holding the ticker.

    ``next_return`` is the close's relative change to the next bar, null when
    the close is 0.  ``hold_growth`` is the product of ``1 + next_return`` over the
    (ticker, version)'s signals so far, ``signal_growth`` the same over predicted
    rises only.  Null returns count in neither; costs are left out.
    """
    bars = labelled.select("ticker", "ts", (F.try_divide("next_close", "close") - 1).alias("next_return"))
    so_far = Window.partitionBy("ticker", "version").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.col("next_return") + 1
    bought = F.when(F.col("prediction") == 1, growth)
    return signals.join(bars, ["ticker", "ts"]).select(
        "ticker", "ts", "version", "target", "prediction", "next_return",
        F.coalesce(F.product(bought).over(so_far), F.lit(1.0)).alias("signal_growth"),
        F.coalesce(F.product(growth).over(so_far), F.lit(1.0)).alias("hold_growth"),
    )


# Jobs over an input folder ---------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_input(tables.price_history(spark, data_dir))


def run_forest_forecast(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Forest price forecasts of every eligible ticker, appended to the forecasts table."""
    rows = forest_forecasts(_inputs(spark, data_dir)).select(*FORECASTS.fieldNames())
    return Warehouse(spark, warehouse).append("forecasts", rows)


def run_forecasts_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Linear and forest forecasts written into one forecasts table, replacing it."""
    rows = forecasts_with_actuals(_inputs(spark, data_dir)).select(*FORECASTS.fieldNames())
    return Warehouse(spark, warehouse).replace("forecasts", rows)


def run_forecast_model_comparison(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Which model forecasts each ticker better, by test-set MSE.

    Forecasts of the same bars are trained once per warehouse and then read from it.
    """
    scored = Warehouse(spark, warehouse).result_for("scored_forecasts", _inputs(spark, data_dir), forecasts_with_actuals)
    return forecast_model_comparison(scored)


def run_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard up/down labels for each ticker's last 200 complete rows."""
    labelled = feats.direction_labels(_inputs(spark, data_dir))
    return holdout_classifier(labelled).select("ticker", "ts", "target", "prediction")


def run_direction_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a rise and the thresholded signal for each ticker's last 200 rows."""
    labelled = feats.direction_labels(_inputs(spark, data_dir))
    return holdout_classifier(labelled, threshold=THRESHOLD).select(
        "ticker", "ts", "target", "p_up", "prediction"
    )


def run_walk_forward_backtest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Walk-forward signals of every eligible ticker, appended to the signals table."""
    rows = walk_forward_backtest(_inputs(spark, data_dir)).select(*SIGNALS.fieldNames())
    return Warehouse(spark, warehouse).append("signals", rows)


def run_backtest_price_features(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Preset 1.1.1 on the benchmark, appended to the signals table."""
    rows = backtest_price_features(_inputs(spark, data_dir)).select(*SIGNALS.fieldNames())
    return Warehouse(spark, warehouse).append("signals", rows)


def run_backtest_rolling_features(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Preset 1.1.2 on the benchmark, appended to the signals table."""
    rows = backtest_rolling_features(_inputs(spark, data_dir)).select(*SIGNALS.fieldNames())
    return Warehouse(spark, warehouse).append("signals", rows)


def run_backtest_rolling_all_tickers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Short-period rolling backtest of every eligible ticker, appended to the signals table."""
    rows = backtest_rolling_all_tickers(_inputs(spark, data_dir)).select(*SIGNALS.fieldNames())
    return Warehouse(spark, warehouse).append("signals", rows)


def run_next_day_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal of every eligible ticker for the trading day after its latest bar."""
    return next_day_signals(_inputs(spark, data_dir))


def _backtest_signals(spark: SparkSession, data_dir: str, warehouse: str | None) -> DataFrame:
    """Signals of the reported backtests, trained once per warehouse for the same bars."""

    def train(inputs: DataFrame) -> DataFrame:
        return walk_forward_backtest(inputs).unionByName(backtest_rolling_features(inputs))

    return Warehouse(spark, warehouse).result_for("backtest_signals", _inputs(spark, data_dir), train)


def run_prediction_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Predicted rises and non-rises per ticker and backtest version."""
    return prediction_counts(_backtest_signals(spark, data_dir, warehouse))


def run_signal_precision(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Precision of the backtest signals per ticker and version."""
    return signal_precision(_backtest_signals(spark, data_dir, warehouse))


def run_signal_accuracy_scorecard(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Whether each backtest's signals reach the accuracy goal."""
    return signal_accuracy_scorecard(_backtest_signals(spark, data_dir, warehouse))


def run_signal_returns(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Growth from acting on the backtest signals, day by day, beside holding each ticker."""
    return signal_returns(_backtest_signals(spark, data_dir, warehouse), feats.direction_labels(_inputs(spark, data_dir)))
