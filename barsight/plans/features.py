"""Labels, rolling predictors and positional splits as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.operators import features, splits
from barsight.operators.universe import model_input
from barsight.sources import tables


def labelled_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.direction_labels(model_input(tables.price_history(spark, data_dir)))


def class_balance(rows: DataFrame, start: int = splits.FOLD_START, step: int = splits.FOLD_STEP) -> DataFrame:
    """Share of each actual class among a ticker's walk-forward test rows."""
    pos = splits.positions(rows.select("ticker", "ts", "target"))
    tested = pos.where(F.col("r") >= start)
    counts = tested.groupBy("ticker", "target").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("ticker"))
    return counts.select("ticker", "target", "n", (F.col("n") / total).alias("share"))


def run_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next close and next-day rise label of every modelled bar."""
    return labelled_input(spark, data_dir)


def run_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean close and volume over 2, 5, 60 and 250 rows."""
    return features.rolling_means(model_input(tables.price_history(spark, data_dir)))


def run_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve rolling predictors per bar."""
    feats = features.rolling_features(labelled_input(spark, data_dir))
    return feats.select("ticker", "ts", "target", *features.rolling_feature_columns())


def run_tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 200 complete rows of each ticker as test, the rest as train."""
    complete = features.complete_rows(labelled_input(spark, data_dir))
    return splits.tail_holdout(complete.select("ticker", "ts")).select("ticker", "ts", "split")


def run_walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds per ticker with their sizes and date ranges."""
    complete = features.complete_rows(labelled_input(spark, data_dir))
    return splits.walk_forward_folds(complete.select("ticker", "ts"))


def run_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rate of rises among each ticker's walk-forward test rows."""
    return class_balance(features.complete_rows(labelled_input(spark, data_dir)))
