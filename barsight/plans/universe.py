"""The modelling universe as queries: eligible tickers, model input and its load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.operators import universe
from barsight.sources import tables


def run_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars of eligible tickers from the start year on: what every model reads."""
    return universe.model_input(tables.price_history(spark, data_dir), by_ticker=False)


def run_eligible_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with a long and current history, with their bar count and last bar."""
    return universe.eligible_tickers(tables.price_history(spark, data_dir))


def run_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest stored timestamp on or after the modelling start date."""
    return universe.date_bounds(tables.price_history(spark, data_dir))


def run_rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input rows per calendar year and in total."""
    bars = universe.model_input(tables.price_history(spark, data_dir), by_ticker=False)
    return universe.rows_per_year(bars)
