"""The whole market run: load what was fetched, relate it to the benchmark and forecast it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.models.grouped import FOREST_MODEL
from barsight.operators.universe import model_input
from barsight.plans import trend
from barsight.plans.correlation import close_correlation
from barsight.plans.ingest import run_history_load
from barsight.plans.models import forecasts_with_actuals
from barsight.schemas import FORECASTS
from barsight.session import checkpoint_dir
from barsight.sources import listing, tables
from barsight.sources.warehouse import Warehouse


def forecast_accuracy(forecasts: DataFrame, inputs: DataFrame) -> DataFrame:
    """``ticker, linear_accuracy, forest_accuracy`` of stored forecasts against the bars they foretold."""
    actual = inputs.select("ticker", "ts", F.col("close").alias("actual_close"))
    scores = trend.forecast_accuracy_scorecard(trend.actual_vs_predicted(forecasts.join(actual, ["ticker", "ts"])))
    by_model = [
        F.max(F.when(F.col("model") == model, F.col("accuracy"))).alias(name)
        for model, name in ((trend.LINEAR_MODEL, "linear_accuracy"), (FOREST_MODEL, "forest_accuracy"))
    ]
    return scores.groupBy("ticker").agg(*by_model)


def run_market_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Take in new listings, bars and profiles, then report per eligible ticker on the updated history.

    Each step reads what the earlier ones wrote.  The warehouse keeps the tables
    ``listing``, ``price_history``, ``industries``, ``coefficients`` and ``forecasts``; a
    later run over the same warehouse goes on from there, and appends no bars when
    nothing new was fetched.
    """
    house = Warehouse(spark, warehouse)
    listed = house.replace("listing", listing.listing_refresh(tables.symbol_directory(spark, data_dir)))
    loaded = run_history_load(spark, data_dir, house.root)
    industries = house.replace("industries", listing.industry_refresh(listed, tables.company_profiles(spark, data_dir)))

    # Four steps read these bars, so they are picked from the history once.
    checkpoint_dir(spark)
    inputs = model_input(house.read("price_history")).checkpoint()
    coefficients = house.append("coefficients", close_correlation(inputs))
    forecasts = house.replace("forecasts", forecasts_with_actuals(inputs).select(*FORECASTS.fieldNames()))

    per_ticker = inputs.groupBy("ticker").agg(F.count("*").alias("n_bars"), F.max("ts").alias("last_ts"))
    report = (
        per_ticker.join(industries.withColumnRenamed("symbol", "ticker"), "ticker", "left")
        .join(loaded.groupBy("ticker").agg(F.count("*").alias("new_bars")), "ticker", "left")
        .join(coefficients.select("ticker", "correlation"), "ticker", "left")
        .join(forecast_accuracy(forecasts, inputs), "ticker", "left")
    )
    return report.select(
        "ticker",
        "industry",
        "n_bars",
        F.coalesce("new_bars", F.lit(0)).alias("new_bars"),
        "last_ts",
        "correlation",
        "linear_accuracy",
        "forest_accuracy",
    )
