"""Every batch job of the package by name, and a command line to run one.

    python -m barsight.jobs coefficient_refresh /data/market --show 20

Each job is a function of ``(spark, data_dir)`` that reads the input tables
under ``data_dir`` and returns its result as a DataFrame; jobs that maintain a
table also write it (under a fresh folder of the checkpoint directory unless
``warehouse=`` or ``--warehouse`` names one).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsight.plans import arima, correlation, features, industry, ingest, models, pooled, refresh, trend, universe
from barsight.sources import vendor_files

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "coefficient_refresh": correlation.run_coefficient_refresh,
    "return_correlation": correlation.run_return_correlation,
    "yearly_index_correlation": correlation.run_yearly_index_correlation,
    "index_beta": correlation.run_index_beta,
    "rolling_beta": correlation.run_rolling_beta,
    "rolling_correlation": correlation.run_rolling_correlation,
    "correlation_ranking": correlation.run_correlation_ranking,
    "correlation_significance": correlation.run_correlation_significance,
    "trend_fit": trend.run_trend_fit,
    "trend_forecast": trend.run_trend_forecast,
    "trend_versions": trend.run_trend_versions,
    "actual_vs_predicted": trend.run_actual_vs_predicted,
    "forecast_mse": trend.run_forecast_mse,
    "forecast_r2": trend.run_forecast_r2,
    "forecast_accuracy_scorecard": trend.run_forecast_accuracy_scorecard,
    "version_comparison": trend.run_version_comparison,
    "model_input": universe.run_model_input,
    "eligible_tickers": universe.run_eligible_tickers,
    "date_bounds": universe.run_date_bounds,
    "rows_per_year": universe.run_rows_per_year,
    "direction_labels": features.run_direction_labels,
    "rolling_means": features.run_rolling_means,
    "rolling_features": features.run_rolling_features,
    "tail_holdout": features.run_tail_holdout,
    "walk_forward_folds": features.run_walk_forward_folds,
    "class_balance": features.run_class_balance,
    "market_refresh": refresh.run_market_refresh,
    "listing_refresh": ingest.run_listing_refresh,
    "industry_refresh": ingest.run_industry_refresh,
    "history_ingest": ingest.run_history_ingest,
    "vendor_file_load": vendor_files.load_vendor_files,
    "history_load": ingest.run_history_load,
    "ingest_status": ingest.run_ingest_status,
    "run_summary": ingest.run_run_summary,
    "high_water_marks": ingest.run_high_water_marks,
    "latest_bar": ingest.run_latest_bar,
    "change_check": ingest.run_change_check,
    "history_upsert": ingest.run_history_upsert,
    "revised_bars": ingest.run_revised_bars,
    "revised_history_replace": ingest.run_revised_history_replace,
    "bar_quality_report": ingest.run_bar_quality_report,
    "missing_sessions": ingest.run_missing_sessions,
    "listing_coverage": ingest.run_listing_coverage,
    "daily_mean_close": ingest.run_daily_mean_close,
    "industry_correlation": industry.run_industry_correlation,
    "sector_correlation": industry.run_sector_correlation,
    "industry_daily_returns": industry.run_industry_daily_returns,
    "sector_daily_returns": industry.run_sector_daily_returns,
    "price_stability": industry.run_price_stability,
    "approx_return_quantiles": industry.run_approx_return_quantiles,
    "max_drawdown": industry.run_max_drawdown,
    "forest_forecast": models.run_forest_forecast,
    "arima_forecast": arima.run_arima_forecast,
    "forecasts_refresh": models.run_forecasts_refresh,
    "forecast_model_comparison": models.run_forecast_model_comparison,
    "direction_classifier": models.run_direction_classifier,
    "direction_probability": models.run_direction_probability,
    "walk_forward_backtest": models.run_walk_forward_backtest,
    "backtest_price_features": models.run_backtest_price_features,
    "backtest_rolling_features": models.run_backtest_rolling_features,
    "backtest_rolling_all_tickers": models.run_backtest_rolling_all_tickers,
    "pooled_direction_signals": pooled.run_pooled_direction_signals,
    "prediction_counts": models.run_prediction_counts,
    "signal_precision": models.run_signal_precision,
    "signal_accuracy_scorecard": models.run_signal_accuracy_scorecard,
    "signal_returns": models.run_signal_returns,
    "next_day_signals": models.run_next_day_signals,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one barsight job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--warehouse", help="folder of the tables that jobs keep, for this run and later ones")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], {}
    if args.warehouse:
        if "warehouse" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no table, so it takes no --warehouse")
        options["warehouse"] = args.warehouse

    from barsight.session import build_session

    spark = build_session()
    try:
        result = job(spark, args.data_dir, **options)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        if args.show:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
