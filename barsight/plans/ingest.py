"""Ingest and upkeep jobs: listing, industries, vendor bars and the stored history.

Each ``run_*`` function reads the input tables of one folder, does its work as
one Spark plan and, where the job maintains a table, writes it under
``warehouse`` (a fresh folder under the checkpoint directory by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.operators import history
from barsight.sources import fetch_log, history_store, listing, tables, vendor
from barsight.sources.warehouse import Warehouse


def _incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.history_ingest(tables.vendor_bars(spark, data_dir))


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.listing_refresh(tables.symbol_directory(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, warehouse: str | None) -> tuple[DataFrame | None, str, str]:
    """The parts of the stored history: the input table, the jobs' own table and the continuous load."""
    house = Warehouse(spark, warehouse)
    base = house.continue_from("price_history", data_dir)
    return base, house.path("price_history"), history_store.streamed_path(house.root)


def run_listing_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the symbol directory into the listing table, replacing it."""
    return Warehouse(spark, warehouse).replace("listing", _listing(spark, data_dir))


def run_industry_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Industry of every listed symbol from its latest profile, replacing the industries table."""
    rows = listing.industry_refresh(_listing(spark, data_dir), tables.company_profiles(spark, data_dir))
    return Warehouse(spark, warehouse).replace("industries", rows)


def run_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical bars from the fetched vendor files."""
    return _incoming(spark, data_dir)


def run_history_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Incremental load of the fetched bars into the stored history; returns the appended rows."""
    base, table, streamed = _stored(spark, data_dir, warehouse)
    return history_store.load_increment(spark, _incoming(spark, data_dir), base, table, streamed=streamed)


def run_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured, empty or failed, per symbol and fetch run."""
    return fetch_log.ingest_status(tables.fetch_attempts(spark, data_dir), tables.vendor_bars(spark, data_dir))


def run_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: symbols by status, bars and attempt times."""
    status = fetch_log.ingest_status(
        tables.fetch_attempts(spark, data_dir), tables.vendor_bars(spark, data_dir), keep_times=True
    )
    return fetch_log.run_summary(status)


def run_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored timestamp and row count per ticker."""
    return history.high_water_marks(tables.price_history(spark, data_dir))


def run_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole latest stored row of each ticker."""
    return history.latest_bar(tables.price_history(spark, data_dir))


def run_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each fetched ticker brings bars newer than the stored ones."""
    return history.change_check(_incoming(spark, data_dir), tables.price_history(spark, data_dir))


def run_history_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge fetched bars into the history (vendor values win); returns the new history."""
    return history_store.merge(spark, _incoming(spark, data_dir), *_stored(spark, data_dir, warehouse))


def run_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars the vendor now reports with other values."""
    return history.revised_bars(tables.price_history(spark, data_dir), _incoming(spark, data_dir))


def run_revised_history_replace(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reload every revised ticker from the vendor bars; returns the reloaded rows."""
    return history_store.reload_revised(spark, _incoming(spark, data_dir), *_stored(spark, data_dir, warehouse))


def run_bar_quality_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Defect counts per symbol; defective rows are written to the quarantine table."""
    raw = tables.vendor_bars(spark, data_dir)
    Warehouse(spark, warehouse).replace("vendor_bars_quarantine", vendor.quarantine_rows(raw))
    return vendor.bar_quality_report(raw)


def run_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark trading days each ticker lacks inside its own date span."""
    return history.missing_sessions(tables.price_history(spark, data_dir))


def run_listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols without bars and stored tickers no longer listed."""
    return history.listing_coverage(_listing(spark, data_dir), tables.price_history(spark, data_dir))


def run_daily_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per ticker and day over all stored rows."""
    return history.daily_mean_close(tables.price_history(spark, data_dir))
