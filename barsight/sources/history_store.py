"""The stored bar history: an immutable base plus the loads of one table.

The base is any table of bars, or the path of one (for example the history
written by an earlier system).  Every job that changes the history writes to one table: an
incremental load appends bars after each ticker's mark, a merge or a reload
replaces the tickers' buckets it changes.  Later jobs read the base without
replaced tickers, the table's current rows, and newer bars of the continuous
load, so loads, merges and reloads may follow each other in any order and be run
again: each finds what the earlier ones left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.operators.history import new_bars, replace_tickers, revised_tickers, upsert
from barsight.schemas import HISTORY_COLUMNS, HISTORY_LOG, PRICE_HISTORY
from barsight.session import checkpoint_dir
from barsight.sources.storage import (
    append_rows,
    bucket_count,
    bucket_of,
    has_loads,
    read_appended,
    read_over,
    replace_buckets,
    table_exists,
    table_path,
)
from barsight.sources.vendor import latest_fetch_order, latest_per_key


def streamed_path(root: str) -> str:
    """Where the continuous load keeps its bars under a warehouse folder."""
    return table_path(root, "history_load_log")


def read_streamed(spark: SparkSession, path: str) -> DataFrame:
    """The bars of the continuous load: one row per (ticker, ts), from the latest fetch."""
    log = read_appended(spark, path, HISTORY_LOG)
    return latest_per_key(log, ["ticker", "ts"], latest_fetch_order()).select(*HISTORY_COLUMNS)


def read_stored(
    spark: SparkSession, base: DataFrame | str | None, appends: str | None, streamed: str | None = None
) -> DataFrame | None:
    """The stored history (base, loads and streamed bars), or None when none exists."""
    if isinstance(base, str):
        base = spark.read.schema(PRICE_HISTORY).parquet(base) if table_exists(spark, base) else None
    stored = read_over(base, spark, appends, PRICE_HISTORY) if appends else base
    if streamed and has_loads(spark, streamed):
        # Bars that a merge or a reload has taken over are no newer than the stored ones.
        newer = new_bars(read_streamed(spark, streamed), stored)
        stored = stored.unionByName(newer) if stored is not None else newer
    return stored.select(*HISTORY_COLUMNS) if stored is not None else None


def load_increment(
    spark: SparkSession,
    incoming: DataFrame,
    base: DataFrame | str | None,
    appends: str,
    load_id: str | None = None,
    streamed: str | None = None,
) -> DataFrame:
    """Append the incoming bars newer than each ticker's mark; return the appended rows.

    Creates the appended table when the stored history does not exist yet, in
    which case every incoming bar is appended.
    """
    stored = read_stored(spark, base, appends, streamed)
    rows = new_bars(incoming, stored)
    return append_rows(rows, appends, load_id)


def merge(spark: SparkSession, incoming: DataFrame, base: DataFrame | str | None, table: str, streamed: str | None = None) -> DataFrame:
    """Merge ``incoming`` into the history, its values winning; return the whole new history."""
    stored = read_stored(spark, base, table, streamed)
    merged = incoming.select(*HISTORY_COLUMNS) if stored is None else upsert(stored, incoming)
    replace_buckets(merged, table, "ticker")
    return read_appended(spark, table, PRICE_HISTORY)


def reload_revised(spark: SparkSession, incoming: DataFrame, base: DataFrame | str | None, table: str, streamed: str | None = None) -> DataFrame:
    """Replace the history of every ticker the vendor has revised; return the new rows of those tickers.

    Only the buckets of revised tickers are written again; without a revised
    ticker nothing is.
    """
    stored = read_stored(spark, base, table, streamed)
    if stored is None:
        return incoming.select(*HISTORY_COLUMNS).limit(0)
    checkpoint_dir(spark)
    revised = revised_tickers(stored, incoming).checkpoint()
    bucket = bucket_of("ticker", bucket_count(spark, table))
    changed = [r.bucket for r in revised.select(bucket.alias("bucket")).distinct().collect()]
    new_rows, kept_rows = replace_tickers(stored, incoming, revised)
    if changed:
        replace_buckets(kept_rows.where(bucket.isin(changed)).unionByName(new_rows), table, "ticker", changed)
        return read_appended(spark, table, PRICE_HISTORY).join(revised, "ticker", "left_semi")
    return new_rows
