"""Maintenance of the stored bar history: marks, deltas, merges and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.operators.joins import (
    MAX_BROADCAST_DAYS,
    MAX_BROADCAST_TICKERS,
    broadcast_if_small,
)
from barsight.operators.universe import BENCHMARK, clean_bars
from barsight.schemas import BAR_COLUMNS, HISTORY_COLUMNS
from barsight.sources.vendor import latest_per_key

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def high_water_marks(stored: DataFrame) -> DataFrame:
    """``ticker, last_ts, n_rows`` over all stored rows, repeats and null prices included."""
    return stored.groupBy("ticker").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_rows")
    )


def latest_bar(stored: DataFrame) -> DataFrame:
    """The whole latest stored row of each ticker (exactly one per ticker)."""
    order = [F.col("ts").desc(), *[F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]]
    return latest_per_key(stored.select(*HISTORY_COLUMNS), ["ticker"], order)


def change_check(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Per incoming ticker: stored and incoming last ts, and whether they differ."""
    inc = incoming.groupBy("ticker").agg(F.max("ts").alias("incoming_last"))
    marks = stored.groupBy("ticker").agg(F.max("ts").alias("stored_last"))
    joined = inc.join(marks, "ticker", "left")
    changed = F.col("stored_last").isNull() | (F.col("stored_last") != F.col("incoming_last"))
    return joined.select("ticker", "stored_last", "incoming_last", changed.alias("changed"))


def new_bars(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Incoming bars after their ticker's stored high-water mark, and all bars of new tickers.

    Late bars at or before the mark, and revised values of stored days, are not
    appended.  The marks table has one row per ticker and is broadcast when its
    size allows, so the incoming side is filtered without a shuffle.
    """
    rows = incoming.select(*HISTORY_COLUMNS)
    if stored is None:
        return rows
    marks = broadcast_if_small(
        stored.groupBy("ticker").agg(F.max("ts").alias("_mark")), MAX_BROADCAST_TICKERS
    )
    joined = rows.join(marks, "ticker", "left")
    keep = F.col("_mark").isNull() | (F.col("ts") > F.col("_mark"))
    return joined.where(keep).select(*HISTORY_COLUMNS)


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The merged history: incoming values win for a (ticker, ts); other stored rows stay once.

    Both sides are stacked with a priority and reduced with one keyed top-1,
    a single shuffle on (ticker, ts) instead of an anti-join plus a union.
    """
    tagged = stored.select(*HISTORY_COLUMNS, F.lit(1).alias("_side")).unionByName(
        incoming.select(*HISTORY_COLUMNS, F.lit(0).alias("_side"))
    )
    order = [F.col("_side").asc(), *[F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]]
    return latest_per_key(tagged, ["ticker", "ts"], order).select(*HISTORY_COLUMNS)


def revised_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored bars whose values the vendor now reports differently.

    Compares open, high, low, close and volume; NULL against a value is a
    difference, two NULLs are equal.  ``close_ratio`` is stored over incoming close.
    """
    old = clean_bars(stored.select(*BAR_COLUMNS)).select(
        "ticker", "ts", *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS]
    )
    new = incoming.where(F.col("close").isNotNull()).select(
        "ticker", "ts", *[F.col(c).alias(f"i_{c}") for c in VALUE_COLUMNS]
    )
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"i_{c}"))
    return old.join(new, ["ticker", "ts"]).where(differs).select(
        "ticker",
        "ts",
        F.col("s_close").alias("stored_close"),
        F.col("i_close").alias("incoming_close"),
        F.try_divide(F.col("s_close"), F.col("i_close")).alias("close_ratio"),
    )


def revised_tickers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct tickers with at least one revised bar."""
    return revised_bars(stored, incoming).select("ticker").distinct()


def replace_tickers(stored: DataFrame, incoming: DataFrame, tickers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new_rows, kept_rows)`` for a full reload of ``tickers``.

    ``new_rows`` are their incoming bars; ``kept_rows`` are the stored rows of all
    other tickers, exactly as stored.
    """
    chosen = broadcast_if_small(tickers, MAX_BROADCAST_TICKERS)
    new_rows = incoming.select(*HISTORY_COLUMNS).join(chosen, "ticker", "left_semi")
    kept_rows = stored.select(*HISTORY_COLUMNS).join(chosen, "ticker", "left_anti")
    return new_rows, kept_rows


def daily_mean_close(stored: DataFrame) -> DataFrame:
    """Mean of the non-null closes per (ticker, ts), repeated rows each counted."""
    return (
        stored.where(F.col("close").isNotNull())
        .groupBy("ticker", "ts")
        .agg(F.avg("close").alias("mean_close"))
    )


def missing_sessions(stored: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Calendar days inside each ticker's span on which it has no bar with a close.

    The calendar is the benchmark's days.  Spans meet the calendar through an
    equi-join on the year (each span is exploded into the years it touches,
    each year holds at most a few hundred sessions), then a range filter, so
    no ticker is compared with the whole calendar.
    """
    with_close = stored.where(F.col("close").isNotNull()).select("ticker", "ts")
    calendar = broadcast_if_small(
        with_close.where(F.col("ticker") == F.lit(benchmark))
        .select("ts")
        .distinct()
        .withColumn("year", F.year("ts")),
        MAX_BROADCAST_DAYS,
    )
    spans = (
        with_close.where(F.col("ticker") != F.lit(benchmark))
        .groupBy("ticker")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("year", F.explode(F.sequence(F.year("first_ts"), F.year("last_ts"))))
    )
    expected = spans.join(calendar, "year").where(
        (F.col("ts") >= F.col("first_ts")) & (F.col("ts") <= F.col("last_ts"))
    )
    return expected.select("ticker", "ts").join(with_close, ["ticker", "ts"], "left_anti")


def stored_coverage(stored: DataFrame) -> DataFrame:
    """``ticker, first_ts, last_ts`` over all stored rows."""
    return stored.groupBy("ticker").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def listing_coverage(listing: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed symbols and stored tickers side by side (a full outer join on the symbol)."""
    listed = listing.select("symbol", "test_issue", F.lit(True).alias("_listed"))
    kept = stored_coverage(stored).select(
        F.col("ticker").alias("symbol"), "first_ts", "last_ts", F.lit(True).alias("_stored")
    )
    both = listed.join(kept, "symbol", "full")
    return both.select(
        "symbol",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
        "test_issue",
        "first_ts",
        "last_ts",
    )
