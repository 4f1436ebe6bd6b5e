"""Vendor bar fetches: parse, validate and reduce them to canonical bars.

A vendor file holds a ticker's whole history as of the fetch, so the same
(ticker, day) arrives again with every later fetch, and the benchmark is
fetched in every run.  Reduction to one row per (ticker, ts) is keyed on both
columns, so a ticker that dominates the fetches still spreads over many tasks,
and the keep-the-latest step runs as a partial top-1 before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.columns import is_missing, nan_to_null, vendor_timestamp
from barsight.schemas import ACTION_COLUMNS, HISTORY_COLUMNS, PRICE_COLUMNS, VENDOR_BARS

DOUBLE_COLUMNS = [*PRICE_COLUMNS, *ACTION_COLUMNS]


def parsed_bars(raw: DataFrame) -> DataFrame:
    """Vendor rows with stored column names, ``ts`` parsed and NaN turned into NULL.

    Keeps ``run_id`` and ``fetched_at``; ``ts`` is NULL where the date does not parse.
    """
    return raw.select(
        F.col("symbol").alias("ticker"),
        vendor_timestamp("bar_date").alias("ts"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        *[nan_to_null(c).alias(c) for c in ACTION_COLUMNS],
        "run_id",
        "fetched_at",
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated rows of a hot key are cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_fetch_order() -> list[Column]:
    """Order that puts a key's latest fetch first; value columns only break exact ties."""
    return [
        F.col("fetched_at").desc(),
        F.col("run_id").desc(),
        *[F.col(c).desc_nulls_last() for c in [*PRICE_COLUMNS, "volume"]],
    ]


def history_ingest(raw: DataFrame) -> DataFrame:
    """Canonical bars from vendor rows: one row per (ticker, ts) from the latest fetch.

    Rows whose date is null, empty or not a valid date-time with offset are
    dropped; no other validation happens here.
    """
    valid = parsed_bars(raw).where(F.col("ts").isNotNull())
    latest = latest_per_key(valid, ["ticker", "ts"], latest_fetch_order())
    return latest.select(*HISTORY_COLUMNS)


def defect_flags(raw: DataFrame) -> DataFrame:
    """Adds ``bad_date``, ``null_price``, ``bad_range`` and ``bad_volume`` to vendor rows.

    The last three apply only to rows whose date parses.
    """
    prices = [F.col(c) for c in PRICE_COLUMNS]
    open_, high, low, close = prices
    valid_date = vendor_timestamp("bar_date").isNotNull()
    any_missing = F.lit(False)
    for p in prices:
        any_missing = any_missing | is_missing(p)
    out_of_range = (
        (high < low)
        | (open_ < low) | (open_ > high)
        | (close < low) | (close > high)
        | (open_ <= 0) | (high <= 0) | (low <= 0) | (close <= 0)
    )
    return raw.select(
        "*",
        (~valid_date).alias("bad_date"),
        (valid_date & any_missing).alias("null_price"),
        (valid_date & ~any_missing & out_of_range).alias("bad_range"),
        (valid_date & (F.col("volume").isNull() | (F.col("volume") < 0))).alias("bad_volume"),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Vendor rows with any defect, unchanged."""
    flagged = defect_flags(raw)
    bad = F.col("bad_date") | F.col("null_price") | F.col("bad_range") | F.col("bad_volume")
    return flagged.where(bad).select(*VENDOR_BARS.fieldNames())


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per symbol: rows, and counts of each defect and of exact repeats.

    Identical rows are grouped first (NULL equals NULL and NaN equals NaN in
    grouping keys), so every flag is computed once per distinct row and
    weighted by its copies, and repeats are the copies beyond the first.
    """
    distinct = raw.groupBy(*VENDOR_BARS.fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = defect_flags(distinct)
    copies = F.col("_copies")

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), copies).otherwise(0)).cast("bigint").alias(flag)

    return flagged.groupBy("symbol").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        weighted("bad_date"),
        weighted("null_price"),
        weighted("bad_range"),
        weighted("bad_volume"),
        F.sum(copies - 1).cast("bigint").alias("repeated"),
    )
