"""The modelling universe: clean bars, eligible tickers and the model input.

``bars`` are stored rows with a close, one per (ticker, ts).  A ticker is
*eligible* when it has at least ``min_rows`` bars since ``count_since`` and its
last bar is on or after ``active_since``.  The *model input* is every bar of an
eligible ticker from 1 January of the start year on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.functions.columns import to_datetime, ts_literal, year_start
from barsight.operators.joins import MAX_BROADCAST_TICKERS, broadcast_if_small, key_partitions
from barsight.schemas import BAR_COLUMNS, PRICE_COLUMNS

COUNT_SINCE = "2010-01-01"
MIN_ROWS = 2500
ACTIVE_SINCE = "2024-01-10"
START = "2012-01-01"
BENCHMARK = "QQQ"

Moment = str | dt.datetime | dt.date


def clean_bars(
    history: DataFrame, since: Moment | None = None, by_ticker: bool = False
) -> DataFrame:
    """Stored rows with a non-null close, one row per (ticker, ts).

    Repeated loads of a bar collapse to one row.  The dedup is keyed on
    (ticker, ts), so the copies of one very large or often reloaded ticker
    spread over many tasks by day, and it aggregates partially before its
    shuffle.  ``by_ticker=True`` then hash-partitions the deduped bars by
    ticker (into :func:`key_partitions` partitions): after the dedup a ticker
    holds at most one row per trading day, and the per-ticker windows,
    aggregates and grouped stages that follow reuse that partitioning.
    ``since`` is pushed to the Parquet scan as a filter on ``ts``.
    """
    rows = history.where(F.col("close").isNotNull())
    if since is not None:
        rows = rows.where(F.col("ts") >= ts_literal(since))
    # Repeats are exact copies; if copies ever differ, ``first`` takes every
    # column from the same row within each partial aggregate.
    bars = rows.groupBy("ticker", "ts").agg(
        *[F.first(c).alias(c) for c in [*PRICE_COLUMNS, "volume"]]
    ).select(*BAR_COLUMNS)
    if by_ticker:
        bars = bars.repartition(key_partitions(bars.sparkSession), "ticker")
    return bars


def eligibility(
    bars: DataFrame,
    count_since: Moment = COUNT_SINCE,
    min_rows: int = MIN_ROWS,
    active_since: Moment = ACTIVE_SINCE,
) -> DataFrame:
    """Eligible tickers with ``n_rows`` (bars since ``count_since``) and ``last_ts``."""
    return (
        bars.groupBy("ticker")
        .agg(
            F.count_if(F.col("ts") >= ts_literal(count_since)).alias("n_rows"),
            F.max("ts").alias("last_ts"),
        )
        .where((F.col("n_rows") >= F.lit(min_rows)) & (F.col("last_ts") >= ts_literal(active_since)))
    )


def _scan_floor(count_since: Moment, active_since: Moment, start: Moment | None) -> dt.datetime:
    """Earliest ts any eligibility or output rule looks at.

    Eligibility only needs bars since ``count_since`` and whether one bar is on
    or after ``active_since``; for an eligible ticker its last bar is therefore
    in range too.  Filtering the scan at this floor prunes row groups early.
    """
    floors = [to_datetime(count_since), to_datetime(active_since)]
    if start is not None:
        floors.append(year_start(start))
    return min(floors)


def eligible_tickers(
    history: DataFrame,
    count_since: Moment = COUNT_SINCE,
    min_rows: int = MIN_ROWS,
    active_since: Moment = ACTIVE_SINCE,
) -> DataFrame:
    """One row per eligible ticker: ``ticker, n_rows, last_ts``."""
    floor = _scan_floor(count_since, active_since, None)
    bars = clean_bars(history, floor).select("ticker", "ts")
    return eligibility(bars, count_since, min_rows, active_since)


def model_input(
    history: DataFrame,
    count_since: Moment = COUNT_SINCE,
    min_rows: int = MIN_ROWS,
    active_since: Moment = ACTIVE_SINCE,
    start: Moment | None = START,
    by_ticker: bool = True,
) -> DataFrame:
    """Bars of eligible tickers from 1 January of ``start``'s year on.

    ``start=None`` keeps every bar of an eligible ticker (no start-year cut).
    The eligible set (one row per ticker) is materialised and broadcast when its
    size allows, so the bar side is filtered before any shuffle.  With
    ``by_ticker`` (the default, for the per-ticker windows most analyses run)
    the deduped output is hash-partitioned by ticker; ``by_ticker=False``
    leaves it partitioned by (ticker, ts) for consumers that only aggregate,
    so a very large ticker still spreads over many tasks (see
    :func:`clean_bars`).
    """
    floor = _scan_floor(count_since, active_since, start)
    columns = history.select(*BAR_COLUMNS)
    eligible = broadcast_if_small(
        eligibility(clean_bars(columns, floor).select("ticker", "ts"), count_since, min_rows, active_since)
        .select("ticker"),
        MAX_BROADCAST_TICKERS,
    )
    floor = None if start is None else year_start(start)
    kept = columns.join(eligible, "ticker", "left_semi")
    return clean_bars(kept, floor, by_ticker)


def benchmark_rows(inputs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The benchmark's rows of a bar frame (a filter pushed to the scan)."""
    return inputs.where(F.col("ticker") == F.lit(benchmark))


def date_bounds(history: DataFrame, start: Moment = START) -> DataFrame:
    """Earliest and latest stored ts on or after ``start``; one row, NULLs when none."""
    return history.where(F.col("ts") >= ts_literal(start)).agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )


def rows_per_year(inputs: DataFrame) -> DataFrame:
    """Row count per calendar year plus a total row whose year is NULL.

    The total is summed from the per-year counts (a table of one row per year),
    so the input is aggregated once; a global aggregate always yields its row,
    which gives the total 0 for empty input.
    """
    per_year = inputs.groupBy(F.year("ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = per_year.agg(
        F.lit(None).cast("int").alias("year"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
    return per_year.unionByName(total)
