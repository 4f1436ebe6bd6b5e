"""Per-ticker labels and rolling predictors over row-count windows.

Every expression here shares one window specification, ``partitionBy(ticker)
.orderBy(ts)``, so Spark shuffles the bars once by ticker, sorts each ticker's
rows once, and evaluates all frames (leads, rolling means, trailing sums) in
that single pass.  Frames count rows, not calendar days.  A ticker's series is
bounded by its trading days, so one window partition always stays small even
when one ticker holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = (2, 5, 60, 250)


def by_ticker():
    """The shared window: each ticker's rows in ts order."""
    return Window.partitionBy("ticker").orderBy("ts")


def direction_labels(inputs: DataFrame) -> DataFrame:
    """Adds ``next_close`` (the ticker's next row) and ``target`` (1 if it is higher).

    The last row has a NULL ``next_close`` and target 0, as do equal closes.
    """
    next_close = F.lead("close").over(by_ticker())
    return inputs.select(
        "ticker", "ts", "open", "high", "low", "close", "volume",
        next_close.alias("next_close"),
    ).withColumn(
        "target", F.when(F.col("next_close") > F.col("close"), 1).otherwise(0).cast("int")
    )


def with_running_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``_sum_c`` and ``_cnt_c``: running sum and count of present ``c`` per ticker.

    Rolling statistics are then differences of running totals ``p`` rows apart
    (:func:`rolling_mean`, :func:`trailing_sum`), which costs O(1) per row,
    where a bounded ``p``-row frame would re-aggregate all ``p`` rows each time.
    """
    upto = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    for c in columns:
        # A NaN counts as missing, so it voids only the windows that hold it
        # instead of every later running difference.
        value = F.when(~F.isnan(c), F.col(c))
        cols += [F.sum(value).over(upto).alias(f"_sum_{c}"), F.count(value).over(upto).alias(f"_cnt_{c}")]
    return df.select("*", *cols)


def _back(c: str, k: int) -> Column:
    """Value of running total ``c`` ``k`` rows back; 0 before the ticker's first row."""
    if k == 0:
        return F.col(c)
    return F.coalesce(F.lag(c, k).over(by_ticker()), F.lit(0))


def rolling_mean(c: str, p: int) -> Column:
    """Mean of ``c`` over the current row and the ``p - 1`` before it.

    NULL unless all ``p`` values are present.  Needs :func:`with_running_totals`.
    """
    count_p = _back(f"_cnt_{c}", 0) - _back(f"_cnt_{c}", p)
    total_p = _back(f"_sum_{c}", 0) - _back(f"_sum_{c}", p)
    return F.when(count_p == p, total_p / F.lit(p))


def mean_close(p: int) -> Column:
    """As :func:`rolling_mean` for ``close``, summing each frame anew.

    A difference of running totals would lose the digits of small closes that
    follow very large ones, as prices adjusted for reverse splits do.
    """
    frame = by_ticker().rowsBetween(1 - p, 0)
    value = F.when(~F.isnan("close"), F.col("close"))
    return F.when(F.count(value).over(frame) == p, F.avg(value).over(frame))


def trailing_sum(c: str, p: int) -> Column:
    """Sum of ``c`` over the ``p`` rows before the current one; NULL until they exist.

    Needs :func:`with_running_totals`.
    """
    count_p = _back(f"_cnt_{c}", 1) - _back(f"_cnt_{c}", p + 1)
    total_p = _back(f"_sum_{c}", 1) - _back(f"_sum_{c}", p + 1)
    return F.when(count_p == p, total_p)


def _drop_running(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_sum_") or c.startswith("_cnt_")])


def rolling_means(inputs: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """One row per input row and period: ``ticker, ts, period, mean_close, mean_volume``."""
    running = with_running_totals(inputs.select("ticker", "ts", "close", "volume"), ["volume"])
    wide = running.select(
        "ticker",
        "ts",
        F.array(
            *[
                F.struct(
                    F.lit(p).cast("int").alias("period"),
                    mean_close(p).alias("mean_close"),
                    rolling_mean("volume", p).alias("mean_volume"),
                )
                for p in periods
            ]
        ).alias("_periods"),
    )
    return wide.select("ticker", "ts", F.inline("_periods"))


def rolling_feature_columns(periods: Sequence[int] = PERIODS) -> list[str]:
    names = []
    for p in periods:
        names += [f"close_ratio_{p}", f"volume_ratio_{p}", f"trend_{p}"]
    return names


def rolling_features(labelled: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Adds, per period ``p``, ``close_ratio_p``, ``volume_ratio_p`` and ``trend_p``.

    Ratios are NULL when the rolling mean is NULL or 0; ``trend_p`` counts rises
    over the previous ``p`` rows.  No row is dropped.
    """
    running = with_running_totals(labelled, ["volume", "target"])
    cols = []
    for p in periods:
        cols += [
            F.try_divide(F.col("close"), mean_close(p)).alias(f"close_ratio_{p}"),
            F.try_divide(F.col("volume"), rolling_mean("volume", p)).alias(f"volume_ratio_{p}"),
            trailing_sum("target", p).cast("bigint").alias(f"trend_{p}"),
        ]
    return _drop_running(running.select("*", *cols))


COMPLETE_COLUMNS = ("next_close", "open", "high", "low", "close", "volume")


def complete_rows(labelled: DataFrame, columns: Sequence[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Labelled rows with every listed column present (drops each ticker's last bar)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return labelled.where(cond)
