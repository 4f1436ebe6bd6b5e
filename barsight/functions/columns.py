"""Column expressions shared by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0

# Vendor bar dates are local wall-clock text followed by the UTC offset, for
# example "2023-03-13 00:00:00-04:00".  Group 1 is the wall-clock part.
VENDOR_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons never treat NaN as a huge number."""
    c = col_or(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = col_or(c)
    return c.isNull() | F.isnan(c)


def vendor_timestamp(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a vendor date text, NULL when it does not parse.

    The UTC offset is dropped, so ``2023-03-13 00:00:00-04:00`` gives midnight on
    2023-03-13.  Empty text, ``NaT``, impossible dates and text without an offset
    give NULL.
    """
    wall = F.regexp_extract(col_or(c), VENDOR_DATE_PATTERN, 1)
    return F.when(wall != "", wall.try_cast("timestamp_ntz"))


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text or a date/datetime."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def year_start(value: str | dt.datetime | dt.date) -> dt.datetime:
    """1 January of the value's year: month and day are ignored."""
    return dt.datetime(to_datetime(value).year, 1, 1)


def fractional_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` as a double (12 hours is 0.5)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation over rows where both are non-null.

    NULL with fewer than two pairs or when either series is constant, instead of
    the division-by-zero error the built-in ``corr`` raises under ANSI mode.
    """
    x, y = col_or(x), col_or(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    # Rounding moves a perfect correlation to either side of 1.
    return F.when(F.abs(r) >= 1.0 - 1e-12, F.signum(r)).otherwise(r)


def simple_return(price: Column, previous: Column) -> Column:
    """``price / previous - 1``; NULL when the previous price is NULL or 0."""
    return F.when(previous != 0, price / previous - F.lit(1.0))


def correlation_t_stat(r: Column, n: Column) -> Column:
    """t statistic of a sample correlation: ``r * sqrt((n - 2) / (1 - r^2))``."""
    return F.when(
        r.isNotNull() & (n > 2) & (F.abs(r) != 1.0),
        r * F.sqrt((n - F.lit(2)).cast("double") / (F.lit(1.0) - r * r)),
    )
