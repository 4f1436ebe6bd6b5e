"""ARIMA(1,1,1) forecasts of every ticker's close, fitted by conditional least squares.

The model has no constant.  With ``w`` the change between consecutive training
closes, its errors are ``e(t) = w(t) - ar * w(t-1) - ma * e(t-1)``, and the fit
minimises their sum of squares.  For a given ``ma`` the errors are linear in ``ar``:
``e(t) = u(t) - ar * u(t-1)`` with ``u(t) = w(t) - ma * u(t-1)``.  One pass over the
changes therefore gives the best ``ar`` of an ``ma``, and only ``ma`` is searched.

The fit is one column expression over a ticker's training closes, which its
trading days bound; Spark spreads the tickers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import ts_literal
from barsight.operators.joins import MAX_BROADCAST_TICKERS, broadcast_if_small
from barsight.operators.universe import Moment, model_input
from barsight.plans.trend import TRAIN_END, TRAIN_START, VERSION
from barsight.schemas import FORECASTS
from barsight.sources import tables
from barsight.sources.warehouse import Warehouse

ARIMA_MODEL = "ARIMA"
# Both parameters stay this close to zero, inside the stationary and invertible range.
BOUND = 0.99
# Values of ``ma`` tried on either side of the best one so far, and the rounds of trying.
SIDE = 64
ROUNDS = 2


def _errors(changes: Column, ma: Column) -> Column:
    """The best ``ar`` for one ``ma``, the sum of squares it reaches and the last change's ``pull``.

    ``pull`` is ``ar * w + ma * e``, the change that the model expects next.
    """
    zero = F.lit(0.0)
    start = F.struct(*[zero.alias(n) for n in ("w", "u", "before", "uu", "uv", "vv")])

    def step(s: Column, w: Column) -> Column:
        u, before = w - ma * s["u"], s["u"]
        return F.struct(
            w.alias("w"),
            u.alias("u"),
            before.alias("before"),
            (s["uu"] + u * u).alias("uu"),
            (s["uv"] + u * before).alias("uv"),
            (s["vv"] + before * before).alias("vv"),
        )

    def with_ar(s: Column) -> Column:
        free = F.coalesce(F.try_divide(s["uv"], s["vv"]), zero)
        return F.struct(s.alias("s"), F.greatest(F.least(free, F.lit(BOUND)), F.lit(-BOUND)).alias("ar"))

    def result(found: Column) -> Column:
        s, ar = found["s"], found["ar"]
        return F.struct(
            (s["uu"] - 2 * ar * s["uv"] + ar * ar * s["vv"]).alias("squares"),
            F.abs(ma).alias("size"),
            ma.alias("ma"),
            ar.alias("ar"),
            (ar * s["w"] + ma * (s["u"] - ar * s["before"])).alias("pull"),
        )

    return F.transform(F.array(F.aggregate(changes, start, step, with_ar)), result)[0]


def arima_fit(changes: Column) -> Column:
    """``ar``, ``ma`` and ``pull`` of the ARIMA(1,1,1) model of an array of changes, as a struct.

    ``ma`` is tried at equal steps of an angle whose sine it follows: the sum of squares
    bends more sharply towards the bounds, and there the values lie closer.  The
    second round tries values around the best of the first.  Ties go to the smaller ``ma``
    by size, so changes that are all zero, and none at all, give two zeros.
    """
    widths = [math.pi / 2 / SIDE * (8 / SIDE) ** r for r in range(ROUNDS)]
    start = F.struct(F.lit(0.0).alias("angle"), _errors(changes, F.lit(0.0)).alias("fit"))

    def search(best: Column, width: Column) -> Column:
        def candidate(k: Column) -> Column:
            angle = best["angle"] + k * width
            return F.struct(angle.alias("angle"), (F.lit(BOUND) * F.sin(angle)).alias("ma"))

        tried = F.transform(F.array(*[F.lit(float(k)) for k in range(-SIDE, SIDE + 1)]), candidate)
        fits = F.transform(tried, lambda c: F.struct(_errors(changes, c["ma"]).alias("fit"), c["angle"].alias("angle")))
        return F.transform(F.array(F.array_min(fits)), lambda f: F.struct(f["angle"].alias("angle"), f["fit"].alias("fit")))[0]

    return F.aggregate(F.array(*[F.lit(w) for w in widths]), start, search, lambda best: best["fit"])


def fit_tickers(inputs: DataFrame, train_start: Moment = TRAIN_START, train_end: Moment = TRAIN_END) -> DataFrame:
    """One row per ticker with a training row: ``ticker, ar, ma, pull, last_close``."""
    train = inputs.where((F.col("ts") >= ts_literal(train_start)) & (F.col("ts") < ts_literal(train_end)))
    by_day = F.sort_array(F.collect_list(F.struct("ts", "close")))
    closes = train.groupBy("ticker").agg(by_day["close"].alias("closes"))
    later = F.slice("closes", F.lit(2), F.size("closes"))
    # Both sides have a close for each but the first day.
    changes = F.zip_with(later, F.slice("closes", F.lit(1), F.size("closes") - 1), lambda new, old: new - old)
    # The array passes through a lambda, so it is built once and not for each value tried.
    fit = F.transform(F.array(changes), arima_fit)[0]
    return closes.select("ticker", fit.alias("fit"), F.element_at("closes", -1).alias("last_close")).select(
        "ticker", "fit.ar", "fit.ma", "fit.pull", "last_close"
    )


def arima_forecast(
    inputs: DataFrame,
    train_start: Moment = TRAIN_START,
    train_end: Moment = TRAIN_END,
    version: str = VERSION,
) -> DataFrame:
    """Forecasts for every bar from ``train_end`` on, in the forecasts layout plus ``ar`` and ``ma``.

    A step is a bar, not a day.  Tickers without a training bar give no rows.
    Each ticker's forecast depends on its own closes alone; closes too large to
    square give that ticker a forecast without a number and leave the others as they are.
    """
    fits = broadcast_if_small(fit_tickers(inputs, train_start, train_end), MAX_BROADCAST_TICKERS)
    steps = F.row_number().over(Window.partitionBy("ticker").orderBy("ts"))
    test = inputs.where(F.col("ts") >= ts_literal(train_end)).select("ticker", "ts", steps.alias("steps"))
    # The expected changes shrink by ``ar`` with every step; this is their sum.
    moved = F.col("pull") * (1 - F.pow("ar", "steps")) / (1 - F.col("ar"))
    return test.join(fits, "ticker").select(
        "ts",
        "ticker",
        (F.col("last_close") + moved).alias("predicted_close"),
        F.lit(version).alias("version"),
        F.lit(ARIMA_MODEL).alias("model"),
        "ar",
        "ma",
    )


def run_arima_forecast(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """ARIMA forecasts of every fitted ticker with their parameters; the forecasts table gets them without."""
    rows = arima_forecast(model_input(tables.price_history(spark, data_dir)))
    Warehouse(spark, warehouse).append("forecasts", rows.select(*FORECASTS.fieldNames()))
    return rows
