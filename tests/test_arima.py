"""ARIMA forecasts against a search over both parameters.  All closes are made up."""

import datetime as dt

import numpy as np
import pytest

from barsight.plans.arima import arima_forecast, run_arima_forecast
from barsight.sources.warehouse import Warehouse

BARS = "ticker string, ts timestamp_ntz, close double"
TRAIN, TEST = dt.datetime(2023, 1, 2), dt.datetime(2023, 10, 2)


def errors(changes, ar, ma):
    """The model's errors for arrays of parameters, step by step as the model defines them."""
    e = total = np.zeros(np.broadcast(ar, ma).shape)
    before = 0.0
    for w in changes:
        e = w - ar * before - ma * e
        before, total = w, total + e**2
    return total, e


def least_squares(changes):
    """The least sum of squares on a fine grid of both parameters."""
    grid = np.linspace(-0.99, 0.99, 397)
    return errors(changes, grid[:, None], grid[None, :])[0].min()


def simulated(ar, ma, n=180, seed=0):
    rng = np.random.default_rng(seed)
    noise, w = rng.normal(size=n + 1), [0.0]
    for t in range(1, n + 1):
        w.append(ar * w[-1] + noise[t] + ma * noise[t - 1])
    return (100 + np.cumsum(w)).tolist()


SERIES = {
    "walk": simulated(0, 0),
    "trending": simulated(0.8, 0.1, seed=1),
    "reverting": simulated(0.3, -0.9, seed=2),
    "swinging": simulated(-0.7, 0.5, seed=3),
    "cancelling": simulated(0.6, -0.6, seed=4),
    "overdone": simulated(0.0, -1.0, seed=5),
    "rising": [float(x) for x in range(100, 150)],
    "zigzag": [10.0, 11.0] * 40,
    "three": [10.0, 11.0, 13.0],
    "two": [10.0, 11.0],
    "one": [7.0],
    "constant": [5.0] * 30,
    "huge": [1e300, -1e300, 1e300],
}


@pytest.fixture(scope="module")
def forecasts(spark):
    rows = [(name, TRAIN + dt.timedelta(days=d), c) for name, closes in SERIES.items() for d, c in enumerate(closes)]
    rows += [(name, TEST + dt.timedelta(days=3 * d), 1.0) for name in [*SERIES, "untrained"] for d in range(5)]
    found = {}
    for r in arima_forecast(spark.createDataFrame(rows, BARS).repartition(7)).orderBy("ticker", "ts").collect():
        found.setdefault(r.ticker, []).append(r)
    return found


@pytest.mark.parametrize("name", [n for n in SERIES if n != "huge"])
def test_fit_and_forecast(forecasts, name):
    rows, closes = forecasts[name], SERIES[name]
    ar, ma = rows[0].ar, rows[0].ma
    assert len(rows) == 5 and {(r.ar, r.ma) for r in rows} == {(ar, ma)}
    assert max(abs(ar), abs(ma)) <= 0.99
    changes = np.diff(closes)
    reached, last_error = errors(changes, ar, ma)
    assert reached <= 1.001 * least_squares(changes) + 1e-12
    last_change = changes[-1] if len(changes) else 0.0
    wanted = closes[-1] + np.cumsum([ar**j * (ar * last_change + ma * last_error) for j in range(5)])
    assert [r.predicted_close for r in rows] == pytest.approx(wanted.tolist())


def test_odd_tickers(forecasts):
    assert {r.predicted_close for r in forecasts["constant"]} == {5.0}
    assert (forecasts["constant"][0].ar, forecasts["constant"][0].ma) == (0.0, 0.0)
    assert len(forecasts["huge"]) == 5
    assert "untrained" not in forecasts


def test_no_bars(spark):
    assert arima_forecast(spark.createDataFrame([], BARS)).count() == 0


def test_job_fills_the_forecasts_table(spark, data_root, warehouse):
    rows = run_arima_forecast(spark, f"{data_root}/sf0.01", warehouse)
    stored = Warehouse(spark, warehouse).read("forecasts")
    assert stored.columns == ["ts", "ticker", "predicted_close", "version", "model"]
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r)[:5] for r in rows.collect())
    assert stored.count() > 0
