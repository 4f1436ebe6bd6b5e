"""Signals for the next day, returns of acting on signals, and the values the forests learn from."""

import datetime as dt

import numpy as np
import pytest
from barsight.operators.features import direction_labels, rolling_means
from barsight.plans.models import next_day_signals, signal_returns


def series(spark, ticker, closes):
    start = dt.datetime(2020, 1, 1)
    rows = [(ticker, start + dt.timedelta(d), c, c, c, c, 100 + d) for d, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume long"
    )


def test_next_day_signals(spark):
    rising = series(spark, "UP", [float(d) for d in range(1, 301)])
    short = series(spark, "NEW", [1.0] * 20)
    mixed = series(spark, "MIX", np.random.default_rng(2).uniform(1, 9, 400).tolist())
    got = {r.ticker: r for r in next_day_signals(rising.union(short).union(mixed), n_trees=10).collect()}
    # Trends need 250 earlier rows, so row 250 is the first with all features.
    assert set(got) == {"UP", "MIX"}
    assert (got["UP"].n_train, got["UP"].p_up, got["UP"].prediction) == (49, 1.0, 1)
    assert got["UP"].ts == dt.datetime(2020, 1, 1) + dt.timedelta(299)
    assert got["MIX"].n_train == 149 and got["MIX"].prediction == int(got["MIX"].p_up >= 0.6)
    assert next_day_signals(mixed.repartition(5), n_trees=10).first() == got["MIX"]


def test_signal_returns(spark):
    bars = direction_labels(series(spark, "A", [10.0, 11.0, 5.5, 6.6, 0.0, 3.0]))
    signals = bars.where("next_close is not null").selectExpr(
        "ts", "ticker", "target", "cast(day(ts) in (1, 3, 5) as int) as prediction", "'v' as version"
    )
    got = signal_returns(signals, bars).orderBy("ts").collect()
    assert [r.next_return for r in got] == [pytest.approx(v) if v is not None else None for v in (0.1, -0.5, 0.2, -1.0, None)]
    assert [r.hold_growth for r in got] == pytest.approx([1.1, 0.55, 0.66, 0.0, 0.0])
    assert [r.signal_growth for r in got] == pytest.approx([1.1, 1.1, 1.32, 1.32, 1.32])


def test_rolling_mean_of_small_closes_after_large_ones(spark):
    closes = [2e9 / 1.5**d for d in range(50)]
    got = rolling_means(series(spark, "R", closes), [5]).orderBy("ts").collect()
    assert [r.mean_close for r in got[4:]] == pytest.approx([np.mean(closes[d - 4 : d + 1]) for d in range(4, 50)], rel=1e-12)
