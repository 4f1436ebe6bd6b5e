"""The per-group forest and the jobs built on it: repeatability, bounds, planted signals."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from barsight.plans import models

BARS = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"


def _series(ticker, n, start, seed):
    rng = np.random.default_rng(seed)
    close = 50 + np.cumsum(rng.normal(size=n))
    days = [start + dt.timedelta(days=i) for i in range(n)]
    return [(ticker, d, float(c) - 0.5, float(c) + 1, float(c) - 1, float(c), 1000 + i) for i, (d, c) in enumerate(zip(days, close))]


@pytest.fixture
def two_tickers(spark):
    rows = _series("AAA", 400, dt.datetime(2023, 1, 2), 1) + _series("BBB", 400, dt.datetime(2023, 1, 2), 2)
    # A ticker listed after the training window has no training rows.
    rows += _series("LATE", 30, dt.datetime(2023, 11, 1), 3)
    return spark.createDataFrame(rows, BARS)


def test_forest_forecast_laws(spark, two_tickers):
    got = models.forest_forecasts(two_tickers, n_trees=20).collect()
    assert {r.ticker for r in got} == {"AAA", "BBB"}
    train = two_tickers.where((F.col("ts") >= "2023-01-01") & (F.col("ts") < "2023-10-01"))
    bounds = {r.ticker: (r.lo, r.hi) for r in train.groupBy("ticker").agg(F.min("close").alias("lo"), F.max("close").alias("hi")).collect()}
    for r in got:
        lo, hi = bounds[r.ticker]
        assert lo <= r.predicted_close <= hi
        assert r.model == "Random Forest Regressor" and r.version == "1.1.2"


def test_forest_forecast_ignores_partitioning(spark, two_tickers):
    a = models.forest_forecasts(two_tickers, n_trees=10).orderBy("ticker", "ts").collect()
    b = models.forest_forecasts(two_tickers.repartition(7).orderBy(F.rand(1)), n_trees=10).orderBy("ticker", "ts").collect()
    assert a == b


def test_one_ticker_does_not_change_another(spark, two_tickers):
    alone = models.forest_forecasts(two_tickers.where(F.col("ticker") == "AAA"), n_trees=10)
    together = models.forest_forecasts(two_tickers, n_trees=10).where(F.col("ticker") == "AAA")
    assert alone.orderBy("ts").collect() == together.orderBy("ts").collect()


def test_walk_forward_tests_each_late_row_once(spark, two_tickers):
    from barsight.operators import features

    rows = features.complete_rows(features.direction_labels(two_tickers))
    signals = models.walk_forward(rows, models.PRICE_FEATURES, "t", start=300, step=40, n_trees=10, min_samples_split=20)
    per_ticker = {r.ticker: r.n for r in signals.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).collect()}
    complete = {r.ticker: r.n for r in rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_ticker == {t: n - 300 for t, n in complete.items() if n > 300}
    assert signals.select("ticker", "ts").distinct().count() == signals.count()
    assert set(r.prediction for r in signals.collect()) <= {0, 1}


def test_holdout_classifier_single_class(spark):
    rows = [("UP", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 1.0 + i, 2.0 + i, 0.5 + i, 1.0 + i, 10) for i in range(260)]
    df = spark.createDataFrame(rows, BARS)
    from barsight.operators import features

    got = models.holdout_classifier(features.direction_labels(df), n_trees=10, threshold=0.6).collect()
    assert len(got) == 200
    assert all(r.p_up == 1.0 and r.prediction == 1 for r in got)


def test_walk_forward_with_a_plugged_learner_matches_brute_force(spark, two_tickers):
    from barsight.operators import features

    class BaseRate:
        def __init__(self, y):
            self.p = float(np.mean(y))

        def predict_proba(self, X):
            return np.full(len(X), self.p)

    def base_rate(X, y):
        return BaseRate(y)

    rows = features.complete_rows(features.direction_labels(two_tickers))
    start, step = 300, 40
    signals = models.walk_forward(
        rows, models.PRICE_FEATURES, "t", start=start, step=step, threshold=0.5, learner=base_rate
    )
    got = {(r.ticker, r.ts): r.prediction for r in signals.collect()}
    expected = {}
    for ticker in ("AAA", "BBB", "LATE"):
        series = sorted((r.ts, r.target) for r in rows.where(F.col("ticker") == ticker).collect())
        targets = np.array([t for _, t in series], dtype=float)
        for r in range(start, len(series)):
            first_test = start + (r - start) // step * step
            expected[(ticker, series[r][0])] = int(targets[:first_test].mean() >= 0.5)
    assert got == expected
