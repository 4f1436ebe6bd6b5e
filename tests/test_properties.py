"""Properties of the per-ticker features: order, isolation and causality."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsight.operators import features
from barsight.plans import correlation
from tests.test_cases import _brute_rolling_beta, _brute_rolling_correlation

BARS = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"
START = dt.datetime(2024, 1, 1)

prices = st.lists(st.integers(min_value=0, max_value=50).map(float), min_size=3, max_size=25)
volumes = st.lists(st.integers(min_value=0, max_value=3), min_size=25, max_size=25)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, series):
    rows = []
    for ticker, (closes, vols) in series.items():
        for i, c in enumerate(closes):
            rows.append((ticker, START + dt.timedelta(days=i), c, c, c, c, vols[i]))
    return spark.createDataFrame(rows, BARS)


def _features(df):
    labelled = features.direction_labels(df)
    out = features.rolling_features(labelled, periods=(2, 5))
    return sorted(tuple(r) for r in out.collect())


@SETTINGS
@given(a=prices, b=prices, va=volumes, vb=volumes)
def test_row_order_does_not_matter(spark, a, b, va, vb):
    df = _frame(spark, {"A": (a, va), "B": (b, vb)})
    assert _features(df) == _features(df.repartition(3).orderBy(F.rand(7)))


@SETTINGS
@given(a=prices, b=prices, va=volumes, vb=volumes)
def test_one_ticker_does_not_affect_another(spark, a, b, va, vb):
    alone = [r for r in _features(_frame(spark, {"A": (a, va)}))]
    together = [r for r in _features(_frame(spark, {"A": (a, va), "B": (b, vb)})) if r[0] == "A"]
    assert alone == together


@SETTINGS
@given(a=prices, va=volumes, bump=st.integers(min_value=1, max_value=9))
def test_changing_the_last_bar_keeps_earlier_features(spark, a, va, bump):
    changed = a[:-1] + [a[-1] + bump]
    before = _features(_frame(spark, {"A": (a, va)}))
    after = _features(_frame(spark, {"A": (changed, va)}))
    # Rows before the last two depend neither on the last close nor on its label.
    keep = len(a) - 2
    strip = lambda rows: [r[:2] + r[8:] for r in rows[:keep]]
    assert strip(before) == strip(after)


# Closes may be 0 or missing (None); powers of two give runs of equal returns,
# so some windows have no variance.
gappy_prices = st.lists(
    st.one_of(st.none(), st.just(0.0), st.integers(min_value=0, max_value=12).map(lambda v: float(2**v % 50))),
    min_size=4,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=gappy_prices, q=gappy_prices)
def test_rolling_beta_and_correlation_match_brute_force(spark, a, q):
    n = min(len(a), len(q))
    a, q = a[:n], q[:n]
    rows = [("A", START + dt.timedelta(days=i), c, c, c, c, 1) for i, c in enumerate(a) if c is not None]
    rows += [("QQQ", START + dt.timedelta(days=i), c, c, c, c, 1) for i, c in enumerate(q) if c is not None]
    df = _frame_rows(spark, rows)
    for fn, brute, column in (
        (correlation.rolling_beta, _brute_rolling_beta, "beta"),
        (correlation.rolling_correlation, _brute_rolling_correlation, "correlation"),
    ):
        got = [r[column] for r in fn(df, window=3).where(F.col("ticker") == "A").orderBy("ts").collect()]
        want = brute(a, q, 3)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert (g is None) == (w is None)
            if w is not None:
                assert abs(g - w) <= 1e-6 * max(1.0, abs(w))


def _frame_rows(spark, rows):
    return spark.createDataFrame(rows, BARS)
