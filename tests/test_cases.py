"""Hand-sized cases with known answers: ties, warm-up, zero volume, boundaries, empty input."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from barsight.operators import features, history, universe
from barsight.plans import correlation, industry, trend
from barsight.schemas import FETCH_ATTEMPTS, PRICE_HISTORY, SYMBOL_DIRECTORY, VENDOR_BARS, COMPANY_PROFILES
from barsight.sources import fetch_log, history_store, listing, vendor

D = dt.datetime
BARS = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"

SIX_DAYS = [D(2023, 9, 25), D(2023, 9, 26), D(2023, 9, 27), D(2023, 9, 29), D(2023, 10, 2), D(2023, 10, 3)]
SIX_CLOSES = [10.0, 12.0, 12.0, 16.0, 15.0, 18.0]
SIX_VOLUMES = [100, 300, 0, 0, 200, 200]
BENCH_CLOSES = [100.0, 110.0, 99.0, 118.8, 118.8, 130.68]


@pytest.fixture
def six_bars(spark):
    rows = [("AAA", t, c, c, c, c, v) for t, c, v in zip(SIX_DAYS, SIX_CLOSES, SIX_VOLUMES)]
    rows += [("QQQ", t, c, c, c, c, 1000) for t, c in zip(SIX_DAYS, BENCH_CLOSES)]
    return spark.createDataFrame(rows, BARS)


def _by_ts(df, ticker="AAA"):
    return [r.asDict() for r in df.where(F.col("ticker") == ticker).orderBy("ts").collect()]


def test_labels_and_rolling_features(six_bars):
    labelled = features.direction_labels(six_bars)
    got = _by_ts(features.rolling_features(labelled, periods=(2,)))
    assert [r["next_close"] for r in got] == [12, 12, 16, 15, 18, None]
    assert [r["target"] for r in got] == [1, 0, 1, 0, 1, 0]
    assert [None if r["close_ratio_2"] is None else round(r["close_ratio_2"], 6) for r in got] == [
        None, 1.090909, 1.0, 1.142857, 0.967742, 1.090909,
    ]
    assert [r["volume_ratio_2"] for r in got] == [None, 1.5, 0.0, None, 2.0, 1.0]
    assert [r["trend_2"] for r in got] == [None, None, 1, 1, 1, 1]
    complete = features.complete_rows(
        features.rolling_features(labelled, periods=(2,)),
        ["next_close", *features.rolling_feature_columns((2,))],
    )
    assert [r["ts"] for r in _by_ts(complete)] == [D(2023, 9, 27), D(2023, 10, 2)]


def test_rolling_means_need_full_frames(six_bars):
    got = _by_ts(features.rolling_means(six_bars, periods=(2,)))
    assert [r["mean_close"] for r in got] == [None, 11.0, 12.0, 14.0, 15.5, 16.5]
    assert [r["mean_volume"] for r in got] == [None, 200.0, 150.0, 0.0, 100.0, 200.0]


def test_trend_fit_forecast_and_errors(six_bars):
    fit = trend.trend_fit(six_bars).where(F.col("ticker") == "AAA").collect()[0]
    assert fit.n_train == 4
    assert fit.slope == pytest.approx(1.428571, abs=1e-6)
    assert fit.intercept == pytest.approx(10.0, abs=1e-9)
    scored = trend.scored_test_rows(six_bars)
    preds = [r["predicted_close"] for r in _by_ts(scored)]
    assert preds == pytest.approx([20.0, 21.428571], abs=1e-6)
    pairs = trend.actual_vs_predicted(scored)
    mse = trend.forecast_mse(pairs).where(F.col("ticker") == "AAA").collect()[0]
    r2 = trend.forecast_r2(pairs).where(F.col("ticker") == "AAA").collect()[0]
    assert mse.mse == pytest.approx(18.377551, abs=1e-6)
    assert r2.r2 == pytest.approx(-7.167800, abs=1e-6)


def test_one_training_bar_gives_a_flat_line(spark):
    df = spark.createDataFrame(
        [("ONE", D(2023, 5, 1), 1.0, 1.0, 1.0, 7.5, 10), ("ONE", D(2023, 11, 1), 1.0, 1.0, 1.0, 9.0, 10)], BARS
    )
    fit = trend.trend_fit(df).collect()[0]
    assert (fit.n_train, fit.slope, fit.intercept) == (1, 0.0, 7.5)
    assert trend.trend_forecast(df).collect()[0].predicted_close == 7.5


def test_benchmark_relations(six_bars):
    close = correlation.close_correlation(six_bars).collect()[0]
    assert (close.ticker, close.benchmark, close.n) == ("AAA", "QQQ", 6)
    assert close.correlation == pytest.approx(0.946515, abs=1e-6)
    ret = correlation.return_correlation(six_bars).collect()[0]
    assert ret.n == 5 and ret.correlation == pytest.approx(0.898777, abs=1e-6)
    beta = correlation.index_beta(six_bars).collect()[0]
    assert beta.beta == pytest.approx(1.277244, abs=1e-6)


def test_constant_close_correlation_is_null(spark):
    rows = [("FLAT", t, 5.0, 5.0, 5.0, 5.0, 1) for t in SIX_DAYS]
    rows += [("QQQ", t, c, c, c, c, 1) for t, c in zip(SIX_DAYS, BENCH_CLOSES)]
    got = correlation.close_correlation(spark.createDataFrame(rows, BARS)).collect()[0]
    assert got.n == 6 and got.correlation is None


def test_price_stability_example(six_bars):
    got = {r.ticker: r for r in industry.price_stability(six_bars).collect()}
    assert got["AAA"].return_volatility == pytest.approx(0.162029, abs=1e-6)
    assert got["AAA"].cv == pytest.approx(0.216465, abs=1e-6)
    assert got["AAA"].n_returns == 5
    assert sorted(r.stability_rank for r in got.values()) == [1, 2]


def test_correlation_significance_rules(spark):
    df = spark.createDataFrame(
        [("A", 10, 0.9), ("B", 10, None), ("C", 2, 0.5), ("D", 5, 1.0), ("E", 100, 0.01)],
        "ticker string, n bigint, correlation double",
    )
    got = {r.ticker: r for r in correlation.correlation_significance(df).collect()}
    assert got["A"].significant and got["A"].t_stat == pytest.approx(0.9 * (8 / 0.19) ** 0.5)
    assert not got["B"].significant and got["B"].t_stat is None
    assert not got["C"].significant and got["C"].t_stat is None
    assert got["D"].significant and got["D"].t_stat is None
    assert not got["E"].significant


def test_eligibility_rule(spark):
    days = {"A": [8, 9, 10], "B": [9, 10], "C": [3, 4, 5], "D": [1, 9, 10]}
    rows = [(t, D(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None) for t, ds in days.items() for d in ds]
    history_df = spark.createDataFrame(rows, PRICE_HISTORY)
    got = universe.eligible_tickers(history_df, count_since="2024-01-02", min_rows=3, active_since="2024-01-10")
    assert [r.ticker for r in got.collect()] == ["A"]


def test_model_input_dedupes_and_cuts_whole_years(spark):
    rows = [("A", D(2011, 12, 30), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None)] * 2
    rows += [("A", D(2012, 6, 1), 1.0, 1.0, 1.0, 2.0, 1, 0.0, 0.0, None)] * 3
    rows += [("A", D(2012, 6, 2), 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, PRICE_HISTORY)
    got = universe.model_input(df, count_since="2011-01-01", min_rows=2, active_since="2012-01-01", start="2012-08-15")
    assert [(r.ts, r.close) for r in got.collect()] == [(D(2012, 6, 1), 2.0)]


def test_incremental_load_appends_once(spark, warehouse):
    stored = [("A", D(2024, 1, 2)), ("A", D(2024, 1, 3)), ("B", D(2024, 1, 2))]
    incoming = stored + [("A", D(2024, 1, 4)), ("C", D(2024, 1, 4))]

    def frame(keys):
        return spark.createDataFrame([(t, ts, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None) for t, ts in keys], PRICE_HISTORY)

    base = f"{warehouse}/base"
    frame(stored).write.parquet(base)
    first = history_store.load_increment(spark, frame(incoming), base, f"{warehouse}/loads")
    assert sorted((r.ticker, r.ts.day) for r in first.collect()) == [("A", 4), ("C", 4)]
    second = history_store.load_increment(spark, frame(incoming), base, f"{warehouse}/loads")
    assert second.count() == 0
    assert history_store.read_stored(spark, base, f"{warehouse}/loads").count() == 5


def test_load_into_missing_table_takes_everything(spark, warehouse):
    df = spark.createDataFrame([("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None)], PRICE_HISTORY)
    got = history_store.load_increment(spark, df, f"{warehouse}/absent", f"{warehouse}/loads")
    assert got.count() == 1


def test_listing_drops_trailer_and_blank_lines(spark):
    # Made-up listing lines for the test, including a file trailer.
    lines = [("NA", "Warrant", "G", "N", "N", "100", "N", "N"), ("AAA", "Common", "Q", "N", "N", "100", "N", "N"),
             (None,) * 8, ("  ", None, None, None, None, None, None, None),
             ("File Creation Time: 0108202722:01", None, None, None, None, None, None, None)]
    got = listing.listing_refresh(spark.createDataFrame(lines, SYMBOL_DIRECTORY)).orderBy("record_id").collect()
    assert [(r.record_id, r.symbol) for r in got] == [(1, "AAA"), (2, "NA")]


def test_listing_file_keeps_na_symbol(spark, tmp_path):
    path = tmp_path / "listed.txt"
    path.write_text(
        "Symbol|Security Name|Market Category|Test Issue|Financial Status|Round Lot Size|ETF|NextShares\n"
        "NA|Warrant|G|N|N|100|N|N\nAAA|Common|Q|N|N|100|N|N\nFile Creation Time: 0108202722:01\n"
    )
    got = listing.listing_refresh(listing.read_listing_file(spark, str(path))).orderBy("record_id").collect()
    assert [r.symbol for r in got] == ["AAA", "NA"]


def test_vendor_date_parsing(spark):
    raw = spark.createDataFrame(
        [("AAA", 1, D(2024, 1, 1), "2023-03-13 00:00:00-04:00", 1.0, 1.0, 1.0, float("nan"), 5, 0.0, 0.0, None),
         ("AAA", 1, D(2024, 1, 1), "junk", 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, None),
         ("AAA", 1, D(2024, 1, 1), "2023-02-30 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, None),
         ("AAA", 1, D(2024, 1, 1), None, 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, None)],
        VENDOR_BARS,
    )
    got = vendor.history_ingest(raw).collect()
    assert [(r.ts, r.close) for r in got] == [(D(2023, 3, 13), None)]
    report = vendor.bar_quality_report(raw).collect()[0]
    assert (report.rows, report.bad_date, report.null_price) == (4, 3, 1)
    assert vendor.quarantine_rows(raw).count() == 4


def test_latest_fetch_wins(spark):
    raw = spark.createDataFrame(
        [("AAA", 1, D(2024, 1, 1), "2023-03-13 00:00:00-04:00", 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, None),
         ("AAA", 2, D(2024, 1, 2), "2023-03-13 00:00:00-04:00", 2.0, 2.0, 2.0, 2.0, 5, 0.0, 0.0, None)],
        VENDOR_BARS,
    )
    assert [r.close for r in vendor.history_ingest(raw).collect()] == [2.0]


def test_ingest_status(spark):
    # Made-up fetch log for the test: one success with bars, one empty reply, one failure.
    attempts = spark.createDataFrame(
        [("AAA", 1, D(2024, 1, 1, 9), None), ("BBB", 1, D(2024, 1, 1, 9), None),
         ("CCC", 1, D(2024, 1, 1, 9), "timeout"), ("CCC", 1, D(2024, 1, 1, 10), "HTTP 500")],
        FETCH_ATTEMPTS,
    )
    bars = spark.createDataFrame(
        [("AAA", 1, D(2024, 1, 1, 9), "2023-03-13 00:00:00-04:00", 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, None)],
        VENDOR_BARS,
    )
    got = {r.symbol: r for r in fetch_log.ingest_status(attempts, bars).collect()}
    assert {s: r.status for s, r in got.items()} == {"AAA": "captured", "BBB": "empty", "CCC": "failed"}
    assert got["CCC"].last_error == "HTTP 500" and got["CCC"].errors == 2 and got["AAA"].bars == 1


def test_industry_lookup(spark):
    listed = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "symbol string")
    # Made-up vendor profiles for the test: with an industry, without one, and cut off.
    profiles = spark.createDataFrame(
        [("AAA", 1, D(2024, 1, 1), '{"symbol": "AAA", "industry": "Semiconductors"}'),
         ("BBB", 1, D(2024, 1, 1), '{"symbol": "BBB", "quoteType": "ETF"}'),
         ("DDD", 1, D(2024, 1, 1), '{"symbol": "DDD", "industry": "Sol'),
         ("DDD", 0, D(2023, 1, 1), '{"symbol": "DDD", "industry": "Solar"}')],
        COMPANY_PROFILES,
    )
    got = {r.symbol: r.industry for r in listing.industry_refresh(listed, profiles).collect()}
    assert got == {"AAA": "Semiconductors", "BBB": "N/A", "CCC": None, "DDD": None}


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None)] * 2
        + [("B", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None)],
        PRICE_HISTORY,
    )
    incoming = spark.createDataFrame(
        [("A", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 1, 0.0, 0.0, None), ("A", D(2024, 1, 3), 3.0, 3.0, 3.0, 3.0, 1, 0.0, 0.0, None)],
        PRICE_HISTORY,
    )
    once = history.upsert(stored, incoming)
    twice = history.upsert(once, incoming)
    key = lambda r: (r.ticker, r.ts)
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    assert sorted((r.ticker, r.ts.day, r.close) for r in once.collect()) == [("A", 2, 2.0), ("A", 3, 3.0), ("B", 2, 1.0)]


def test_rows_per_year_on_empty_input(spark):
    empty = spark.createDataFrame([], BARS)
    assert [tuple(r) for r in universe.rows_per_year(empty).collect()] == [(None, 0)]


def test_date_bounds_on_empty_input(spark):
    empty = spark.createDataFrame([], PRICE_HISTORY)
    assert [tuple(r) for r in universe.date_bounds(empty).collect()] == [(None, None)]


def test_missing_sessions(spark):
    days = [D(2024, 1, d) for d in (2, 3, 4, 5, 8)]
    rows = [("QQQ", d, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None) for d in days]
    rows += [("A", D(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None),
             ("A", D(2024, 1, 4), 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, None),
             ("A", D(2024, 1, 8), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None)]
    got = history.missing_sessions(spark.createDataFrame(rows, PRICE_HISTORY)).collect()
    assert sorted((r.ticker, r.ts.day) for r in got) == [("A", 4), ("A", 5)]


def test_listing_coverage(spark):
    listed = spark.createDataFrame([Row(symbol="AAA", test_issue="N"), Row(symbol="NEW", test_issue="Y")])
    stored = spark.createDataFrame(
        [("AAA", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None), ("OLD", D(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None)],
        PRICE_HISTORY,
    )
    got = {r.symbol: (r.listed, r.stored) for r in history.listing_coverage(listed, stored).collect()}
    assert got == {"AAA": (True, True), "NEW": (True, False), "OLD": (False, True)}


def test_max_drawdown(six_bars):
    got = {r.ticker: r for r in industry.max_drawdown(six_bars).collect()}
    aaa = got["AAA"]
    assert aaa.max_drawdown == pytest.approx(-0.0625)
    assert (aaa.peak_close, aaa.trough_close, aaa.trough_ts) == (16.0, 15.0, D(2023, 10, 2))


def test_approx_return_quantiles_rank_error(spark, data_root):
    import os

    from barsight.operators.alignment import daily_returns
    from barsight.sources import tables

    bars = universe.model_input(tables.price_history(spark, os.path.join(data_root, "sf0.01")))
    quantiles = {r.ticker: r for r in industry.approx_return_quantiles(bars).collect()}
    returns = {}
    for r in daily_returns(bars).where(F.col("ret").isNotNull()).collect():
        returns.setdefault(r.ticker, []).append(r.ret)
    assert set(quantiles) == set(returns)
    for ticker, values in returns.items():
        values = np.array(values)
        row = quantiles[ticker]
        assert row.n_returns == len(values)
        assert row.q05 <= row.q50 <= row.q95
        for target, q in ((0.05, row.q05), (0.50, row.q50), (0.95, row.q95)):
            assert q in values
            below, at_most = (values < q).mean(), (values <= q).mean()
            assert below - 0.01 <= target <= at_most + 0.01


def test_rolling_means_recover_after_nan(spark):
    closes = [10.0, float("nan"), 12.0, 14.0, 16.0]
    rows = [("AAA", D(2023, 1, 2 + i), c, c, c, c, 100) for i, c in enumerate(closes)]
    got = _by_ts(features.rolling_means(spark.createDataFrame(rows, BARS), periods=(2,)))
    assert [r["mean_close"] for r in got] == [None, None, None, 13.0, 15.0]


def _return_pairs(closes, bench):
    """Returns of both series between consecutive shared days (None = no bar)."""
    shared = [(c, b) for c, b in zip(closes, bench) if c is not None and b is not None]
    pairs = []
    for (c0, b0), (c1, b1) in zip(shared, shared[1:]):
        if c0 != 0 and b0 != 0:
            pairs.append((c1 / c0 - 1, b1 / b0 - 1))
    return pairs


def _flat(values):
    """Whether a window of returns does not vary (beyond rounding)."""
    return np.var(values) <= 1e-10 * np.mean(values * values)


def _brute_rolling_beta(closes, bench, window):
    """Beta over the last ``window`` return pairs, from plain lists."""
    pairs = _return_pairs(closes, bench)
    betas = []
    for i in range(len(pairs)):
        if i + 1 < window:
            betas.append(None)
            continue
        x, y = np.array(pairs[i + 1 - window : i + 1]).T
        if _flat(y):
            betas.append(None)
        else:
            betas.append(float(np.cov(x, y, ddof=1)[0, 1] / np.var(y, ddof=1)))
    return betas


def _brute_rolling_correlation(closes, bench, window):
    """Pearson correlation over the last ``window`` return pairs, from plain lists."""
    pairs = _return_pairs(closes, bench)
    out = []
    for i in range(len(pairs)):
        if i + 1 < window:
            out.append(None)
            continue
        x, y = np.array(pairs[i + 1 - window : i + 1]).T
        out.append(None if _flat(x) or _flat(y) else float(np.corrcoef(x, y)[0, 1]))
    return out


@pytest.fixture
def beta_bars(spark):
    rng = np.random.default_rng(7)
    days = [D(2023, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    bench = [float(v) for v in 100 * np.cumprod(1 + rng.normal(0, 0.01, 40))]
    bench[20:26] = [bench[20]] * 6  # a flat stretch: no variance in the window
    bench[5] = None  # a day the benchmark did not trade
    aaa = [float(v) for v in 50 * np.cumprod(1 + rng.normal(0, 0.02, 40))]
    aaa[12] = 0.0  # a zero close voids the return pair after it
    aaa[30] = None
    rows = [("QQQ", t, b, b, b, b, 1) for t, b in zip(days, bench) if b is not None]
    rows += [("AAA", t, c, c, c, c, 1) for t, c in zip(days, aaa) if c is not None]
    return spark.createDataFrame(rows, BARS), aaa, bench


def test_rolling_correlation_matches_brute_force(beta_bars):
    bars, aaa, bench = beta_bars
    got = _by_ts(correlation.rolling_correlation(bars, window=4))
    expected = _brute_rolling_correlation(aaa, bench, 4)
    assert len(got) == len(expected)
    for row, want in zip(got, expected):
        if want is None:
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert sum(w is not None for w in expected) > 20


def test_rolling_beta_matches_brute_force(beta_bars):
    bars, aaa, bench = beta_bars
    got = _by_ts(correlation.rolling_beta(bars, window=4))
    expected = _brute_rolling_beta(aaa, bench, 4)
    assert len(got) == len(expected)
    for row, want in zip(got, expected):
        if want is None:
            assert row["beta"] is None
        else:
            assert row["beta"] == pytest.approx(want, rel=1e-9)
    assert any(w is None for w in expected[4:]) and sum(w is not None for w in expected) > 20


def test_sector_lookup_and_correlation(spark):
    listed = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "symbol string")
    # Made-up vendor profiles for the test.
    profiles = spark.createDataFrame(
        [("AAA", 1, D(2024, 1, 1), '{"symbol": "AAA", "sector": "Technology"}'),
         ("BBB", 1, D(2024, 1, 1), '{"symbol": "BBB", "sector": "Technology"}'),
         ("CCC", 1, D(2024, 1, 1), '{"symbol": "CCC", "quoteType": "ETF"}')],
        COMPANY_PROFILES,
    )
    sectors = listing.sector_refresh(listed, profiles)
    assert {r.symbol: r.sector for r in sectors.collect()} == {
        "AAA": "Technology", "BBB": "Technology", "CCC": "N/A", "DDD": None,
    }
    significance = spark.createDataFrame(
        [("AAA", 30, 0.9, True), ("BBB", 30, 0.1, False), ("CCC", 30, 0.5, True), ("DDD", 30, 0.5, True)],
        "ticker string, n long, correlation double, significant boolean",
    )
    got = industry.sector_correlation(significance, sectors).collect()
    assert [(r.sector, r.n_tickers, round(r.mean_correlation, 9), r.n_significant) for r in got] == [
        ("Technology", 2, 0.5, 1)
    ]
