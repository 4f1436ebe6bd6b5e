"""Loads, merges and reloads of one stored history, in any order and again.  All bars are made up."""

import datetime as dt
from itertools import permutations
from pathlib import Path

import pytest

from barsight.schemas import PRICE_HISTORY
from barsight.sources import history_store

TICKERS = [f"T{i}" for i in range(12)]


def bars(spark, closes):
    rows = [(t, dt.datetime(2024, 1, d), c, c, c, c, 1, 0.0, 0.0, None) for (t, d), c in closes.items()]
    return spark.createDataFrame(rows, PRICE_HISTORY)


def closes_of(df):
    rows = [((r.ticker, r.ts.day), r.close) for r in df.collect()]
    assert len(rows) == len(dict(rows)), "a bar is stored twice"
    return dict(rows)


@pytest.fixture
def base(spark, tmp_path):
    closes = {(t, d): 10.0 for t in TICKERS for d in (1, 3)}
    bars(spark, closes).write.parquet(f"{tmp_path}/base")
    return f"{tmp_path}/base"


# The vendor reports a late day 2 and a new day 4, and has halved the prices of T3.
FETCHED = {(t, d): 5.0 if t == "T3" else 10.0 for t in TICKERS[:6] for d in (1, 2, 3, 4)}
JOBS = {"load": history_store.load_increment, "merge": history_store.merge, "reload": history_store.reload_revised}


@pytest.mark.parametrize("order", list(permutations(JOBS)), ids="-".join)
def test_every_order_leaves_each_bar_once(spark, tmp_path, base, order):
    incoming, table = bars(spark, FETCHED), f"{tmp_path}/history"
    for name in [*order, *order]:
        JOBS[name](spark, incoming, base, table)
        closes_of(history_store.read_stored(spark, base, table))
    assert closes_of(history_store.read_stored(spark, base, table)) == {(t, d): 10.0 for t in TICKERS for d in (1, 3)} | FETCHED
    assert history_store.load_increment(spark, incoming, base, table).count() == 0
    assert history_store.reload_revised(spark, incoming, base, table).count() == 0


def test_a_reload_writes_only_the_buckets_of_revised_tickers(spark, tmp_path, base):
    table = f"{tmp_path}/history"
    history_store.merge(spark, bars(spark, {("T0", 5): 1.0}), base, table)
    files = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    got = closes_of(history_store.reload_revised(spark, bars(spark, FETCHED), base, table))
    assert got == {("T3", d): 5.0 for d in (1, 2, 3, 4)}
    after = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    assert files.items() <= after.items()
    new_folders = {p.parent for p in after.keys() - files.keys()}
    assert len(new_folders) == 1
    stored = closes_of(history_store.read_stored(spark, base, table))
    assert stored[("T0", 5)] == 1.0 and ("T1", 2) not in stored and stored[("T3", 2)] == 5.0


def test_a_replacement_that_stopped_half_way_is_not_read(spark, tmp_path, base):
    table = f"{tmp_path}/history"
    history_store.load_increment(spark, bars(spark, FETCHED), base, table)
    before = closes_of(history_store.read_stored(spark, base, table))
    # Files of one bucket of a merge that never finished.
    bars(spark, {("T0", 1): 99.0}).write.parquet(f"{table}/load=stopped.0")
    assert closes_of(history_store.read_stored(spark, base, table)) == before


def test_a_merge_takes_over_streamed_bars(spark, tmp_path, base):
    from barsight.schemas import HISTORY_LOG
    from barsight.sources.storage import append_rows

    table, streamed = f"{tmp_path}/history", f"{tmp_path}/streamed"
    fetch = (1, dt.datetime(2024, 1, 6))
    log = [("T0", dt.datetime(2024, 1, d), 7.0, 7.0, 7.0, 7.0, 1, 0.0, 0.0, None, *fetch) for d in (4, 5)]
    append_rows(spark.createDataFrame(log, HISTORY_LOG), streamed, "batch-0")
    assert closes_of(history_store.read_stored(spark, base, table, streamed))[("T0", 5)] == 7.0
    history_store.merge(spark, bars(spark, {("T0", 4): 8.0}), base, table, streamed)
    stored = closes_of(history_store.read_stored(spark, base, table, streamed))
    assert (stored[("T0", 4)], stored[("T0", 5)]) == (8.0, 7.0)
