"""Loads that stopped half-way, and batch loads beside a continuous one."""

import datetime as dt

from barsight.schemas import HISTORY_LOG, PRICE_HISTORY
from barsight.sources import history_store
from barsight.sources.storage import append_rows, has_loads
from barsight.streaming.loads import MARKS, _fixed_marks


def bars(spark, days, schema=PRICE_HISTORY, extra=()):
    rows = [("A", dt.datetime(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None, *extra) for d in days]
    return spark.createDataFrame(rows, schema)


def days_of(df):
    return sorted(r.ts.day for r in df.collect())


def test_load_that_stopped_half_way_is_done_again(spark, tmp_path):
    base, loads = f"{tmp_path}/base", f"{tmp_path}/loads"
    bars(spark, [1]).write.parquet(base)
    # Files of a load that wrote its last day only and was never finished.
    bars(spark, [4]).write.parquet(f"{loads}/load=stopped")
    assert not has_loads(spark, loads)
    assert days_of(history_store.load_increment(spark, bars(spark, [1, 2, 3, 4]), base, loads)) == [2, 3, 4]
    assert history_store.load_increment(spark, bars(spark, [1, 2, 3, 4]), base, loads).count() == 0
    assert days_of(history_store.read_stored(spark, base, loads)) == [1, 2, 3, 4]


def test_half_written_marks_are_written_again(spark, tmp_path):
    (tmp_path / "marks" / "load=first-start" / "_temporary").mkdir(parents=True)
    for days in ([1, 2], [1, 2, 3]):
        marks = _fixed_marks(spark, bars(spark, days), f"{tmp_path}/marks")
        assert marks.columns == MARKS.fieldNames()
        assert [r["_mark"].day for r in marks.collect()] == [2]


def test_batch_load_after_a_stream_appends_nothing(spark, tmp_path):
    streamed = history_store.streamed_path(str(tmp_path))
    append_rows(bars(spark, [1, 2], HISTORY_LOG, (1, dt.datetime(2024, 1, 3))), streamed, "batch-0")
    append_rows(bars(spark, [2], HISTORY_LOG, (2, dt.datetime(2024, 1, 4))), streamed, "batch-1")
    got = history_store.load_increment(spark, bars(spark, [1, 2]), None, f"{tmp_path}/loads", streamed=streamed)
    assert got.count() == 0
    assert days_of(history_store.read_stored(spark, None, f"{tmp_path}/loads", streamed)) == [1, 2]
