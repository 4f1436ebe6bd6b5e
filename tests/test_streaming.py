"""Stream loads: same final result as the batch jobs, and a restart adds nothing twice."""

import os

from pyspark.sql import functions as F

from barsight.schemas import FETCH_ATTEMPTS, PRICE_HISTORY, VENDOR_BARS
from barsight.sources import fetch_log, vendor
from barsight.operators import history
from barsight.streaming import loads


def _stage(spark, src, schema, time_col, folder, parts):
    df = spark.read.schema(schema).parquet(src)
    df.repartitionByRange(parts, F.col(time_col)).write.mode("overwrite").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_load_stream_matches_batch_and_resumes(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    arrivals = str(tmp_path / "vendor")
    raw = spark.read.schema(VENDOR_BARS).parquet(f"{data}/vendor_bars.parquet")
    # First half of the fetches arrives, the stream runs and stops ...
    raw.where(F.col("run_id") <= raw.agg(F.min("run_id")).first()[0]).write.parquet(f"{arrivals}/a")
    stored = spark.read.schema(PRICE_HISTORY).parquet(f"{data}/price_history.parquet")
    root = str(tmp_path / "job")
    source = f"{arrivals}/*"
    loads.history_load_until_caught_up(spark, source, stored, root, files_per_batch=1)
    # ... then the rest arrives and the same job resumes from its checkpoint.
    raw.where(F.col("run_id") > raw.agg(F.min("run_id")).first()[0]).write.parquet(f"{arrivals}/b")
    got = loads.history_load_until_caught_up(spark, source, stored, root, files_per_batch=1)
    expected = history.new_bars(vendor.history_ingest(raw), stored)
    assert _sorted(got) == _sorted(expected)
    again = loads.history_load_until_caught_up(spark, source, stored, root, files_per_batch=1)
    assert again.count() == got.count()


def test_latest_bar_and_fetch_status_streams(spark, data_root, tmp_path):
    data = os.path.join(data_root, "odd")
    bars, attempts = str(tmp_path / "bars"), str(tmp_path / "attempts")
    _stage(spark, f"{data}/vendor_bars.parquet", VENDOR_BARS, "fetched_at", bars, 4)
    _stage(spark, f"{data}/fetch_attempts.parquet", FETCH_ATTEMPTS, "attempted_at", attempts, 3)
    root = str(tmp_path / "job")
    status = loads.fetch_status_until_caught_up(spark, attempts, bars, root, files_per_batch=1)
    raw_bars = spark.read.schema(VENDOR_BARS).parquet(f"{data}/vendor_bars.parquet")
    raw_attempts = spark.read.schema(FETCH_ATTEMPTS).parquet(f"{data}/fetch_attempts.parquet")
    assert _sorted(status) == _sorted(fetch_log.ingest_status(raw_attempts, raw_bars))
    latest = loads.latest_bar_until_caught_up(spark, bars, root, files_per_batch=1)
    parsed = vendor.parsed_bars(raw_bars).where(F.col("ts").isNotNull())
    best = parsed.groupBy("ticker").agg(F.max("ts").alias("ts"))
    assert _sorted(latest.select("ticker", "ts")) == _sorted(best)
