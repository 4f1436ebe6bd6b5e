"""Results that must hold on tables larger than one range sample and across calls in one session."""

import datetime as dt

from pyspark.sql import functions as F

from barsight.functions.columns import correlation_t_stat, pearson
from barsight.operators.joins import global_row_number
from barsight.operators.universe import model_input
from barsight.sources.listing import profile_field


def bars(spark, ticker, first, days):
    start = F.lit(first).cast("timestamp_ntz")
    return spark.range(days).select(
        F.lit(ticker).alias("ticker"),
        (start + F.make_dt_interval(F.col("id").cast("int"))).alias("ts"),
        *[(F.col("id") % 50 + 1.0).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(10).cast("long").alias("volume"),
    )


def test_row_numbers_have_no_gaps(spark, tmp_path):
    symbols = spark.range(60_000).select(F.sha1(F.col("id").cast("string")).alias("symbol"))
    global_row_number(symbols.repartition(8), [F.col("symbol")]).write.parquet(f"{tmp_path}/numbered")
    numbers = spark.read.parquet(f"{tmp_path}/numbered").select("row_number")
    assert numbers.distinct().count() == 60_000
    assert numbers.agg(F.min("row_number"), F.max("row_number")).first()[:] == (1, 60_000)


def test_new_tickers_are_seen_in_the_same_session(spark, tmp_path):
    path = f"{tmp_path}/history"
    bars(spark, "AAA", dt.datetime(2018, 1, 1), 2600).write.parquet(path)
    first = model_input(spark.read.parquet(path)).select("ticker").distinct().collect()
    bars(spark, "BBB", dt.datetime(2018, 1, 1), 2600).write.mode("append").parquet(path)
    second = model_input(spark.read.parquet(path)).select("ticker").distinct().collect()
    assert [len(first), len(second)] == [1, 2]


def test_no_start_year_keeps_early_bars(spark):
    history = bars(spark, "AAA", dt.datetime(2005, 1, 3), 7500)
    got = model_input(history, start=None).agg(F.min("ts"), F.count("*")).first()
    assert got[0] == dt.datetime(2005, 1, 3) and got[1] == 7500


def test_perfect_correlation_has_no_t_statistic(spark):
    rows = spark.range(500).select((F.rand(3) * 0.1).alias("x")).select("x", (F.col("x") * 3).alias("y"))
    found = rows.agg(pearson("x", "y").alias("r"), pearson(F.col("x"), -F.col("y")).alias("s"))
    got = found.select("r", "s", correlation_t_stat(F.col("r"), F.lit(500))).first()
    assert tuple(got) == (1.0, -1.0, None)


def test_text_behind_a_profile_makes_it_invalid(spark):
    payloads = [
        '{"industry":"Solar"} <html>', '{"industry":"Solar"}\n', '{"sector":"Energy"}',
        '{"industry":5}', '{"industry":{"name":"Solar"}}', '{"industry":"5"}', '{"industry":null}',
    ]
    profiles = spark.createDataFrame(
        [(s, dt.datetime(2026, 1, 1), 1, p) for s, p in zip("ABCDEFG", payloads, strict=True)],
        "symbol string, fetched_at timestamp, run_id long, payload string",
    )
    got = profile_field(profiles.select("symbol"), profiles, "industry").orderBy("symbol").collect()
    assert [r.industry for r in got] == [None, "Solar", "N/A", "N/A", "N/A", "5", "N/A"]
