"""Named tables across sessions, inputs from the catalog, and the whole market run.  All rows are made up."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barsight.plans import ingest, models
from barsight.plans.refresh import run_market_refresh
from barsight.sources import tables
from barsight.sources.warehouse import Warehouse


def test_another_session_finds_and_extends_tables_by_name(spark, warehouse):
    Warehouse(spark, warehouse).append("notes", spark.createDataFrame([("A", 1)], "ticker string, n long"))
    later = spark.newSession()
    house = Warehouse(later, warehouse)
    assert list(house.schemas()) == ["notes"]
    house.append("notes", later.createDataFrame([(2, "B", True)], "n long, ticker string, extra boolean"))
    house.attach()
    assert [tuple(r) for r in later.sql("select ticker, n from notes order by n").collect()] == [("A", 1), ("B", 2)]
    with pytest.raises(AnalysisException):
        house.append("notes", later.createDataFrame([("C",)], "n string"))


def test_a_table_can_be_replaced_from_its_own_rows(spark, warehouse):
    house = Warehouse(spark, warehouse)
    house.append("notes", spark.range(10))
    assert house.replace("notes", house.read("notes").where("id > 6")).count() == 3
    house.append("notes", spark.range(1))
    assert sorted(r.id for r in house.read("notes").collect()) == [0, 7, 8, 9]


def test_reports_train_once_for_the_same_bars(spark, data_root, warehouse, monkeypatch):
    folder = f"{data_root}/sf0.01"
    first = models.run_signal_precision(spark, folder, warehouse).collect()
    trained = []
    monkeypatch.setattr(models, "walk_forward_backtest", trained.append)
    assert sorted(models.run_signal_precision(spark, folder, warehouse).collect()) == sorted(first) and first
    assert models.run_prediction_counts(spark, folder, warehouse).count() >= len(first)
    assert not trained


def test_a_changed_input_is_computed_again(spark, warehouse):
    house = Warehouse(spark, warehouse)
    sums = [house.result_for("sums", spark.range(n), lambda df: df.agg(F.sum("id").alias("s"))).first().s for n in (3, 4, 3)]
    assert sums == [3, 6, 3] and house.read("sums").count() == 2
    calls = []
    for _ in range(2):  # an empty result counts as one
        house.result_for("none", spark.range(2), lambda df: calls.append(1) or df.where("id < 0")).collect()
    assert len(calls) == 1


def test_jobs_read_tables_of_the_catalog(spark, data_root, tmp_path):
    spark.sql(f"create database if not exists market location '{tmp_path}/market'")
    for name in ("price_history", "vendor_bars"):
        rows = tables.read_table(spark, f"{data_root}/sf0.001", name)
        rows.select(*reversed(rows.columns)).write.saveAsTable(f"market.{name}")
    named = ingest.run_history_load(spark, "catalog:market")
    assert named.count() == ingest.run_history_load(spark, f"{data_root}/sf0.001").count() > 0
    assert tables.find_table(spark, "catalog:market", "train_windows") is None
    spark.sql("drop database market cascade")


def test_a_second_market_run_appends_nothing_and_reports_the_same(spark, data_root, warehouse):
    folder = f"{data_root}/sf0.01"
    first, second = (
        {r.ticker: r for r in run_market_refresh(spark, folder, warehouse).collect()} for _ in range(2)
    )
    assert first and sum(r.new_bars for r in first.values()) > 0
    assert {t: r.asDict() | {"new_bars": 0} for t, r in first.items()} == {t: r.asDict() for t, r in second.items()}
    assert first["QQQ"].correlation is None and first["QQQ"].linear_accuracy is not None
    house = Warehouse(spark, warehouse)
    assert set(house.schemas()) == {"listing", "price_history", "industries", "coefficients", "forecasts"}
    history = house.read("price_history")
    assert history.count() == tables.price_history(spark, folder).count() + ingest.run_history_load(spark, folder).count()
