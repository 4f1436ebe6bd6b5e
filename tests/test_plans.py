"""Physical-plan properties that keep the jobs cheap as the tables grow.

The plans are read from ``explain`` output: the bar table is scanned with
only the needed columns and with the date filters pushed to Parquet, repeated
loads are collapsed on (ticker, ts), and the per-ticker jobs then shuffle the
deduped bars by ticker once.
"""

import contextlib
import io
import os
import re

import pytest

from barsight.operators import features
from barsight.operators.universe import model_input
from barsight.plans import industry, models
from barsight.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def inputs(spark, data_root):
    return model_input(tables.price_history(spark, os.path.join(data_root, "sf0.01")))


def test_bar_scan_prunes_columns_and_pushes_date_filters(inputs):
    plan = _plan(inputs)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("dividends" not in s and "stock_splits" not in s for s in schemas)
    assert "GreaterThanOrEqual(ts," in plan


def _bar_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\), REPARTITION_BY_NUM", plan))


def test_window_job_dedups_by_day_then_shuffles_by_ticker_once(inputs):
    plan = _plan(features.rolling_features(features.direction_labels(inputs)))
    assert _bar_shuffles(plan) == 1
    # Repeated loads are collapsed on (ticker, ts) below the ticker shuffle, so
    # the copies of one ticker never meet in a single task.
    below = plan.split("REPARTITION_BY_NUM", 1)[1]
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, ts#\d+", below)


def test_window_then_aggregate_shuffles_the_bars_once(inputs):
    plan = _plan(industry.max_drawdown(inputs))
    assert _bar_shuffles(plan) == 1
    above_bar_shuffle = plan.split("REPARTITION_BY_NUM")[0]
    assert "ENSURE_REQUIREMENTS" not in above_bar_shuffle


def test_per_ticker_forests_reuse_the_bar_partitioning(inputs):
    assert _bar_shuffles(_plan(models.forest_forecasts(inputs, n_trees=2))) == 1
    labelled = features.direction_labels(inputs)
    assert _bar_shuffles(_plan(models.holdout_classifier(labelled, n_trees=2))) == 1
