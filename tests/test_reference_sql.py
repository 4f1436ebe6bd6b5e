"""Every job with a reference SQL file returns what that SQL returns in DuckDB."""

import os

import pytest

from barsight.jobs import JOBS
from barsight.plans.reference_sql import available, reference_sql
from tests.helpers import assert_same_rows, duckdb_rows

CHECKED = [name for name in available() if name in JOBS]
# The dirty copy of the tables (nulls, repeats, repeated keys) for the jobs that
# clean raw input.
DIRTY = [
    "listing_refresh", "industry_refresh", "history_ingest", "history_load", "history_upsert",
    "revised_bars", "revised_history_replace", "bar_quality_report", "ingest_status", "run_summary",
    "latest_bar", "high_water_marks", "change_check", "missing_sessions", "listing_coverage",
    "daily_mean_close", "model_input", "eligible_tickers", "direction_labels",
    "rolling_features", "return_correlation", "rolling_beta", "sector_correlation",
]


def _check(spark, data_dir, name):
    df = JOBS[name](spark, data_dir)
    columns, expected = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, columns)


def test_every_sql_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.01"), name)
