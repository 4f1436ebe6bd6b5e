"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barsight.schemas import INPUT_SCHEMAS
from barsight.session import data_path


# A source of this form names a database of the session's catalog instead of a folder.
CATALOG = "catalog:"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read input table ``name`` from a folder of Parquet tables or from ``catalog:<database>``.

    Declaring the schema skips inference, keeps types stable across files, and
    lets column pruning and filter pushdown reach the Parquet scan.  Tables of
    the catalog may have their columns in any order and more of them.
    """
    schema = INPUT_SCHEMAS[name]
    if source.startswith(CATALOG):
        return spark.table(f"{source.removeprefix(CATALOG)}.{name}").to(schema)
    return spark.read.schema(schema).parquet(data_path(source, name))


def find_table(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    """Input table ``name``, or None if the source has no such table."""
    try:
        return read_table(spark, source, name)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            return None
        raise


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_bars")


def symbol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_directory")


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_profiles")


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


def train_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_windows")
