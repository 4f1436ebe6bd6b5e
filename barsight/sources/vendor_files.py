"""Vendor bars from a folder of CSV files, one file per fetch of one symbol.

A file's name says what was fetched: ``<symbol>_<run id>_<fetch time>.csv``, with the
symbol URL-encoded and the time as ``20240110T213000`` (a fraction may follow).  The
files' columns differ, in number and order, so each file's own header
says where a value stands.  Spark's CSV reader takes one order of columns for a whole
folder; here a file is read as one text and its lines are then spread as rows.
A file holds one symbol's history, which its trading days bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.functions.columns import vendor_timestamp
from barsight.schemas import VENDOR_BARS
from barsight.session import checkpoint_dir
from barsight.sources.vendor import history_ingest
from barsight.sources.warehouse import Warehouse

# Header names of the vendor's columns.
VENDOR_HEADERS = {
    "bar_date": "Date", "open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume",
    "dividends": "Dividends", "stock_splits": "Stock Splits", "capital_gains": "Capital Gains",
}
FILE_NAME = r"^(.+)_(\d+)_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)\.csv(?:\.\w+)?$"
# A line ends at a line break outside quotes; blank lines are none.
LINE = r'(?:[^"\r\n]++|"[^"]*+"|")++'
CELL = r'("(?:[^"]++|"")*+"|[^,]*+)(?:,|$)'


def _decoded(text: Column) -> Column:
    """URL-encoded text decoded, a plus sign staying one."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file() -> Column:
    """A row's file name; Spark gives it URL-encoded once more."""
    return _decoded(F.col("_metadata.file_name")).alias("file")


def _cells(line: Column) -> Column:
    """The values of one CSV line, without their quotes."""
    found = F.regexp_extract_all(line, F.lit(CELL), F.lit(1))
    inner = F.lit(r'^"([\s\S]*)"$')
    return F.transform(found, lambda c: F.replace(F.regexp_replace(c, inner, F.lit("$1")), F.lit('""'), F.lit('"')))


def _fetch(file: Column) -> list[Column]:
    """Symbol, run and time of a fetch from its file's name; null if the name has another form."""

    def part(i: int) -> Column:
        return F.regexp_extract(file, FILE_NAME, i)

    known = file.rlike(FILE_NAME)
    day, time = F.concat_ws("-", part(3), part(4), part(5)), F.concat_ws(":", part(6), part(7), part(8))
    return [
        F.when(known, _decoded(part(1))).alias("symbol"),
        part(2).try_cast("bigint").alias("run_id"),
        F.concat_ws(" ", day, time).try_cast("timestamp_ntz").alias("fetched_at"),
    ]


def _value(name: str, kind: str) -> Column:
    """A line's value below the header of a vendor column, null without that header or if it is no such value."""
    text = F.get("cells", F.array_position("header", VENDOR_HEADERS[name]).cast("int") - 1)
    value = text.try_cast(kind)
    # Whole numbers may be written with a decimal point.
    return F.coalesce(value, text.try_cast("double").try_cast(kind)) if kind == "bigint" else value


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The data lines of all files as vendor rows, each with its ``file`` and its ``line`` as written.

    A file that cannot be read gives the lines before the fault, or none.
    """
    texts = spark.read.option("ignoreCorruptFiles", True).text(folder, wholetext=True)
    lines = F.regexp_extract_all(F.ltrim("value", F.lit("\ufeff")), F.lit(LINE), F.lit(0))
    split = texts.select(_file(), lines.alias("lines")).select(
        "file",
        *_fetch(F.col("file")),
        F.transform(_cells(F.get("lines", F.lit(0))), lambda name: F.trim(name)).alias("header"),
        F.slice("lines", F.lit(2), F.size("lines")).alias("lines"),
    )
    # What a file's lines share is ready before they spread.  The outer form avoids a filter that splits each file again.
    shared = ["file", "symbol", "run_id", "fetched_at"]
    spread = split.select(*shared, "header", F.explode_outer("lines").alias("line")).where(F.col("line").isNotNull())
    kinds = {f.name: f.dataType.simpleString() for f in VENDOR_BARS}
    return spread.withColumn("cells", _cells(F.col("line"))).select(
        *shared, "line", *[_value(name, kinds[name]).alias(name) for name in VENDOR_HEADERS]
    )


def load_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What each of ``files`` gave: its data lines, those without a valid date, and the bars of the others."""
    ts = vendor_timestamp("bar_date")
    found = files.select("file", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(0).alias("n")).unionByName(
        lines.select("file", ts.alias("ts"), F.lit(1).alias("n"))
    )
    # Days first, so that a file with many repeated lines is counted where it was read.
    days = found.groupBy("file", "ts").agg(F.sum("n").alias("n"))
    return days.groupBy("file").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("ts").isNull(), F.col("n"))), F.lit(0)).alias("rejected"),
        F.count("ts").alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select(*_fetch(F.col("file")), "lines", "rejected", "bars", "first_ts", "last_ts", "file")


def load_vendor_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load all files of ``folder`` and return one row per file on what it gave.

    Three tables of the warehouse are replaced: ``file_bars`` (one row per ticker and
    day, from the latest fetch), ``rejected_lines`` (lines without a valid date, as
    written, with their file) and ``file_log`` (the returned rows).  Files that
    cannot be read stand in the log with no lines; Spark passes over files of no bytes.
    """
    checkpoint_dir(spark)
    rejected = vendor_timestamp("bar_date").isNull()
    # The files are read once; lines that became bars need not be kept as text.
    lines = file_lines(spark, folder).withColumn("line", F.when(rejected, F.col("line"))).checkpoint()
    files = spark.read.format("binaryFile").load(folder).select(_file())
    house = Warehouse(spark, warehouse)
    house.replace("file_bars", history_ingest(lines.where(F.col("symbol").isNotNull())))
    house.replace("rejected_lines", lines.where(rejected).select("file", "line"))
    return house.replace("file_log", load_log(files, lines))
