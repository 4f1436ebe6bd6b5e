"""Table sinks: idempotent appends, replacements in part or in full, and existence checks.

Tables are Parquet folders on shared storage.  An append writes one
``load=<id>`` partition with overwrite semantics, so retrying the same load
(after a lost executor or a driver restart) replaces its own files instead of
adding copies.  A finished load is then recorded in the folder
``<table>_finished``, and readers take only recorded loads: files of a load that
stopped half-way are never read.

A load can also replace what the table holds for some of its keys.  Keys are
dealt into hash buckets; the load writes the new rows of the buckets that change
and names them in its record, and readers leave out older rows of those
buckets.  Files already written stay as they are, so a reader never meets a
half-replaced table and the new rows may be computed from the old ones.  One
job at a time writes to a table; any number may read it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsight.session import scratch_root

LOAD_COLUMN = "load"
# A finished load: its number, and the buckets of which key it replaced, if any.
RECORD = "name string, version long, key string, buckets int, replaced array<int>"


def new_load_id() -> str:
    """A sortable, unique identifier for one load."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def warehouse_root(spark: SparkSession, warehouse: str | None) -> str:
    """The folder holding a job's output tables; a fresh shared folder if none is given."""
    return warehouse.rstrip("/") if warehouse else scratch_root(spark, "warehouse")


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (checked through the data source itself)."""
    try:
        spark.read.schema(T.StructType([])).parquet(path)
        return True
    except AnalysisException:
        return False


def _finished(path: str) -> str:
    return f"{path.rstrip('/')}_finished"


def _records(spark: SparkSession, path: str) -> list[Row]:
    """One record per finished load, oldest first; none if the table does not exist."""
    marks = _finished(path)
    if not table_exists(spark, marks):
        return []
    found = spark.read.schema(f"{RECORD}, {LOAD_COLUMN} string").parquet(marks).collect()
    return sorted(found, key=lambda r: (r.version or 0, r[LOAD_COLUMN]))


def has_loads(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` holds a finished load."""
    return bool(_records(spark, path))


def write_note(spark: SparkSession, path: str, schema: str, *values: object) -> None:
    """Write one row of plain values as one file."""
    columns = zip(T.StructType.fromDDL(schema), values, strict=True)
    row = [F.lit(value).cast(field.dataType).alias(field.name) for field, value in columns]
    spark.range(1).select(*row).coalesce(1).write.mode("overwrite").parquet(path)


def _record(spark: SparkSession, path: str, load_id: str, key: str | None = None, buckets: int | None = None, replaced: list[int] | None = None) -> None:
    """Record a load as finished: one file of one row, which is there as a whole or not at all."""
    version = max((r.version or 0 for r in _records(spark, path)), default=0) + 1
    write_note(spark, f"{_finished(path)}/{LOAD_COLUMN}={load_id}", RECORD, load_id, version, key, buckets, replaced)


def append_rows(df: DataFrame, path: str, load_id: str | None = None) -> DataFrame:
    """Append ``df`` as the load ``load_id`` of the table at ``path``; return that load.

    Creates the table when it does not exist yet.  Writing the same ``load_id``
    twice keeps one copy.
    """
    spark = df.sparkSession
    load_id = load_id or new_load_id()
    target = f"{path.rstrip('/')}/{LOAD_COLUMN}={load_id}"
    df.write.mode("overwrite").parquet(target)
    _record(spark, path, load_id)
    return spark.read.schema(df.schema).parquet(target)


def read_load(spark: SparkSession, path: str, load_id: str, schema: T.StructType) -> DataFrame | None:
    """The rows that one finished load appended; None if there is no such load."""
    if all(record[LOAD_COLUMN] != load_id for record in _records(spark, path)):
        return None
    return spark.read.schema(schema).parquet(f"{path}/{LOAD_COLUMN}={load_id}")


def bucket_of(key: str | None, buckets: int) -> Column:
    """The bucket of a row; a table without a key has one."""
    return F.lit(0) if key is None else F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, path: str) -> int:
    """How many buckets the table's keys are dealt into; its first replacement settles it.

    A new table gets one per shuffle partition, as these are sized for the data.
    """
    settled = [r.buckets for r in _records(spark, path) if r.buckets]
    return settled[0] if settled else int(spark.conf.get("spark.sql.shuffle.partitions"))


def replace_buckets(df: DataFrame, path: str, key: str | None, changed: Sequence[int] | None = None) -> None:
    """Make ``df`` all that the table holds in the ``changed`` buckets of ``key`` (all by default).

    Rows of other buckets stay, and so do their files.  ``df`` may read the table.
    """
    spark = df.sparkSession
    buckets = 1 if key is None else bucket_count(spark, path)
    changed = sorted(range(buckets) if changed is None else changed)
    load_id = new_load_id()
    part = F.concat(F.lit(f"{load_id}."), bucket_of(key, buckets).cast("string"))
    rows = df.withColumn(LOAD_COLUMN, part).hint("rebalance", LOAD_COLUMN)
    rows.write.mode("append").partitionBy(LOAD_COLUMN).parquet(path)
    _record(spark, path, load_id, key, buckets, changed)


def replace_rows(df: DataFrame, path: str) -> None:
    """Make ``df`` all that the table holds.  ``df`` may read the table."""
    replace_buckets(df, path, key=None)


def _not_replaced(records: list[Row], version: Column | int = 0) -> Column:
    """Whether no load after ``version`` has replaced the bucket of a row's key."""
    last: dict[int, int] = {}
    key, buckets = None, 1
    for record in records:
        if record.replaced:
            key, buckets = record.key, record.buckets
            last |= dict.fromkeys(record.replaced, record.version)
    if not last:
        return F.lit(True)
    since = F.array(*(F.lit(last.get(b, 0)) for b in range(buckets)))
    return since[bucket_of(key, buckets)] <= version


def _current(spark: SparkSession, path: str, schema: T.StructType, records: list[Row]) -> DataFrame:
    """The rows of all recorded loads that no later one has replaced, without the load column."""
    parts, last = {}, {}
    for record in records:
        if record.replaced is None:
            parts[record[LOAD_COLUMN]] = record.version or 0
        for bucket in record.replaced or ():
            parts.pop(last.get(bucket), None)
            last[bucket] = f"{record[LOAD_COLUMN]}.{bucket}"
            parts[last[bucket]] = record.version
    if records and records[-1].replaced and len(last) == records[-1].buckets == len(records[-1].replaced):
        parts = {name: version for name, version in parts.items() if version == records[-1].version}
    # The list prunes whole folders.
    full = T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType(), True)])
    rows = spark.read.schema(full).parquet(path).where(F.col(LOAD_COLUMN).isin(list(parts)))
    if len(set(parts.values())) > 1 and last:
        # A load's number settles which rows of an earlier append still count.
        versions = F.create_map(*(F.lit(x) for part in parts.items() for x in part))
        rows = rows.where(_not_replaced(records, versions[F.col(LOAD_COLUMN)]))
    return rows.drop(LOAD_COLUMN)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table: those of finished loads that no later load has replaced."""
    return _current(spark, path, schema, _records(spark, path))


def read_over(base: DataFrame | None, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` on top of ``base``, an older table that it may replace in part but never changes.

    None when neither exists.
    """
    records = _records(spark, path)
    rows = _current(spark, path, schema, records) if records else None
    if base is None:
        return rows
    kept = base.where(_not_replaced(records))
    return kept if rows is None else kept.unionByName(rows)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return what was written.

    ``df`` must not read ``path`` itself; callers that rewrite a table from its
    own contents checkpoint the new contents first.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
