"""Named tables that jobs keep under one folder, where later sessions find them again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsight.schemas import INPUT_SCHEMAS
from barsight.sources.storage import (
    append_rows,
    read_appended,
    read_load,
    read_over,
    replace_rows,
    table_exists,
    table_path,
    warehouse_root,
    write_note,
)
from barsight.sources.tables import find_table

INDEX = "tables_index"
# What the folder notes of a table: its columns and the source of the input table that it continues, if any.
NOTE = "columns string, source string"


class Warehouse:
    """The tables under a folder, by name.

    A table comes into being with its first rows.  Its name and columns are
    noted in the folder itself, so a session on any cluster that reaches the
    folder can read the table, add to it or replace it, without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``; by default a fresh folder under the checkpoint directory."""
        self.spark, self.root = spark, warehouse_root(spark, root)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def _notes(self) -> dict[str, Row]:
        index = self.path(INDEX)
        if not table_exists(self.spark, index):
            return {}
        return {r.name: r for r in self.spark.read.schema(f"{NOTE}, name string").parquet(index).collect()}

    def schemas(self) -> dict[str, T.StructType]:
        """The columns of every table, by its name."""
        return {name: T.StructType.fromDDL(note.columns) for name, note in self._notes().items()}

    def continue_from(self, name: str, source: str) -> DataFrame | None:
        """Let a table start from the input table of that name in ``source``; returns that one, if it exists.

        The input table is never written to.  New rows and replacements go to
        the warehouse, and reading the table gives both.
        """
        self._note(name, self._notes().get(name), INPUT_SCHEMAS[name], source)
        return find_table(self.spark, source, name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table and return them.  They need the table's columns, in any order; more are left out."""
        note = self._notes().get(name)
        rows = append_rows(df.to(T.StructType.fromDDL(note.columns)) if note else df, self.path(name))
        self._note(name, note, rows.schema)
        return rows

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows of a table and return it.  ``df`` may read the table; its columns may differ."""
        replace_rows(df, self.path(name))
        self._note(name, self._notes().get(name), df.schema)
        return read_appended(self.spark, self.path(name), df.schema)

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        note = self._notes()[name]
        schema = T.StructType.fromDDL(note.columns)
        base = find_table(self.spark, note.source, name) if note.source else None
        rows = read_over(base, self.spark, self.path(name), schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def result_for(self, name: str, inputs: DataFrame, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``make(inputs)``, computed once for each state of ``inputs`` and read from table ``name`` after that.

        The state is the number of rows and the sum of their hashes, so added,
        removed and changed rows all lead to a new result.  The table holds the
        results of all states, marked by ``input_state``.
        """
        hashes = F.sum(F.xxhash64(*inputs.columns).cast("decimal(38,0)"))
        state = inputs.agg(F.concat_ws("_", F.count("*"), hashes).alias("state")).first().state
        note = self._notes().get(name)
        found = read_load(self.spark, self.path(name), state, T.StructType.fromDDL(note.columns)) if note else None
        if found is None:
            found = append_rows(make(inputs).withColumn("input_state", F.lit(state)), self.path(name), state)
            self._note(name, note, found.schema)
        return found.drop("input_state")

    def attach(self) -> None:
        """Make every table readable by name in SQL, as a temporary view of this session."""
        for name in self.schemas():
            self.read(name).createOrReplaceTempView(name)

    def _note(self, name: str, known: Row | None, schema: T.StructType, source: str | None = None) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        source = source or (known.source if known else None)
        if known is None or (known.columns, known.source) != (columns, source):
            write_note(self.spark, f"{self.path(INDEX)}/name={name}", NOTE, columns, source)
