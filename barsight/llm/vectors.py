"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest pivots in order.  Inverted lists lead from
each pivot to the vectors that name it; two vectors that share enough pivots
are compared exactly.  Long lists are cut into blocks and every pair of blocks
is a task of its own, so neither memory nor a task's work grows with a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, partitions, saved
from barsight.llm.components import components

COSINE = 0.95
NEAREST = 10
SHARED = 2
# Pivots come from a sample of the vectors: about one for every PER_PIVOT vectors, up to MAX_PIVOTS,
# less those close to another pivot.
PER_PIVOT, MIN_PIVOTS, MAX_PIVOTS = 50, 32, 4096
BLOCK = 2048


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(x.as_buffer() for x in column), "<f8").reshape(len(column), -1)


def spread_out(units: np.ndarray, cosine: float) -> np.ndarray:
    """The rows of ``units`` without those of at least this cosine to an earlier row that stays.

    Pivots inside a dense group would divide it: its members would each name
    other ones, and their links would go unseen.
    """
    stays = np.ones(len(units), bool)
    for i in range(len(units)):
        if stays[i]:
            stays[i + 1 :] &= units[i + 1 :] @ units[i] < cosine
    return units[stays]


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """One row per distinct usable vector: ``key``, ``id`` (smallest), ``copies``, ``length`` and ``unit`` (bytes)."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for vector in batch.column("vector").to_pylist():
                vector = np.array(vector, "<f8")
                vector /= np.abs(vector).max()
                made.append((vector / np.linalg.norm(vector)).tobytes())
            kept = batch.select(["key", "id", "copies", "length"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(made, pa.binary())], names=[*kept.schema.names, "unit"])

    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False))
    groups = (
        rows.where(usable)
        .groupBy("key", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("length", F.size("vector"))
    )
    kind = rows.schema["id"].dataType.simpleString()
    return groups.mapInArrow(scale, f"key long, id {kind}, copies long, length int, unit binary")


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE
) -> DataFrame:
    """Links between vectors of at least this cosine, and the groups they form.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``.
    Null and zero vectors and those with null or non-finite components link with
    nothing, vectors of different length neither.  Equal vectors count as one
    while searching.  Rows with a null id have no links and a null component.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), F.xxhash64(vector).alias("key"))
    units = saved(distinct_vectors(rows), "unit-vectors")
    kind = units.schema["id"].dataType.simpleString()
    wanted = min(MAX_PIVOTS, max(MIN_PIVOTS, units.count() // PER_PIVOT))
    sample = units.orderBy(F.xxhash64("id"), "id").limit(wanted).select("length", "unit").toArrow().to_pylist()
    pivots: dict[int, np.ndarray] = {}
    for size in {p["length"] for p in sample}:
        drawn = np.stack([np.frombuffer(p["unit"], "<f8") for p in sample if p["length"] == size])
        # Twice the angle of a link: no vector links with two pivots.
        pivots[size] = spread_out(drawn, 2 * cosine**2 - 1 if cosine > 0 else -1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = []
            for size, unit in zip(batch.column("length").to_pylist(), batch.column("unit").to_pylist(), strict=True):
                known = pivots.get(size, np.zeros((1, size)))
                near = known @ np.frombuffer(unit, "<f8")
                count = min(NEAREST, len(near))
                first = np.argpartition(-near, count - 1)[:count]
                nearest.append(first[np.argsort(-near[first], kind="stable")].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.list_(pa.int32()))], names=[*batch.schema.names, "nearest"])

    described = saved(
        units.drop("key").mapInArrow(describe, f"id {kind}, copies long, length int, unit binary, nearest array<int>"), "permutations"
    )
    listed = described.select("length", F.explode("nearest").alias("pivot"), "id", "copies", "unit", "nearest")
    sizes = listed.groupBy("length", "pivot").agg(F.count(F.lit(1)).alias("n"))
    sizes = F.broadcast(sizes.select("length", "pivot", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    # A vector of block i meets those of every block j in the task (min(i, j), max(i, j)).
    tiles = (
        listed.join(sizes, ["length", "pivot"])
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        pivot = table.column("pivot")[0].as_py()
        order = table.sort_by("id")
        unit, block = _matrix(order.column("unit")), order.column("block").to_numpy()
        copies = order.column("copies").to_numpy()
        near = order.column("nearest").combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
        left = np.arange(len(unit))
        lowest, links = left.copy(), np.zeros(len(unit), np.int64)
        pairs = []
        for start in range(0, len(unit), 512):
            a, b = np.nonzero(unit[start : start + 512] @ unit.T >= cosine)
            a += start
            # A pair is counted in the list of the first pivot that both name, in one task.
            mine = (a < b) & ((block[a] != block[b]) | (low == high))
            a, b = a[mine], b[mine]
            same = near[a][:, :, None] == near[b][:, None, :]
            named = same.any(axis=2)
            first = np.where(named, near[a], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max)
            mine = (named.sum(axis=1) >= min(SHARED, near.shape[1])) & (first == pivot)
            pairs.append((a[mine], b[mine]))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:  # spread the lowest row of each connected group
            before = lowest.copy()
            np.minimum.at(lowest, a, lowest[b])
            np.minimum.at(lowest, b, lowest[a])
            lowest = lowest[lowest]
            if (lowest == before).all():
                break
        found = pa.array(np.flatnonzero(links))
        ids = order.column("id").combine_chunks()
        return pa.table({"id": ids.take(found), "joined": ids.take(pa.array(lowest[links > 0])), "links": pa.array(links[links > 0])})

    tasks = max(partitions(spark), math.ceil(wanted / 8))
    links = saved(
        tiles.drop("other", "blocks").repartition(tasks, "length", "pivot", "low", "high")
        .groupBy("length", "pivot", "low", "high").applyInArrow(compare, f"id {kind}, joined {kind}, links long"),
        "vector-links",
    )
    groups = components(links.select(F.col("id").alias("a"), F.col("joined").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = units.join(counts, "id", "left").join(groups, "id", "left").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    placed = rows.select("id", F.when(F.col("id").isNotNull(), F.col("key")).alias("key")).join(
        broadcast_up_to(saved(found, "vector-groups")), "key", "left"
    )
    component = F.coalesce("component_id", "id")
    return placed.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
