"""Exact duplicates by an exchange of compressed fingerprints.

Each input partition (a sender) sends its sorted, Golomb-coded fingerprints to
the owners of the fingerprint ranges.  An owner answers every sender with a
bitmap of the fingerprints that somebody else holds too.  Only the texts of
these suspects are compared byte by byte; unique texts never move.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, partitions, saved, text_of

OWNER_ROWS = 2_000_000


def golomb_encode(values: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Code sorted distinct integers: gap quotients in unary, remainders in ``low_bits`` bits."""
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(low_bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    places = np.arange(low_bits, dtype=np.uint64)
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(unary: bytes, remainders: bytes, count: int, low_bits: int) -> np.ndarray:
    """The integers that :func:`golomb_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low_bits)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * low_bits).reshape(count, low_bits)
    for place in range(low_bits):
        gaps |= bits[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _by_owner(prints: np.ndarray, width: int, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """First position of each owner's range in sorted ``prints``, and the range starts."""
    starts = np.array([(i << width) // owners for i in range(owners + 1)], np.uint64)
    return np.searchsorted(prints, starts), starts


def suspects(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct fingerprints (``print``) that at least two rows share.

    A fingerprint is a prefix of the text's 64-bit hash, about a thousand times
    as wide as the row count needs, so few unique texts are suspected.
    """
    spark = docs.sparkSession
    hashed = saved(
        docs.select(F.spark_partition_id().alias("sender"), F.xxhash64(text_of(text_col)).alias("hash")),
        "fingerprints",
    )
    rows = hashed.count()
    width = min(62, max(16, math.ceil(math.log2(rows + 1)) + 10))
    owners = max(partitions(spark), math.ceil(rows / OWNER_ROWS))
    prints = hashed.select("sender", F.shiftrightunsigned("hash", 64 - width).alias("print"))

    def send(table: pa.Table) -> pa.Table:
        sender = table.column("sender")[0].as_py()
        own = np.unique(table.column("print").to_numpy()).astype(np.uint64)
        cuts, starts = _by_owner(own, width, owners)
        out = []
        for owner in np.flatnonzero(np.diff(cuts)):
            part = own[cuts[owner] : cuts[owner + 1]] - starts[owner]
            low_bits = max(1, int(math.log2(max(2.0, 0.69 * float(part[-1] + 1) / len(part)))))
            out.append((sender, int(owner), len(part), low_bits, *golomb_encode(part, low_bits)))
        return _table(out, ("sender", "owner", "count", "low_bits", "unary", "remainders"))

    def answer(table: pa.Table) -> pa.Table:
        blocks = table.to_pylist()
        parts = [golomb_decode(b["unary"], b["remainders"], b["count"], b["low_bits"]) for b in blocks]
        _, at, holders = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.split(holders[at] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return _table(
            [(b["sender"], b["owner"], np.packbits(s).tobytes()) for b, s in zip(blocks, shared, strict=True)],
            ("sender", "owner", "bitmap"),
        )

    def receive(table: pa.Table, bitmaps: pa.Table) -> pa.Table:
        own, copies = np.unique(table.column("print").to_numpy(), return_counts=True)
        cuts, _ = _by_owner(own.astype(np.uint64), width, owners)
        found = copies > 1
        for b in bitmaps.to_pylist():
            start, end = cuts[b["owner"]], cuts[b["owner"] + 1]
            found[start:end] |= np.unpackbits(np.frombuffer(b["bitmap"], np.uint8), count=end - start).astype(bool)
        return pa.table({"print": pa.array(own[found], pa.int64())})

    blocks = prints.groupBy("sender").applyInArrow(
        send, "sender int, owner int, count int, low_bits int, unary binary, remainders binary"
    )
    bitmaps = blocks.groupBy("owner").applyInArrow(answer, "sender int, owner int, bitmap binary")
    flagged = prints.groupBy("sender").cogroup(bitmaps.groupBy("sender")).applyInArrow(receive, "print long")
    found = saved(flagged.distinct(), "suspects")
    return found.withColumn("width", F.lit(width))


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"bitmap": pa.binary(), "unary": pa.binary(), "remainders": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({n: pa.array(list(c), kinds.get(n, pa.int32())) for n, c in zip(names, columns, strict=True)})


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text held by several rows: ``text_sha256``, ``keep_id``, ``group_size``.

    Copies are counted before the shuffle, so a text that fills a third of the
    table reaches its group as one row per input partition.
    """
    found = suspects(docs, text_col)
    width = found.select("width").first()
    if width is None:
        return docs.select(
            F.lit("").alias("text_sha256"), F.col(id_col).alias("keep_id"), F.lit(0).cast("long").alias("group_size")
        ).limit(0)
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body")).withColumn(
        "print", F.shiftrightunsigned(F.xxhash64("body"), 64 - width[0])
    )
    return saved(
        texts.join(broadcast_up_to(found.select("print")), "print", "left_semi")
        .groupBy("body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "duplicate-groups",
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of identical texts stays.

    Returns one row per input row: the id, ``keep_id`` (the largest id with the
    same text), ``group_size``, ``kept`` and ``text_sha256``.  A null text
    equals the empty text.  Rows that repeat an id with the same text share one
    decision.  A row with a null id stays only if no row with an id has its
    text.  An empty table gives no rows; other columns are ignored.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text_of(text_col), 256).alias("text_sha256"))
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        size.alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of identical texts, all columns unchanged.

    The row with the largest id stays; rows that repeat both text and id, or
    that share a text and have no id at all, stay together.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.sha2(text_of(text_col), 256).alias("text_sha256"))
    unique = F.col("group_size").isNull()
    return (
        rows.join(broadcast_up_to(groups), "text_sha256", "left")
        .where(unique | F.col("keep_id").eqNullSafe(F.col("row")[id_col]))
        .select("row.*")
    )
