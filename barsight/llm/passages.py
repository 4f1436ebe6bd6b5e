"""Remove long passages that occur more than once in a corpus.

Equal passages contain equal anchors: the k-gram with the lowest hash in each
window of ``length`` bytes.  Windows that share an anchor form a region, and
only regions whose anchor occurs again are compared.  Regions that are equal as
a whole are settled by counting.  The others are sorted into suffix order in
groups by anchor; a window's neighbours there give its longest previous and
next factor, which tell whether all its bytes occur elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import saved, text_of
from barsight.llm.minhash import BASE, mixed, powers

LENGTH = 400
ANCHOR = 32
BYTES_AT_ONCE = 1 << 21
# Groups of more regions are cut into tiles of about this many.
TILE = 1000
# Windows this near to each other, as seen from their anchor, are compared together first.
BLOCK = 20


def running_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Polynomial sums of all prefixes, from which the hash of any substring follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64, out=sums[1:])
    return sums


def gram_hashes(sums: np.ndarray, down: np.ndarray) -> np.ndarray:
    """The hash of each ``ANCHOR`` consecutive bytes."""
    return mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(sums) - ANCHOR])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def repeated_windows(data: np.ndarray, length: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``starts``, whether its next ``length`` bytes also begin at an earlier start, and at a later one.

    Positions are ranked by their first 8, 16, 32, ... bytes until ``length``:
    the suffix array as far as it matters.  In this order a position's longest
    previous factor is shared with the nearest smaller position next to it.
    """
    head = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)[: len(data)]
    rank = np.unique(np.ascontiguousarray(head).view(">u8").ravel(), return_inverse=True)[1].astype(np.uint64)
    known = 8
    while known < length:
        step = min(known, length - known)
        pairs = rank[: len(rank) - step] << np.uint64(32) | rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        known += step
    rank = rank[starts]
    order = np.argsort(rank, kind="stable")
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def window_blocks(body: bytes, place: int, windows: list[int], length: int) -> list[dict]:
    """Hashes of the given windows of a region, in blocks by their distance to its anchor at ``place``.

    ``core`` is the hash of the bytes that all windows of a block contain.
    Equal windows have their anchor at the same distance, so they lie in blocks
    with equal cores: a block whose core is found once has no match elsewhere.
    """
    blocks = []
    for number, members in groupby(windows, lambda w: (place - w) // BLOCK):
        last = place - number * BLOCK
        contents = [{"at": w, "content": _digest(body[w : w + length])} for w in members]
        blocks.append({"core": _digest(body[last : last - BLOCK + 1 + length]), "windows": contents})
    return blocks


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def regions(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``anchor``, ``start`` and ``stop`` (windows) and ``content`` (hash) of each region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = powers(BASE, BYTES_AT_ONCE), powers(pow(BASE, -1, 1 << 64), BYTES_AT_ONCE)

        def find(rows: list[int], bodies: list[bytes]) -> pa.RecordBatch:
            nonlocal up, down
            data = np.frombuffer(b"".join(bodies), np.uint8)
            if len(data) >= len(up):
                up, down = powers(BASE, len(data) + 1), powers(pow(BASE, -1, 1 << 64), len(data) + 1)
            sums = running_sums(data, up)
            grams = gram_hashes(sums, down)
            lowest = window_minimum(grams, length - ANCHOR + 1)
            ends = np.cumsum([len(b) for b in bodies])
            begins = ends - [len(b) for b in bodies]
            # Regions begin where the anchor changes, behind its place, and where a text begins.
            cut = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (grams[: len(lowest) - 1] == lowest[:-1])])
            cut[begins] = True
            cuts = np.flatnonzero(cut)
            owner = np.searchsorted(ends, cuts, "right")
            stops = np.minimum(np.append(cuts[1:], len(lowest)), ends[owner] - length + 1)
            inside = stops > cuts
            first, stop, owner = cuts[inside], stops[inside], owner[inside]
            content = mixed((sums[stop + length - 1] - sums[first]) * down[first])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(rows, np.int64)[owner]),
                    pa.array(lowest[first].view(np.int64)),
                    pa.array(first - begins[owner]),
                    pa.array(stop - begins[owner]),
                    pa.array(content.view(np.int64)),
                ],
                names=["row", "anchor", "start", "stop", "content"],
            )

        rows, bodies, size = [], [], 0
        for batch in batches:
            for row, body in zip(batch.column("row").to_pylist(), batch.column("body"), strict=True):
                body = body.as_py()
                if len(body) < length:
                    continue
                if rows and size + len(body) >= BYTES_AT_ONCE:
                    yield find(rows, bodies)
                    rows, bodies, size = [], [], 0
                rows.append(row)
                bodies.append(body)
                size += len(body)
        if rows:
            yield find(rows, bodies)

    return texts.select("row", "body").mapInArrow(run, "row long, anchor long, start long, stop long, content long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Each text without the bytes of ``length``-byte strings that start anywhere else too.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (the
    remaining UTF-8 bytes).  Every copy goes, the first one included, and copies
    inside one text count.  Null texts are empty; repeated rows are copies of
    each other; texts shorter than ``length`` stay whole.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text_of(text_col)).alias("row"), text_of(text_col).cast("binary").alias("body")
    )
    found = saved(regions(texts, length).withColumn("size", F.col("stop") - F.col("start")), "regions")
    variants = saved(
        found.groupBy("anchor", "content", "size").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "stop")).alias("at")
        ),
        "region-variants",
    )
    whole = found.join(variants.where("n > 1").select("anchor", "content", "size"), ["anchor", "content"], "left_semi")

    several = variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    tile = F.pmod(F.col("at.row"), F.ceil(F.col("variants") / TILE)).cast("int")
    wanted = (
        variants.join(several, "anchor")
        .select(F.col("at.row").alias("row"), F.struct("anchor", tile.alias("tile"), (F.col("variants") > TILE).alias("tiled"), "at.start", "at.stop").alias("part"))
        .groupBy("row")
        .agg(F.collect_list("part").alias("parts"))
    )
    pieces = (
        texts.select("row", "body").join(wanted, "row").dropDuplicates(["row"])
        .select("row", "body", F.explode("parts").alias("p"))
        .select("p.*", "row", F.substring("body", F.col("p.start").cast("int") + 1, (F.col("p.stop") - F.col("p.start")).cast("int") + length - 1).alias("bytes"))
    )

    window = pa.struct([("at", pa.int64()), ("content", pa.int64())])
    block = pa.struct([("core", pa.int64()), ("windows", pa.list_(window))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = powers(BASE, 2 * length), powers(pow(BASE, -1, 1 << 64), 2 * length)

        def settle(group: list[dict]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(g["bytes"] for g in group), np.uint8)
            sizes = np.array([len(g["bytes"]) for g in group])
            inside = np.arange(len(data)) <= np.repeat(np.cumsum(sizes) - length, sizes)
            earlier, later = repeated_windows(data, length, np.flatnonzero(inside))
            covered, at, out = earlier | later, 0, []
            for g in group:
                windows = len(g["bytes"]) - length + 1
                own = covered[at : at + windows]
                for a, b in zip(*_runs(own), strict=True):
                    out.append((g["row"], g["start"] + int(a), g["start"] + int(b), None))
                if g["tiled"]:
                    # One window of each content goes on to be compared across tiles.
                    grams = gram_hashes(running_sums(np.frombuffer(g["bytes"], np.uint8), up), down)
                    place = int(np.argmax(grams.view(np.int64) == g["anchor"]))
                    first = np.flatnonzero(~earlier[at : at + windows]).tolist()
                    out.append((g["row"], g["start"], None, window_blocks(g["bytes"], place, first, length)))
                at += windows
            columns = [list(c) for c in zip(*out, strict=True)] or [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.list_(block)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["row", "start", "stop", "blocks"]
            )

        group, size, last = [], 0, None
        for batch in batches:
            for part in batch.to_pylist():
                key = (part["anchor"], part["tile"])
                if key != last and size >= BYTES_AT_ONCE:
                    yield settle(group)
                    group, size = [], 0
                last = key
                group.append(part)
                size += len(part["bytes"])
        if group:
            yield settle(group)

    compared = saved(
        pieces.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile").mapInArrow(
            compare,
            "row long, start long, stop long, blocks array<struct<core: long, windows: array<struct<at: long, content: long>>>>",
        ),
        "compared-regions",
    )
    blocks = compared.where("blocks is not null").select("row", "start", F.explode("blocks").alias("b")).select("row", "start", "b.*")
    shared = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    crossing = blocks.join(shared, "core", "left_semi").select("row", "start", F.explode("windows").alias("w")).select(
        "row", (F.col("start") + F.col("w.at")).alias("start"), (F.col("start") + F.col("w.at") + 1).alias("stop"), "w.content"
    )
    again = crossing.groupBy("content").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content")
    spans = (
        whole.select("row", "start", "stop")
        .union(compared.where("blocks is null").select("row", "start", "stop"))
        .union(crossing.join(again, "content", "left_semi").select("row", "start", "stop"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, spans in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                change = np.zeros(len(body) + 1, np.int64)
                for span in spans or ():
                    change[span["start"]] += 1
                    change[span["stop"] + length - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
                out.append((len(body), len(body) - len(kept), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest(), kept))
            columns = [list(c) for c in zip(*out, strict=True)] or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return (
        texts.join(spans, "row", "left")
        .select("id", "body", "spans")
        .mapInArrow(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_col)
    )
