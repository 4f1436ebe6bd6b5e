"""Near-duplicate texts by DartMinHash signatures and banded joining.

A text is a weighted set of word shingles.  Each unit of a shingle's weight is
a region at which hashed darts arrive in order of rank; the earliest dart of
each signature coordinate is kept.  Two texts agree on a coordinate with the
probability of their weighted Jaccard similarity, and short or long texts cost
about one signature length of darts on top of one look at each shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import DOCUMENTS_AT_ONCE, broadcast_up_to, for_worker, saved, text_of
from barsight.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares no band with probability (1 - 0.8**5)**25 < 5e-5.
BANDS, BAND_ROWS = 25, 5
BYTES_AT_ONCE = 1 << 19
# Texts that share a unit are paired one by one up to this number, and compared in blocks beyond.
PAIRED_TEXTS, BLOCK_TEXTS, COLUMNS_AT_ONCE = 8, 256, 8192
# Unit frequencies are counted in so many slots.
SLOTS = 1 << 20
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def shingle_units(texts: list[bytes], words: int, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed units of shingle weight of each text, and the text each belongs to.

    The n-th occurrence of a shingle in a text is a unit of its own, so the
    weighted similarity of two texts is the plain one of their units.  A text
    of fewer words has one shingle of all of them.  ``up`` and ``down`` hold the
    powers of the hash base and of its inverse.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts_of = np.cumsum([0, *(len(t) + 1 for t in texts)])
    white = WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    first, last = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])
    word = mixed((sums[last] - sums[first]) * down[first])
    text = np.searchsorted(starts_of, first, "right") - 1
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    length = np.minimum(counts, words)[text]
    starts = np.flatnonzero(np.arange(len(word)) + length <= ends[text])
    shingle = np.zeros(len(starts), np.uint64)
    for k in range(words):
        inside = k < length[starts]
        shingle[inside] = mixed(shingle[inside] * np.uint64(BASE) + word[starts[inside] + k])
    # Sorting text and hash together brings repeated shingles of a text side by side.
    key = np.sort(text[starts].astype(np.uint64) << np.uint64(44) | shingle >> np.uint64(20))
    new = np.flatnonzero(np.diff(key, prepend=key[:1] + np.uint64(1)) != 0)
    repeat = np.arange(len(key)) - np.repeat(new, np.diff(new, append=len(key)))
    units = mixed((key & np.uint64((1 << 44) - 1)) + (repeat.astype(np.uint64) << np.uint64(44)))
    return units, (key >> np.uint64(44)).astype(np.int64)


def dart_minhash(units: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (``texts`` x ``size``): the lowest dart rank of each coordinate.

    Ranks of a unit's darts are the arrivals of a Poisson process; a text looks
    at ranks up to a bound that leaves few coordinates empty, and doubles the
    bound while any is.  A text without units keeps infinite ranks.
    """
    weights = np.bincount(text, minlength=texts)
    lowest = np.full(texts * size, np.inf)
    bound = size * (math.log(size) + 2) / np.maximum(weights, 1)
    open_texts = weights > 0
    while open_texts.any():
        active = open_texts[text]
        unit, owner = units[active], text[active]
        limit, rank, throw = bound[owner], np.zeros(len(unit)), 0
        while len(unit):
            throw += 1
            dart = mixed(unit + np.uint64(throw * BASE % (1 << 64)))
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) / (1 << 53))
            hit = rank < limit
            unit, owner, limit, rank, dart = unit[hit], owner[hit], limit[hit], rank[hit], dart[hit]
            np.minimum.at(lowest, owner * size + (mixed(dart) % np.uint64(size)).astype(np.int64), rank)
        open_texts &= np.isinf(lowest.reshape(texts, size)).any(axis=1)
        bound = bound * 2
    return lowest.reshape(texts, size)


def shingled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batches in parts of limited text size, each with its texts' (column ``body``) units and their owners."""
    # Held for the worker, which lets go of what an earlier step, such as a memo of words, left there.
    up, down = for_worker(("hash powers", BYTES_AT_ONCE), lambda: [powers(b, BYTES_AT_ONCE) for b in (BASE, pow(BASE, -1, 1 << 64))])
    for batch in batches:
        sizes = np.cumsum([len(t) + 1 for t in (x.as_buffer() or b"" for x in batch.column("body"))])
        at = 0
        while at < batch.num_rows:
            done = int(sizes[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + BYTES_AT_ONCE, "right")))
            part = batch.slice(at, to - at)
            at = to
            texts = part.column("body").to_pylist()
            needed = sum(map(len, texts)) + len(texts)
            if needed > len(up):
                up, down = powers(BASE, needed), powers(pow(BASE, -1, 1 << 64), needed)
            yield part, *shingle_units(texts, words, up, down)


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``copy_of`` (hash of the text) and ``bands`` (one hash each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, units, text in shingled(batches, words):
            ranks = dart_minhash(units, text, part.num_rows, BANDS * BAND_ROWS)
            band = np.zeros((part.num_rows, BANDS), np.uint64)
            for row in range(BAND_ROWS):
                band = mixed(band * np.uint64(BASE) + np.ascontiguousarray(ranks[:, row::BAND_ROWS]).view(np.uint64))
            filled = np.bincount(text, minlength=part.num_rows) > 0
            bands = pa.array([b if ok else [] for b, ok in zip(band.view(np.int64).tolist(), filled, strict=True)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("copy_of"), bands], names=["id", "copy_of", "bands"])

    body = text_of(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(body, F.length(body)).alias("copy_of"), body.cast("binary").alias("body"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, copy_of long, bands array<long>")


def unit_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``units`` (sorted 32-bit hashes) of the documents whose id is among ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, units, text in shingled(batches, words):
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            short = (units >> np.uint64(32)).astype("<u4")
            sets = pa.array([np.sort(short[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), sets], names=["id", "units"])

    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("body")).join(ids, "id", "left_semi")
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, units binary")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose unit sets have at least this Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("a_units"), batch.column("b_units"), strict=True):
                x, y = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                good.append(common >= similarity * (len(both) - common) and common > 0)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("units").alias("a_units"))
    right = sets.select(F.col("id").alias("b"), F.col("units").alias("b_units"))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_units", "b_units").mapInArrow(run, f"a {kind}, b {kind}")


def remaining_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Verified links (``a``, ``b``) between texts of different ``component``: all that connect components.

    A text's rarest units are so many that two texts of at least this similarity
    share one.  The order of units is the same for all texts: by how often
    their slot occurs, then by value.  Texts that share a unit of few texts are
    paired; units of more texts put their texts into one family.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for units in batch.column("units"):
                total += 0 if not len(units.as_buffer()) else np.bincount(np.frombuffer(units.as_buffer(), "<u4") % SLOTS, minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    counts = sets.select("units").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("units"):
                units = np.frombuffer(value.as_buffer(), "<u4")
                least = math.ceil(similarity * len(units) - 1e-6)
                found.append(units[np.lexsort((units, often[units % SLOTS]))][: len(units) - least + 1].astype(np.int64))
            sizes = pa.array([len(v.as_buffer()) for v in batch.column("units")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("component"), sizes, pa.array(found, pa.list_(pa.int64()))], names=["id", "component", "size", "rare"]
            )

    kind = sets.schema["id"].dataType.simpleString()
    listed = sets.select("id", "component", "units").mapInArrow(rarest, f"id {kind}, component {kind}, size long, rare array<long>")
    listed = listed.select("id", "component", "size", F.explode("rare").alias("unit"))
    # Only units that texts of several components share lead to a pair.
    shared = listed.groupBy("unit").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    listed = saved(listed.join(shared.select("unit"), "unit"), "rare-units")
    few = listed.groupBy("unit").agg(F.count("*").alias("texts"), F.min("id").alias("first"))
    few = saved(few, "unit-sizes")
    paired = listed.join(few.where(F.col("texts") <= PAIRED_TEXTS).select("unit"), "unit")
    a, b = (paired.select("unit", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "component", "size"))) for side in "ab")
    alike = (F.col("a_size") >= similarity * F.col("b_size")) & (F.col("b_size") >= similarity * F.col("a_size"))
    pairs = (
        a.join(b, "unit")
        .where((F.col("a_id") < F.col("b_id")) & (F.col("a_component") != F.col("b_component")) & alike)
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )
    found = verified(pairs, sets, similarity)
    frequent = listed.join(few.where(F.col("texts") > PAIRED_TEXTS), "unit").where("id != first")
    families = saved(frequent.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "families")
    return found if families.isEmpty() else found.union(family_links(sets, components(families), similarity))


def family_links(sets: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of one family, of which each task compares two blocks.

    Texts of a component that fills a block have blocks of their own, which need
    no comparing with each other.  A task returns no more links than join the
    components it sees, so rows do not grow with the number of pairs.
    """
    members = sets.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id")
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("texts"))
    sizes = sizes.withColumn("own", F.when(F.col("texts") > BLOCK_TEXTS, F.col("component")))
    shared = sizes.groupBy("family", "own").agg(F.sum("texts").alias("together"))
    sizes = sizes.join(shared, (sizes.family == shared.family) & sizes.own.eqNullSafe(shared.own)).select(sizes["*"], "together")
    number = F.pmod(F.xxhash64("id"), F.ceil(F.col("together") / BLOCK_TEXTS))
    members = members.join(broadcast_up_to(saved(sizes, "family-sizes")), ["family", "component"])
    members = saved(members.select("family", "own", number.alias("block"), "id", "component", "units"), "family-texts")

    blocks = saved(members.select("family", "own", "block").distinct(), "family-blocks")
    one, two = (blocks.select("family", F.struct("own", "block").alias(side)) for side in ("one", "two"))
    meetings = one.join(two, "family").where((F.col("one") <= F.col("two")) & ~F.coalesce(F.col("one.own") == F.col("two.own"), F.lit(False)))
    meetings = meetings.select("family", "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("place"))
    place = F.struct("own", "block")
    dealt = members.withColumn("place", place).join(meetings, ["family", "place"])

    def compare(texts: pa.Table) -> pa.Table:
        units = [np.frombuffer(u.as_buffer(), "<u4") for u in texts.column("units")]
        ids, owners = (texts.column(c).to_pylist() for c in ("id", "component"))
        sizes = np.array([len(u) for u in units])
        text = np.repeat(np.arange(len(units)), sizes)
        values, unit, often = np.unique(np.concatenate(units), return_inverse=True, return_counts=True)
        repeated = often[unit] > 1
        text, unit = text[repeated], (np.cumsum(often > 1) - 1)[unit[repeated]]
        order = np.argsort(unit, kind="stable")
        text, unit = text[order], unit[order]
        common = np.zeros((len(units), len(units)), np.float32)
        for first in range(0, int(unit[-1]) + 1 if len(unit) else 0, COLUMNS_AT_ONCE):
            part = slice(*np.searchsorted(unit, [first, first + COLUMNS_AT_ONCE]))
            holds = np.zeros((len(units), COLUMNS_AT_ONCE), np.float32)
            holds[text[part], unit[part] - first] = 1
            common += holds @ holds.T
        near = np.triu(common >= similarity * (sizes[:, None] + sizes - common), 1) & (common > 0)
        _, owner = np.unique(np.array(owners), return_inverse=True)
        near &= owner[:, None] != owner
        leader = list(range(int(owner.max()) + 1))

        def leading(x: int) -> int:
            while leader[x] != x:
                leader[x] = x = leader[leader[x]]
            return x

        links = []
        for a, b in np.argwhere(near).tolist():
            x, y = leading(int(owner[a])), leading(int(owner[b]))
            if x != y:
                leader[x] = y
                links.append((ids[a], ids[b]))
        kind = texts.schema.field("id").type
        return pa.table([pa.array([link[side] for link in links], kind) for side in (0, 1)], ["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    return dealt.groupBy("family", "one", "two").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The near-duplicate class of each document.

    Returns one row per input row: the id, ``class_id`` (smallest id of the
    class), ``class_size`` and ``kept`` (whether it is that smallest id).  A
    class is what links of at least ``similarity`` between five-word shingles
    connect.  Equal texts always share a class, empty ones and null included;
    rows repeating an id share one row's fate.  Rows with a null id are classes
    of their own.

    Copies count as one text.  The texts of a band's bucket are compared with
    its smallest id.  Buckets whose texts are still in several classes are then
    compared with one random member per band.  The texts of buckets that even
    then hold several classes are matched by their rarest shingles, as pairs or
    block against block, which finds every link that is left between classes.
    """
    signed = saved(signatures(docs, id_col, text_col), "signatures", DOCUMENTS_AT_ONCE)
    copies = saved(
        signed.where("id is not null").groupBy("copy_of").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "copies"
    )
    firsts = broadcast_up_to(copies.select(F.col("first_id").alias("id")).distinct(), 2_000_000)
    buckets = signed.join(firsts, "id", "left_semi").select("id", F.posexplode("bands").alias("band", "hash"))
    centres = buckets.groupBy("band", "hash").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre != last")
    shared = saved(buckets.join(centres, ["band", "hash"]).select("band", "hash", "id", "centre").distinct(), "shared-buckets")
    # Only texts that share a bucket are ever compared, so only their units are kept.
    compared = broadcast_up_to(saved(shared.select("id").distinct(), "compared-ids"), 2_000_000)
    units = saved(unit_sets(docs, compared, id_col, text_col), "units", DOCUMENTS_AT_ONCE)

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = broadcast_up_to(saved(ids.distinct(), "compared-ids"), 2_000_000)
        return units.join(wanted, "id", "left_semi").dropDuplicates(["id"])

    pairs = shared.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = saved(verified(pairs, units.dropDuplicates(["id"]), similarity), "links")
    classes = components(links)

    def in_classes(classes: DataFrame) -> DataFrame:
        return shared.join(broadcast_up_to(classes.withColumnRenamed("node", "id")), "id", "left").select(
            "band", "hash", "id", "centre", F.coalesce("component", "id").alias("component")
        )

    named = in_classes(classes)
    member = F.struct(F.xxhash64("id", "band").alias("h"), F.col("id").alias("id"), F.col("component").alias("component"))
    open_buckets = (
        named.groupBy("band", "hash")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(member).alias("pick"))
        .where("low != high")
        .select("band", "hash", "pick")
    )
    again = saved(
        named.join(open_buckets, ["band", "hash"])
        .where((F.col("component") != F.col("pick.component")) & (F.col("pick.id") != F.col("centre")) & (F.col("id") != F.col("centre")))
        .select(F.col("id").alias("a"), F.col("pick.id").alias("b"))
        .distinct(),
        "pairs",
    )
    more = saved(verified(again, sets_of(again.select(F.explode(F.array("a", "b")).alias("id"))), similarity), "links")
    if not more.isEmpty():
        links = links.union(more)
        classes = components(links)

    named = in_classes(classes)
    mixed_buckets = (
        named.groupBy("band", "hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    )
    unsettled = saved(named.join(mixed_buckets, ["band", "hash"]).select("id", "component").distinct(), "unsettled")
    if not unsettled.isEmpty():
        left = saved(sets_of(unsettled.select("id")).join(broadcast_up_to(unsettled), "id"), "unsettled-sets")
        rest = saved(remaining_links(left, similarity), "links")
        if not rest.isEmpty():
            classes = components(links.union(rest))

    groups = copies.join(
        broadcast_up_to(classes.select(F.col("node").alias("first_id"), "component")), "first_id", "left"
    ).select("copy_of", "copies", F.coalesce("component", "first_id").alias("class_id"))
    sizes = groups.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    groups = broadcast_up_to(saved(groups.join(sizes, "class_id").select("copy_of", "class_id", "class_size"), "classes"))
    known = F.col("id").isNotNull()
    return signed.select("id", "copy_of").join(groups, "copy_of", "left").select(
        F.col("id").alias(id_col),
        F.when(known, F.col("class_id")).alias("class_id"),
        F.when(known, F.col("class_size")).otherwise(F.lit(1)).alias("class_size"),
        (~known | (F.col("id") == F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class, all columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(broadcast_up_to(saved(dropped.distinct(), "near-duplicates"), 2_000_000), id_col, "left_anti")
