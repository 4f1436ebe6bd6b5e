"""Pack documents into few token sequences of bounded length, cutting only those that are longer.

Pieces are first put where they fit best.  A local search then takes one
underfull sequence after the other, the fullest first, and fills it from
emptier ones: it moves a document over, exchanges one for one, or two for one.
Each step makes the sum of squared fills grow, so the emptiest sequences run
empty and are saved.  Tasks search in blocks of bounded size; sequences
that stay underfull are dealt into new blocks, until a round saves too few.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import saved, text_of
from barsight.llm.packing import DOCUMENTS_AT_ONCE, SEQUENCE_LENGTH, read_vocabulary, word_tokenizer

END_ID = 0
# Pieces that one task packs together: 24 bytes each, about half a second of work.
BLOCK_PIECES = 1 << 16
# The search ends with the first round that saves a smaller share of the sequences it took.
LEAST_SAVED = 1e-4
PLACES = "key long, length int, sequence_id long, offset long, room int"

Bin = list[int]


class Offers:
    """What open bins could give away, one or two lengths at a time, by total length."""

    def __init__(self) -> None:
        self.by_total: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        self.totals = 0  # bit n is set if something of n tokens is on offer

    def add(self, bin_: int, lengths: tuple[int, ...]) -> None:
        self.by_total.setdefault(sum(lengths), []).append((bin_, lengths))
        self.totals |= 1 << sum(lengths)

    def longest(self, over: int, up_to: int, bins: list[Bin], open_: set[int]) -> tuple[int, int, tuple[int, ...]] | None:
        """The longest offer in a range that still stands, as total, bin and lengths."""
        while (total := (self.totals & ((2 << up_to) - 1)).bit_length() - 1) > over:
            offers = self.by_total[total]
            while offers:
                bin_, lengths = offers[-1]
                if bin_ in open_ and all(bins[bin_].count(x) >= lengths.count(x) for x in lengths):
                    return total, bin_, lengths
                offers.pop()
            self.totals ^= 1 << total
        return None


def _pairs(content: Bin) -> set[tuple[int, int]]:
    """Every two different lengths of a bin, and each length that it holds twice."""
    lengths = sorted(set(content))
    return {*combinations(lengths, 2), *((x, x) for x in lengths if content.count(x) > 1)}


def best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put one length after the other into the fullest bin that has room for it."""
    bins: list[Bin] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit n is set if some bin has room for n more
    for length in lengths:
        if enough := rooms >> length:
            room = length + (enough & -enough).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(length)
        if room > length:
            with_room[room - length].append(bin_)
            rooms |= 1 << (room - length)
    return bins


def swapped(bins: list[Bin], capacity: int) -> list[Bin]:
    """One pass of the local search over all underfull bins; returns those not emptied."""
    rooms = [capacity - sum(content) for content in bins]
    open_ = {b for b, room in enumerate(rooms) if room}
    ones, twos = Offers(), Offers()

    def offer(b: int) -> None:
        for x in set(bins[b]):
            ones.add(b, (x,))
        for pair in _pairs(bins[b]):
            twos.add(b, pair)

    for b in open_:
        offer(b)
    fullest = [(rooms[b], b) for b in open_]
    heapq.heapify(fullest)
    while fullest:
        room, target = heapq.heappop(fullest)
        if target not in open_ or room != rooms[target]:
            continue
        open_.remove(target)
        while room:
            gain, given, source, taken = 0, (), -1, ()
            gifts = [((), [ones]), *(((x,), [ones, twos]) for x in set(bins[target])), *((p, [ones]) for p in _pairs(bins[target]))]
            for gift, wanted in gifts:
                size = sum(gift)
                for offers in wanted:
                    if gain < room and (found := offers.longest(size + gain, size + room, bins, open_)):
                        gain, given, source, taken = found[0] - size, gift, found[1], found[2]
            if not gain:
                break
            for x in given:
                bins[target].remove(x)
                bins[source].append(x)
            for x in taken:
                bins[source].remove(x)
                bins[target].append(x)
            room -= gain
            rooms[source] += gain
            if bins[source]:
                offer(source)
                heapq.heappush(fullest, (rooms[source], source))
            else:
                open_.remove(source)
        rooms[target] = room
    return [content for content in bins if content]


def searched(bins: list[Bin], capacity: int) -> list[Bin]:
    """Repeat the local search until it empties no bin or no packing could have fewer."""
    fewest = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > fewest:
        before = len(bins)
        bins = swapped(bins, capacity)
        if len(bins) == before:
            break
    return bins


def packed(lengths: Bin, capacity: int) -> list[Bin]:
    """Pack lengths from scratch.

    Longest first is nearly always the better start; where lengths fit in few
    combinations only, it locks them into wrong ones, and the given order leaves
    the search more to choose from.
    """
    bins = searched(best_fit(sorted(lengths, reverse=True), capacity), capacity)
    if len(bins) > -(-sum(lengths) // capacity):
        bins = min(bins, searched(best_fit(lengths, capacity), capacity), key=len)
    return bins


def _pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, vocabulary: str, end_id: int) -> DataFrame:
    """Saved table of the documents' token ids, cut where a document is longer than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, end = TaskContext.get().partitionId() << 40, end_id.to_bytes(2, "little")
        tokenize = word_tokenizer(vocabulary)
        for whole in batches:
            for first in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(first, DOCUMENTS_AT_ONCE)
                rows, starts, pieces = [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.frombuffer(tokenize(text) + end, "<u2").astype("<i4")
                    for start in range(0, len(ids), capacity):
                        rows.append(row)
                        starts.append(start)
                        pieces.append(ids[start : start + capacity])
                ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows, pa.int64())),
                        pa.array(range(key, key + len(rows)), pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(p) for p in pieces], pa.int32()),
                        pa.array([zlib.crc32(p.tobytes()) for p in pieces], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))),
                    ],
                    names=["id", "key", "start", "length", "ids_crc32", "tokens"],
                )
                key += len(rows)

    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, start long, length int, ids_crc32 long, tokens array<int>"
    return saved(texts.mapInArrow(run, schema), "pieces")


def _packed(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """Pack ``key``, ``length`` and, from the last round, ``sequence_id`` in blocks of whole sequences."""

    def run(block: pa.Table) -> pa.Table:
        keys, lengths, owners = (block.column(c).to_numpy() for c in ("key", "length", "sequence_id"))
        by_owner = np.lexsort((keys, owners))
        keys, lengths, owners = keys[by_owner], lengths[by_owner], owners[by_owner]
        if owners[0] < 0:
            bins = packed(lengths.tolist(), capacity)
        else:
            edges = np.flatnonzero(np.diff(owners)) + 1
            bins = searched([content.tolist() for content in np.split(lengths, edges)], capacity)
        # The search knows lengths only: hand each length's pieces out to the bins that hold it.
        waiting: dict[int, list[int]] = {}
        for key, length in zip(keys.tolist(), lengths.tolist(), strict=True):
            waiting.setdefault(length, []).append(key)
        columns: list[list[int]] = [[], [], [], [], []]
        for content in bins:
            held = [(waiting[length].pop(), length) for length in content]
            name, offset, room = min(held)[0], 0, capacity - sum(content)
            for key, length in held:
                for column, value in zip(columns, (key, length, name, offset, room), strict=True):
                    column.append(value)
                offset += length
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "length", "sequence_id", "offset", "room"])

    together = F.when(F.col("sequence_id") < 0, F.col("key")).otherwise(F.col("sequence_id"))
    dealt = pieces.select("key", "length", "sequence_id", F.pmod(F.xxhash64(together), F.lit(blocks)).alias("block"))
    return saved(dealt.groupBy("block").applyInArrow(run, PLACES), "places")


def _places(pieces: DataFrame, capacity: int) -> DataFrame:
    """Which sequence each piece of fewer than ``capacity`` tokens goes to, and where in it."""
    left, finished, before = pieces.withColumn("sequence_id", F.lit(-1).cast("long")), [], None
    while True:
        rows = left.count()
        blocks = -(-rows // BLOCK_PIECES)
        places = _packed(left, max(blocks, 1), capacity)
        sequences = places.where("offset = 0")
        after = sequences.count()
        underfull = places.where("room > 0")
        if blocks <= 1 or (before is not None and before - after < LEAST_SAVED * before):
            return _union([*finished, places])
        finished.append(places.where("room = 0"))
        left, before = underfull, sequences.where("room > 0").count()


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Place each document whole in a sequence of at most ``length`` tokens.

    Only documents of more tokens are cut, into pieces of ``length`` and a rest.
    Returns one row per piece: the document's id, ``piece`` from 0, ``start`` (its
    tokens before the piece), ``length``, ``sequence_id`` (any number), ``offset``
    in that sequence, ``tokens`` (array of ids, ``end_id`` last) and ``ids_crc32`` of
    those ids as little-endian 32-bit integers.  Null and empty texts are
    the end token alone; repeated rows and null ids are packed like any other row;
    an empty table gives no rows; other columns are ignored.
    """
    pieces = _pieces(docs, id_col, text_col, length, vocabulary or read_vocabulary(), end_id)
    places = _places(pieces.where(F.col("length") < length).select("key", "length"), length)
    whole = F.col("length") == length
    placed = pieces.where(~whole).join(places.select("key", "sequence_id", "offset"), "key").unionByName(
        pieces.where(whole).withColumns({"sequence_id": F.col("key"), "offset": F.lit(0).cast("long")})
    )
    return placed.select(
        F.col("id").alias(id_col),
        (F.col("start") / length).cast("int").alias("piece"),
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "sequence_id",
        "offset",
        "tokens",
    )
