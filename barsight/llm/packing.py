"""Pack documents into fixed-length token sequences by concatenating and cutting.

Two passes: the first writes each document's token ids with its offset in the
input partition, and a running sum over the partitions' totals turns these into
offsets in one endless token stream.  The second cuts the stream every
``length`` tokens; a document that crosses a cut gives one piece per sequence.
Only the last sequence can need padding.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsight.llm.common import DOCUMENTS_AT_ONCE, broadcast_up_to, for_worker, saved, text_of

SEQUENCE_LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 600_000
# Signs that end words; a run of them is a token group of its own after a letter.
SIGNS = ".,;:!?#$%&*|"
# One row per input partition: 16 bytes each.
MAX_PARTITIONS = 5_000_000


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file's text, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def word_tokenizer(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 16-bit integers.

    For byte-level vocabularies that drop white space and lower the case, so
    each word's ids depend on that word alone and are remembered.  Plain Latin
    words go straight to the merge rules; all others take the tokenizer's whole
    path.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("token ids need more than 16 bits")
    merge = tokenizer.model.tokenize
    # Byte-level vocabularies spell bytes without a printable Latin-1 character as U+0100 and up.
    unprintable = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    spelling = {b: 256 + i for i, b in enumerate(unprintable)}

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            low = word.lower()
            if low.isalpha() and max(low) < "\u0250":
                if low != word:
                    found = self[low]
                else:
                    spelt = word if word.isascii() else word.encode().decode("latin-1").translate(spelling)
                    found = _packed([token.id for token in merge(spelt)])
            elif (stem := low.rstrip(SIGNS)) != low and stem.isalpha() and max(stem) < "\u0250":
                found = self[stem] + self[low[len(stem) :]]
            else:
                found = _packed(tokenizer.encode(word, add_special_tokens=False).ids)
            self[word] = found
            return found

    known = for_worker(("word ids", hash(vocabulary)), Known)
    # Unicode White_Space; str.split() would also split at U+001C to U+001F.
    split = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+").findall
    separators = re.compile("[\x1c-\x1f]").search

    def tokenize(text: str) -> bytes:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, split(text) if separators(text) else text.split()))

    return tokenize


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}H", *ids)


def _tokens(
    docs: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int
) -> DataFrame:
    """Saved table of ``id``, ``part``, ``before`` (tokens earlier in the part), ``tokens`` and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, end = TaskContext.get().partitionId(), 0, _packed([end_id])
        tokenize = word_tokenizer(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                ids = [tokenize(text) + end for text in batch.column("text").to_pylist()]
                sizes = np.array([len(x) // 2 for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["id", "part", "before", "tokens", "ids"],
                )

    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, part int, before long, tokens long, ids binary"
    return saved(texts.mapInArrow(run, schema), "tokens", DOCUMENTS_AT_ONCE)


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Cut the documents' token stream into sequences of ``length`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens`` (with the end token ``end_id``),
    ``sequence_id``, ``offset`` in that sequence, ``tokens`` (array of ids) and
    ``ids_crc32`` of those ids as little-endian 32-bit integers.
    Null and empty texts give the end token alone; repeated rows and null ids
    are packed like any other row; an empty table gives no rows.
    """
    tokens = _tokens(docs, id_col, text_col, vocabulary or read_vocabulary(), end_id)
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(broadcast_up_to(saved(bases, "offsets"), MAX_PARTITIONS), "part").select(
        "id", (F.col("base") + F.col("before")).alias("at"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(first, DOCUMENTS_AT_ONCE)
                rows, starts, sizes, totals, places, pieces = [], [], [], [], [], []
                for row, (at, ids) in enumerate(
                    zip(batch.column("at").to_pylist(), batch.column("ids").to_pylist(), strict=True)
                ):
                    ids = np.frombuffer(ids, "<u2").astype("<i4")
                    edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                    for start, end in zip(edges, edges[1:], strict=False):
                        rows.append(row)
                        starts.append(start)
                        sizes.append(end - start)
                        totals.append(len(ids))
                        places.append(at + start)
                        pieces.append(ids[start:end])
                places = np.array(places, np.int64)
                ends = np.cumsum([0, *sizes]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(places // length),
                        pa.array(places % length),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))),
                        pa.array([zlib.crc32(p.tobytes()) for p in pieces], pa.int64()),
                    ],
                    names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens", "ids_crc32"],
                )

    schema = (
        f"id {placed.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, tokens array<int>, ids_crc32 long"
    )
    return placed.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
