"""Best-fit packing: every token once, no document cut needlessly, few sequences.  All texts are made up."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsight.llm import best_fit
from barsight.llm.packing import read_vocabulary

SCHEMA = "doc_id long, text string, piece string, key long"


def checked(lengths, bins, capacity):
    assert sorted(x for content in bins for x in content) == sorted(lengths)
    assert all(0 < sum(content) <= capacity for content in bins)
    return len(bins)


def test_swaps_save_bins_that_best_fit_leaves():
    # Made of triples that fill a bin exactly, which best fit takes apart.
    draw = random.Random(3)
    triples = [(a, b, 2048 - a - b) for a, b in ((draw.randint(520, 760), draw.randint(520, 760)) for _ in range(2000))]
    lengths = [x for triple in triples for x in triple]
    draw.shuffle(lengths)
    before = checked(lengths, best_fit.best_fit(sorted(lengths, reverse=True), 2048), 2048)
    after = checked(lengths, best_fit.packed(lengths, 2048), 2048)
    assert before > 1.05 * 2000 and after < 1.01 * 2000


@pytest.mark.parametrize("seed", range(30))
def test_swaps_keep_all_lengths_and_raise_the_squared_fill(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 100, 2048])
    lengths = [draw.randint(1, draw.choice([3, capacity - 1])) for _ in range(draw.randint(1, 400))]
    squares = lambda bins: sum(sum(content) ** 2 for content in bins)
    start = best_fit.best_fit(sorted(lengths, reverse=True), capacity)
    before, squared = len(start), squares(start)
    after = best_fit.swapped(start, capacity)
    assert checked(lengths, after, capacity) <= before and squares(after) >= squared


@pytest.mark.parametrize("block", [1 << 16, 40])
def test_pieces_hold_each_token_once_without_gaps(spark, monkeypatch, block):
    monkeypatch.setattr(best_fit, "BLOCK_PIECES", block)
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["alpha", "beta,", "Gamma", "straße", "7", "x" * 30], k=draw.choice([1, 9, 30, 150]))) for _ in range(300)]
    texts += [None, "", " ", texts[0], "long " * 3000]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "", 0)] * 2, SCHEMA)
    found = best_fit.pack(docs.repartition(3), length=64).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary())
    by_doc, by_sequence = {}, {}
    for r in found:
        assert r.length == len(r.tokens) and r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [t for r in pieces for t in r.tokens] == ids
        assert [(r.piece, r.start) for r in pieces] == [(k, 64 * k) for k in range(-(-len(ids) // 64))]
    assert len(by_doc[None]) == 2
    for places in by_sequence.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(by_sequence) <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_an_empty_table_has_no_pieces(spark):
    assert best_fit.pack(spark.createDataFrame([], SCHEMA)).collect() == []
