"""Merkle manifest against a tree built in plain Python.  All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from barsight.llm.manifest import folded, leaf_digest, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join(values))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[at : at + 8])) for at in range(0, len(nodes), 8)]
    return nodes[0]


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[2], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    return {name: top(groups[name]) for name in names}, top([top(groups[name]) for name in names])


def rows_of(count, lang):
    return [(i * 3, f"Text {i}é", lang, None if i % 5 else "s", i, "clash", 1) for i in range(count)]


ODD = [(1, None, None, None, None, None, None), (4, "", "", "", 0, "", 0), (7, "x" * 200_000, "é", "s", 1, "", 0)]


@pytest.mark.parametrize(
    "rows",
    [rows_of(4100, "en") + rows_of(9, "fr") + ODD, rows_of(1, "en"), rows_of(64, None) + rows_of(8, "b"), ODD + ODD[:2]],
    ids=["several blocks", "one row", "full runs", "repeated rows"],
)
def test_digests_equal_a_plain_tree_and_every_proof_folds_to_the_root(spark, rows):
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = found.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).drop("proof").collect()
    subroots, root = expected(rows)
    assert sorted((r.doc_id, r.leaf) for r in found) == sorted((r[0], leaf(r)) for r in rows)
    assert {r.lang: r.subroot for r in found} == subroots
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(rows_of(20, "en"), SCHEMA)
    text = F.when(F.col("doc_id") == 6, "Forged").otherwise(F.col("text"))
    claimed = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    found = manifest(docs, claimed=claimed).withColumn("ok", folded(F.col("claimed"), F.col("proof")) == F.col("root"))
    assert [r.doc_id for r in found.where("not ok").collect()] == [6]


def test_an_empty_table_has_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
