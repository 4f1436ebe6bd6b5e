"""Merkle manifest of a dataset: one digest per row, per group and for the whole table.

Whoever holds the root can check any single row with a few sibling digests and
without the other rows.  Each group's rows are ranked by id; the octal digits of
the rank name a row's place in the tree.  Within blocks of 4,096 rows one digit
after the other is grouped away, each group nesting its children as structs, so
the last row of a block holds its whole tree.  Transforming and exploding that
tree gives every row its siblings without joining rows to each other.  Blocks
are the leaves of the next tree, up to one node per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, saved

FANOUT_BITS = 3
BLOCK_DIGITS = 4
BLOCK_ROWS = 1 << (FANOUT_BITS * BLOCK_DIGITS)
PROOF = "array<struct<left:string,right:string>>"
# Groups whose proofs, of about 2 KB each, may be broadcast.
MAX_GROUPS = 20_000


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its siblings lead to; the dataset's root if the row is genuine."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def _ranked(nodes: DataFrame) -> DataFrame:
    """Add each node's ``rank`` from 0 by ``id`` in its ``tree`` and the tree's ``size``.

    Nodes are sorted over range partitions, so a tree may span many of them.
    """
    order = ["tree", "id", "node"]
    # Finding the ranges reads the nodes once, dealing them out a second time.
    nodes = nodes.persist(StorageLevel.DISK_ONLY)
    spread = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(spread.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ranks")
    nodes.unpersist()
    runs = placed.groupBy("part", "tree").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("part").alias("run_part"),
        F.col("tree").alias("run_tree"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    same = (F.col("part") == F.col("run_part")) & F.col("tree").eqNullSafe(F.col("run_tree"))
    return placed.join(runs, same).withColumn("rank", F.col("place") + F.col("shift")).select(*nodes.columns, "rank", "size")


def _blocks(nodes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Nest ranked nodes into one row per block: its top ``node`` and ``kids``, a tree of structs."""
    digits = [F.shiftright("rank", FANOUT_BITS * i).bitwiseAND((1 << FANOUT_BITS) - 1).alias(f"d{i}") for i in range(BLOCK_DIGITS)]
    block = F.shiftright("rank", FANOUT_BITS * BLOCK_DIGITS).alias("block")
    level = nodes.select("tree", "size", block, *digits, "node", *carried).repartition("tree", "block")
    inner = list(carried)
    for i in range(BLOCK_DIGITS):
        keys = ["tree", "size", "block", *(f"d{j}" for j in range(i + 1, BLOCK_DIGITS))]
        kids = F.array_sort(F.collect_list(F.struct(f"d{i}", "node", *inner))).alias("kids")
        # A tree that is down to one node keeps it as it is.
        joined = digest(F.array_join("kids.node", ""))
        node = F.when(F.col("size") > 1 << (FANOUT_BITS * i), joined).otherwise(F.col("kids")[0]["node"])
        level = level.groupBy(*keys).agg(kids).withColumn("node", node)
        inner = ["kids"]
    return level


def _proven(nodes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Blocks of ranked nodes with the ``top`` of their tree and the ``proof`` of their own node in it."""
    blocks = saved(_blocks(nodes, carried), "tree-blocks")
    if blocks.where("block > 0").isEmpty():
        return blocks.withColumn("top", F.col("node")).withColumn("proof", F.array().cast(PROOF))
    size = F.ceil(F.col("size") / BLOCK_ROWS)
    upper = _opened(_proven(blocks.select("tree", size.alias("size"), F.col("block").alias("rank"), "node")))
    # A block meets its own proof in one grouping, which also pairs null trees.
    parts = blocks.unionByName(upper.select("tree", F.col("rank").alias("block"), "top", "proof"), allowMissingColumns=True)
    values = [F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "kids", "top", "proof")]
    return saved(parts.groupBy("tree", "block").agg(*values), "proven-blocks")


def _opened(blocks: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Explode proven blocks into their nodes, each with its own proof: the siblings at every level from its own up."""
    level = blocks.withColumn("rank", F.col("block"))
    for i in reversed(range(BLOCK_DIGITS)):
        with_siblings = F.transform(
            "kids",
            lambda kid, at: F.struct(
                F.array_join(F.transform(F.slice("kids", 1, at), lambda k: k["node"]), "").alias("left"),
                F.array_join(F.transform(F.slice("kids", at + 2, 1 << FANOUT_BITS), lambda k: k["node"]), "").alias("right"),
                kid.alias("kid"),
            ),
        )
        level = level.withColumn("branch", F.explode(with_siblings))
        siblings = F.array(F.struct("branch.left", "branch.right"))
        has_level = F.col("size") > 1 << (FANOUT_BITS * i)
        level = level.withColumn("proof", F.when(has_level, F.concat(siblings, "proof")).otherwise(F.col("proof")))
        level = level.withColumn("rank", F.shiftleft("rank", FANOUT_BITS) + F.col(f"branch.kid.d{i}"))
        if i:
            level = level.withColumn("kids", F.col("branch.kid.kids"))
    own = [F.col(f"branch.kid.{c}").alias(c) for c in ("node", *carried)]
    return level.drop("node").select("tree", "rank", "top", "proof", *own)


def manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "lang",
    claimed: Column | None = None,
) -> DataFrame:
    """Digests and proofs of all rows of ``docs``.

    Returns the id, the group, ``leaf`` (the digest of ``columns``), ``subroot`` (of the
    row's group), ``root`` (of the table) and ``proof``: per level the digests
    ``left`` and ``right`` of the node, from the leaf up to the root.  Every eight
    neighbours share a parent, in order of id within a group and of the groups by
    name, null first.  ``claimed`` may give another digest of the row, say of
    a delivered copy; it is returned beside the proof, ready for :func:`folded`.

    Null values have a digest of their own, unlike that of an empty text.  Rows
    with the same id are ordered by their digest, so the root depends on
    the rows alone.  An empty table gives no rows; other columns are ignored.
    """
    leaf = leaf_digest(*(F.col(c) for c in columns))
    rows = docs.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"), leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = _ranked(rows).withColumnRenamed("id", "row_id")
    blocks = _proven(leaves, ["row_id", "claimed"])

    tops = blocks.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("top").alias("node"))
    groups = _opened(_proven(_ranked(tops).withColumnRenamed("id", "group"), ["group"]), ["group"])
    groups = groups.select("group", F.col("top").alias("root"), F.col("proof").alias("group_proof"))
    rooted = blocks.join(broadcast_up_to(saved(groups, "groups"), MAX_GROUPS), F.col("tree").eqNullSafe(F.col("group")))
    rooted = rooted.withColumn("proof", F.concat("proof", "group_proof")).withColumn("top", F.struct("top", "root"))
    found = _opened(rooted, ["row_id", "claimed"])
    result = found.select(
        F.col("row_id").alias(id_col),
        F.col("tree").alias(group_col),
        F.col("node").alias("leaf"),
        F.col("top.top").alias("subroot"),
        "top.root",
        "proof",
        "claimed",
    )
    return result.drop("claimed") if claimed is None else result
