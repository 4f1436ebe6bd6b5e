"""Mix sources to target weights with Pareto order sampling.

A source that should appear ``c`` times is taken ``floor(c)`` times whole.  The
rest comes from a sample of its documents: each gets the rank
``[u / (1 - u)] / [p / (1 - p)]`` with a random ``u`` and the wanted inclusion
probability ``p``, and the lowest ranks are taken until the source's target
size is met.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, saved, text_of

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2.0
# Ranks are grouped into this many ranges per source before any are sorted.
RANK_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, LF, VT, FF and CR.

    Each run shrinks to one letter, so no array of words is built.
    """
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_copies: float = MAX_COPIES
) -> DataFrame:
    """Share ``share`` times the total size over the sources by weight.

    ``sources`` has one row per source (``source``, ``source_size``).  Weights
    repeat over the sources in code-point order, null last.  A target stops at
    ``max_copies`` times its source's size and the excess is shared again: with
    sources ordered by ``max_copies * size / weight``, all up to some point are
    full and the rest split what is left, which two running totals decide.
    The window holds one small row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.array(*[F.lit(w) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    )
    limit = F.col("source_size") * F.lit(float(max_copies))
    ranked = sources.withColumn("weight", weight).withColumn("limit", limit)
    everything = Window.partitionBy(F.lit(1))
    filled = Window.partitionBy(F.lit(1)).orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    # The first source whose limit exceeds the level sets the level for all after it.
    open_level = F.when(F.col("limit") > level * F.col("weight"), level)
    return (
        ranked.withColumn("open_level", open_level)
        .withColumn("level", F.first("open_level", ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, 0)))
        .select(
            "source",
            "source_size",
            F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_copies: float = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per input row: the id, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from the source), ``copies`` and
    ``taken`` (words taken).  A source's taken words miss its target by at most
    half of one document.  The choice depends on ids and ``seed`` alone, so
    reruns agree.  Null texts have size 0, null sources form one source, rows
    repeating an id are ranked side by side, and an empty table gives no rows.
    """
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_of(text_col)).alias("size")
        ),
        "document-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = broadcast_up_to(saved(source_targets(totals, weights, share, max_copies), "source-targets"))
    targets = targets.withColumnRenamed("source", "target_source")
    wanted = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    p = F.col("wanted") - F.col("whole")
    rank = (F.col("u") / (1 - F.col("u"))) / (p / (1 - p))
    ranked = (
        sized.join(targets, sized["source"].eqNullSafe(targets["target_source"]))
        .withColumn("wanted", wanted)
        .withColumn("whole", F.floor("wanted"))
        .withColumn("u", u)
        .withColumn("rank", F.when(p > 0, rank).otherwise(F.lit(0.0)))
        .withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_RANGES))
        .drop("target_source", "u", "wanted")
    )
    # Running totals first over ranges of ranks, then inside each range: no
    # window ever holds a whole source.
    ranges = ranked.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = broadcast_up_to(
        saved(
            ranges.select(
                F.col("source").alias("range_source"),
                F.col("range").alias("range_no"),
                F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("earlier"),
            ),
            "rank-ranges",
        )
    )
    inside = Window.partitionBy("source", "range").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("earlier") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    return (
        ranked.join(
            ranges, ranked["source"].eqNullSafe(ranges["range_source"]) & (ranked["range"] == ranges["range_no"])
        )
        .withColumn("copies", F.col("whole") + F.when(middle < rest, 1).otherwise(0))
        .select(
            F.col("id").alias(id_col),
            "source",
            "size",
            "source_size",
            "target",
            F.col("copies").cast("int").alias("copies"),
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        )
    )


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns unchanged.

    Rows that share an id (or have none) are all taken as often as the one of
    them that is taken most.
    """
    mix = mix_sources(docs, id_col, text_col, source_col)
    copies = mix.groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    copies = broadcast_up_to(saved(copies, "copies"), 2_000_000)
    return (
        docs.select(F.struct("*").alias("row"))
        .join(copies, F.col("row")[id_col].eqNullSafe(F.col("id")))
        .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select("row.*")
    )
