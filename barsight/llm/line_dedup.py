"""Drop lines that much of a site repeats, such as menus and notices.

A line's frequency is relative to its site: documents of the site that hold it
divided by all documents of the site.  Copies of a document count once, so an
article that a site stores several times keeps its lines.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, saved, text_of

# Menus and notices stand in over 1% of a site's documents, ordinary lines in far fewer.
MAX_SHARE = 0.01
LEAST_DOCUMENTS = 3
# Sites whose repeated lines may be broadcast; each has at most (lines a document) / MAX_SHARE of them.
MAX_BROADCAST_SITES = 4_000


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_lines(docs: DataFrame, site_col: str, text_col: str, max_share: float, least: int) -> DataFrame:
    """Per site, the hashes of the lines in more than ``max_share`` and at least ``least`` of its different texts."""
    site, text = F.col(site_col).alias("site"), text_of(text_col)
    copy = F.xxhash64(text, F.length(text)).alias("copy")
    keys = F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), _key)).alias("keys")
    # Dropping copies line by line deals a line that all documents hold over many tasks.
    once = docs.select(site, copy, keys).select("site", "copy", F.explode("keys").alias("line")).distinct()
    found = once.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    copies = docs.select(site, copy).groupBy("site", "copy").agg(F.count(F.lit(1)).alias("copies"))
    totals = saved(copies.groupBy("site").agg(F.sum("copies").alias("site_documents"), F.count(F.lit(1)).alias("texts")), "site-totals")
    frequent = found.where(F.col("n") >= least).join(
        broadcast_up_to(totals.withColumnRenamed("site", "s")), F.col("site").eqNullSafe(F.col("s"))
    )
    lines = frequent.where(F.col("n") > max_share * F.col("texts")).groupBy("site").agg(
        F.collect_set("line").alias("repeated")
    )
    return totals.join(lines.withColumnRenamed("site", "s"), F.col("site").eqNullSafe(F.col("s")), "left").drop("s")


def drop_site_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    max_share: float = MAX_SHARE,
    least: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """Each document without the lines that its site repeats.

    Returns one row per input row: the id, ``site_documents``, ``n_lines``,
    ``n_dropped`` and ``text``.  Lines are compared without surrounding blanks
    and count once per document and its copies; blank lines stay.  A null text is the empty
    text, null sites form one site, and an empty table gives no rows.
    """
    sites = saved(repeated_lines(docs, site_col, text_col, max_share, least), "site-lines")
    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("own_site"), _lines(text_of(text_col)).alias("lines"))
    joined = rows.join(broadcast_up_to(sites, MAX_BROADCAST_SITES), F.col("own_site").eqNullSafe(F.col("site")))
    stay = F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains("repeated", _key(x)))
    kept = F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(stay)
    return joined.withColumn("kept", kept).select(
        F.col("id").alias(id_col),
        "site_documents",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )
