"""Corpus jobs over the tables in one folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm import best_fit, exact_dedup, html, line_dedup, minhash, mixing, packing, passages, pii, quality, vectors
from barsight.llm.common import read


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which copy stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a training mix with weighted sources."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences that hold documents whole wherever they fit."""
    return best_fit.pack(read(spark, data_dir, "documents")).drop("tokens")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the classifier (one in three)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a classifier that never saw the held-out labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit(docs, labels, ~held_out(F.col("doc_id")))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, IP addresses, payment cards and phone numbers in every document."""
    return pii.personal_data(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html.main_text(read(spark, data_dir, "pages"))


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return line_dedup.drop_site_lines(read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings and each vector's number of links."""
    return vectors.similar_vectors(read(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    left = passages.repeated_passages(read(spark, data_dir, "documents"))
    # A passage may begin or end within a character, which leaves bytes that are none.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", text)
