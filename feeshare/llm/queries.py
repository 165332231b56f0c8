"""Jobs over a folder of corpus tables, one for each operator.

Each takes a SparkSession and the folder and returns what its operator finds
in the whole tables, as ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeshare.llm import decontamination, divergence, inner_products, lines, mixing, near_copies, quality, repeats, sharding, shingle_sets, spellings

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The third of the documents that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, for every document.

    The network learns from labels outside the held-out third only.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = quality.with_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40, at most one row apart, and its place there."""
    text = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.sharded(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a curriculum over its sources reads, and
    when, in the order of first readings."""
    mix = mixing.mixed(_table(spark, folder, "documents")).withColumn("position", F.get("positions", F.lit(0)))
    taken = (F.col("size") * F.col("passes")).alias("taken")
    return mixing.training_order(mix).select("doc_id", "size", "source_size", "target", taken, "passes", "position", "positions")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies and the group's size."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines that repeat an earlier line, but for a few edits."""
    return lines.repeated_lines(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without strings that occur elsewhere too."""
    return repeats.without_repeats(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return inner_products.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of documents whose three-word shingles are 90 % the same."""
    return shingle_sets.similar_sets(_table(spark, folder, "documents"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of others, and the words it uses most."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the commoner word that it may be a variant of."""
    return spellings.spelling_forms(_table(spark, folder, "documents"))
