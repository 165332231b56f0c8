"""Turn raw documents into shards for training.

Each stage takes the documents that the one before kept and returns those that
it keeps; the last returns their places in the shards.  Ids may be null or occur
several times: stages tell rows apart by numbers of their own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeshare.llm import decontamination, mixing, near_copies, quality, sharding
from feeshare.sources.workspace import materialize

SHARDS = 40


def spare(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that is no column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number, stored so that every use sees the same one, and its column."""
    row = spare(docs, "_row")
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def placed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with each row's place in its file, and that column.  Files are not
    copied for it; a frame that is no plain read of files is stored first."""
    place = spare(docs, "_place")
    at = F.struct("_metadata.file_path", "_metadata.row_index").alias(place)
    if "_metadata" not in docs.columns:
        try:
            return docs.select("*", at), place
        except AnalysisException:
            return materialize(docs, "placed").select("*", at), place
    return numbered(docs)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of bad quality than of good."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = spare(docs, "_quality")
    return quality.with_quality(docs, model, out=score).where(F.col(score) >= 0.5).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the smallest id's, a null one's last."""
    rows, row = numbered(docs)
    groups = near_copies.near_copy_groups(rows, id_col=row).select(row, "group_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("group_id").agg(F.min_by(row, order).alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows, row = numbered(docs)
    return decontamination.without_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=row).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights,
    in the order of training."""
    rows, row = placed(docs)
    position = spare(rows, "_position")
    readings = mixing.mixed(rows.withColumn("doc_id", F.col(row))).select(F.col("doc_id").alias(row), F.explode("positions").alias(position))
    return mixing.training_order(rows.join(readings, row), position, row).select(*docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into shards of equal row counts."""
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
