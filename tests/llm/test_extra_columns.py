"""Operators that return whole rows give back columns of any name, and shards
move few rows when one is added.  All rows are made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from feeshare.llm import decontamination, lines, sharding

HELPERS = ("node", "offset", "low", "high", "row", "rows", "_row", "_cell", "_point", "_number", "_id", "_repeats", "repeats", "_pass", "_slot", "_node", "_quality", "held", "position", "group_id")
LINE = "this line is long enough for one edit"


def test_columns_of_any_name_come_back(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", f"{LINE}\nx"), (None, None, None), (2, "b", "other words than those")], "doc_id long, source string, text string")
    for name in HELPERS:
        docs = docs.withColumn(name, F.concat(F.lit(f"my {name} "), F.coalesce("source", F.lit("-"))))
    spark.createDataFrame([(1, "an item that nobody holds at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = sorted(map(str, docs.collect()))
    items = spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    for same in (
        sharding.sharded(docs, 2).drop("shard", "slot"),
        lines.without_repeats(docs),
        decontamination.without_leaks(docs, items),
        corpus_pipeline.distinct_documents(spark, docs, str(tmp_path)),
        corpus_pipeline.unseen_documents(spark, docs, str(tmp_path)),
    ):
        assert same.columns == docs.columns and sorted(map(str, same.collect())) == want
    assert corpus_pipeline.mixed_documents(spark, docs, str(tmp_path)).columns == docs.columns


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(100_000).withColumnRenamed("id", "doc_id")
    before, after = (sharding.sharded(docs, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (40, 41))
    both = before.join(after, "doc_id")
    assert both.where("s40 <> s41").count() <= 5_000
    counts = [r["count"] for r in after.groupBy("s41").count().collect()]
    assert len(counts) == 41 and sum(counts) == 100_000 and max(counts) - min(counts) <= 1
